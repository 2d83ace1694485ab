"""Decode the JSON bodies of archive files and feed pages into records.

Decoding is all-or-nothing: a body that is incomplete or has an unexpected structure yields no records.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    element_at,
    flatten,
    forall,
    from_json,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from sirenlake.functions.evaluation import evaluate_once
from sirenlake.functions.json_text import (
    mark_numbers,
    may_be_reformatted,
    unmark_numbers,
    with_parsed_json,
)

OK = "ok"
EMPTY = "empty"
MISSING = "missing"
UNDECODABLE = "undecodable"
WRONG_LAYOUT = "wrong_layout"


def record_schema(fields: Sequence[str]) -> StructType:
    """Return a record schema with the given fields as strings. Extra keys are ignored; missing keys are null.

    Non-string values are read as compact JSON, with numbers keeping their original formatting.
    """
    return StructType([StructField(field, StringType()) for field in fields])


def body_schema(record: DataType, nested: bool) -> ArrayType:
    """Return the schema for an array of records or, if ``nested``, an array of such arrays."""
    return ArrayType(ArrayType(record) if nested else record)


def decode(
    df: DataFrame, record: DataType, nested: bool, as_written: bool = True
) -> DataFrame:
    """Parse each ``body`` and add the ``responses``, ``n_records`` and ``status`` columns.

    ``responses`` is an array of arrays of records, with a flat body treated as a single response. It is null
    for an unreadable body. ``as_written`` preserves number formatting, at the cost of searching every body
    and reparsing those that contain numbers; it does not affect ``status`` or ``n_records``.
    """
    decoded_df = with_parsed_json(
        df, "parsed", col("body"), body_schema(record, nested)
    )
    decoded_df = decoded_df.withColumn(
        "responses", _parse_responses(record, nested, as_written)
    )
    decoded_df = with_parsed_json(
        decoded_df, "parsed", when(isnull("responses"), col("body")), StringType()
    )
    return decoded_df.withColumns(_status_columns()).drop("parsed")


@cache
def _parse_responses(record: DataType, nested: bool, as_written: bool) -> Column:
    responses = col("parsed.value") if nested else array("parsed.value")
    has_only_objects = forall(
        responses, lambda response: forall(response, lambda item: item.isNotNull())
    )
    if as_written and isinstance(record, StructType):
        responses = when(
            may_be_reformatted(col("body")),
            _parse_preserving_numbers(col("body"), record, nested),
        ).otherwise(responses)
    return evaluate_once(when(col("parsed.valid") & has_only_objects, responses))


@cache
def _status_columns() -> dict[str, Column]:
    responses = col("responses")
    n_records = aggregate(
        responses, lit(0).cast("long"), lambda acc, response: acc + F.size(response)
    )
    status = (
        when(n_records > 0, OK)
        .when(responses.isNotNull(), EMPTY)
        .when(col("body").isNull(), MISSING)
        .when(col("parsed.valid"), WRONG_LAYOUT)
        .otherwise(UNDECODABLE)
    )
    return {"n_records": coalesce(n_records, lit(0)), "status": status}


def _parse_preserving_numbers(body: Column, record: StructType, nested: bool) -> Column:
    """Parse a valid body into responses using a slower path that never converts numbers to doubles."""
    parsed = from_json(mark_numbers(body), body_schema(record, nested))

    def restore_numbers(item: Column) -> Column:
        return struct(
            *(unmark_numbers(item[name]).alias(name) for name in record.names)
        )

    return transform(
        parsed if nested else array(parsed),
        lambda response: transform(response, restore_numbers),
    )


def is_readable() -> Column:
    """Return whether a body was decoded successfully, even if it contains no records."""
    return col("status").isin(OK, EMPTY)


def explode_records(
    decoded_df: DataFrame, keep: Sequence[str], outer: bool = False
) -> DataFrame:
    """Explode decoded bodies into one row per ``record``, retaining the ``keep`` columns.

    ``response_no`` is the response's position in the body and ``record_no`` is the record's position across
    all of the body's responses. Both are 1-based. With ``outer``, a body without records yields one row of nulls.
    """
    response_numbers = transform(
        "responses", lambda response, index: array_repeat(index + 1, F.size(response))
    )
    numbered_records = arrays_zip(
        flatten(response_numbers).alias("response_no"),
        flatten("responses").alias("record"),
    )
    explode_fn = posexplode_outer if outer else posexplode
    return decoded_df.select(
        *keep, explode_fn(numbered_records).alias("index", "pair")
    ).select(
        *keep,
        col("pair.response_no").cast("long").alias("response_no"),
        (col("index") + 1).cast("long").alias("record_no"),
        "pair.record",
    )


def records_before() -> Column:
    """Return an array of each response's record offset within a decoded body, followed by the total record count."""
    sizes = transform("responses", lambda response: F.size(response))
    return aggregate(
        sizes,
        array(lit(0)),
        lambda acc, size: array_append(acc, element_at(acc, -1) + size),
    )


def flatten_fields(records: DataFrame) -> DataFrame:
    """Flatten the ``record`` struct into top-level columns."""
    return records.select("*", "record.*").drop("record")


def outline(records: Column) -> Column:
    """Summarize an array of records as a struct of ``n_records``, ``first_incident`` and ``last_incident``."""
    return struct(
        F.size(records).cast("long").alias("n_records"),
        try_element_at(records, lit(1)).incident_number.alias("first_incident"),
        try_element_at(records, lit(-1)).incident_number.alias("last_incident"),
    )
