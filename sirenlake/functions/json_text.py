"""Strict parsing of whole JSON documents."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    from_json,
    get,
    length,
    lit,
    regexp_replace,
    size,
    struct,
    substring,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from sirenlake.functions.evaluation import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_END_SENTINEL = "end of the document"

# Values the parser may reformat: numbers with a fraction or exponent, negative zero, or arrays that may contain them.
_REFORMATTABLE_VALUE_PATTERN = r'"\s*+:\s*+(?:\[|-0|-?\d++[.eE])'
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([-\d][-+.\deE]*+)'
# A Unicode noncharacter, reserved for internal use.
_NUMBER_MARKER = "\ufdd0"


def _build_end_sentinel(value_type: DataType) -> object:
    """Build a minimal value of ``value_type`` that contains the end sentinel."""
    if isinstance(value_type, ArrayType):
        return [_build_end_sentinel(value_type.elementType)]
    if isinstance(value_type, StructType):
        return {value_type[0].name: _END_SENTINEL}
    return (
        {_END_SENTINEL: _END_SENTINEL}
        if isinstance(value_type, MapType)
        else _END_SENTINEL
    )


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, value_type: DataType
) -> DataFrame:
    """Parse ``text`` into a struct column ``output_col`` with a ``valid`` flag and the parsed ``value``.

    Valid input is exactly one JSON value matching ``value_type``, whose leaf types must be strings. By
    default, ``from_json`` ignores trailing content and wraps a single object in an array. To reject both
    cases, the text is parsed as the first element of an array whose second element must be a sentinel.
    """
    envelope = concat(
        lit('{"items":['),
        text,
        lit(f",{json.dumps(_build_end_sentinel(value_type))}]}}"),
    )
    schema = StructType().add("items", ArrayType(value_type)).add("error", StringType())
    items = col(f"{output_col}.items")
    error = col(f"{output_col}.error")
    is_valid = (
        error.isNull()
        & (size(items) == 2)
        & get(items, 1).cast("string").contains(_END_SENTINEL)
    )
    result = struct(
        coalesce(is_valid, lit(False)).alias("valid"), get(items, 0).alias("value")
    )
    return df.withColumn(
        output_col, evaluate_once(from_json(envelope, schema, _STRICT_JSON_OPTIONS))
    ).withColumn(output_col, result)


def may_be_reformatted(text: Column) -> Column:
    """Check whether parsing valid JSON may reformat a field value, e.g. from 2.50 to 2.5."""
    return text.rlike(_REFORMATTABLE_VALUE_PATTERN)


def mark_numbers(text: Column) -> Column:
    """Encode the numbers in valid JSON as marker-delimited strings so that the parser preserves their formatting."""
    return regexp_replace(
        text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
    )


def unmark_numbers(value: Column) -> Column:
    """Undo :func:`mark_numbers` in a parsed value, either a number or a serialized array or object."""
    return regexp_replace(
        value, f'"?{_NUMBER_MARKER}([-+.0-9eE]+){_NUMBER_MARKER}"?', "$1"
    )


def to_json_array(items: Column) -> Column:
    """Join an array of JSON strings into one JSON array, with one element per line."""
    return concat(lit("[\n"), array_join(items, ",\n"), lit("\n]"))


def strip_array_brackets(text: Column) -> Column:
    """Return the text between the outer brackets of a valid JSON array."""
    trimmed = btrim(text, lit(" \t\r\n"))
    return substring(trimmed, 2, length(trimmed) - 2)
