"""Validate raw feed records and transform them into incidents.

Each raw record is *filtered* if it is out of scope for the load, *rejected* with a reason if it is a
candidate that fails a validation rule, and *accepted* otherwise. Invalid records never fail the job.

Large column expressions are cached per process because each expression node takes several JVM calls to build.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    pmod,
    struct,
    to_json,
    when,
)

from sirenlake.cities import LA, NYC, City
from sirenlake.functions import times
from sirenlake.functions.evaluation import evaluate_once
from sirenlake.functions.numbers import is_duration, to_minutes, int_div

MISSING_FIELD = "missing_field"
BAD_TIME = "bad_time"
BAD_NUMBER = "bad_number"


@cache
def is_candidate(city: City) -> Column:
    """Return whether a record is in scope: an NYC structural fire flagged as valid, or an LA unit that arrived."""
    matches_filter = city.feed_filter.condition()
    return (
        matches_filter & city.valid_flag.condition()
        if city.valid_flag
        else matches_filter
    )


def any_null(fields: Sequence[str]) -> Column:
    """Return whether any of the fields is null. Empty strings do not count as missing."""
    return reduce(or_, (isnull(field) for field in fields))


@cache
def reject_reason(city: City) -> Column:
    """Return the reason code of the first validation rule a candidate fails, or null if it passes all of them."""
    start = col(city.start_field)
    response = col(city.response_field)
    reason = when(any_null([city.start_field, city.response_field]), MISSING_FIELD)
    if city.reports_duration:
        return reason.when(~start.contains("T"), BAD_TIME).when(
            ~is_duration(response), BAD_NUMBER
        )
    return reason.when(~(times.is_clock(start) & times.is_clock(response)), BAD_TIME)


@cache
def is_accepted(city: City) -> Column:
    """Return whether a record is a candidate that passes validation."""
    return is_candidate(city) & reject_reason(city).isNull()


def accepted(raw: DataFrame, city: City) -> DataFrame:
    """Return the candidates that pass validation, unchanged."""
    return raw.where(is_accepted(city))


def get_rejected_records(
    raw: DataFrame, city: City, keys: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return each rejected candidate's ``keys``, its ``reason``, and its other fields as a JSON ``record``."""
    record_json = to_json(
        struct(*(column for column in raw.columns if column not in keys))
    )
    return (
        raw.where(is_candidate(city))
        .select(*keys, reject_reason(city).alias("reason"), record_json.alias("record"))
        .where(col("reason").isNotNull())
    )


def nyc_fires(raw: DataFrame, city: City = NYC, keep_others: bool = False) -> DataFrame:
    """Return accepted NYC records with ``incident_date``, ``time_hhmm``, ``response_minutes`` and ``area`` added.

    ``response_minutes`` is the duration reported by the feed. Date and time are extracted from the activation
    string without validation, and ``area`` may be null. With ``keep_others``, filtered and rejected records are
    retained with nulls in the derived columns, and ``is_fire`` flags the accepted ones.
    """
    if keep_others:
        parsed_cols, derived_cols = _fire_columns(city)
        flagged_df = raw.withColumn(
            "is_fire", coalesce(is_accepted(city), lit(False))
        ).withColumns(parsed_cols)
        return flagged_df.withColumns(
            {name: when(col("is_fire"), value) for name, value in derived_cols.items()}
        )
    return reduce(DataFrame.withColumns, _fire_columns(city), accepted(raw, city))


@cache
def _fire_columns(city: City) -> tuple[dict[str, Column], ...]:
    activation = col(city.start_field)
    return (
        {
            "reported_seconds": evaluate_once(
                col(city.response_field).try_cast("double")
            )
        },
        {
            "incident_date": times.date_part(activation),
            "time_hhmm": times.time_part(activation),
            "response_minutes": to_minutes(col("reported_seconds")),
            "area": col("incident_borough"),
        },
    )


def with_call_time(raw: DataFrame) -> DataFrame:
    """Add ``call_millis`` to NYC records. It is null unless ``incident_datetime`` is a valid timestamp."""
    return raw.withColumn(
        "call_millis", evaluate_once(times.moment_millis(col("incident_datetime")))
    )


def filter_timed_calls(raw: DataFrame) -> DataFrame:
    """Return the NYC records with a non-null ``call_millis``."""
    return with_call_time(raw).where(col("call_millis").isNotNull())


def la_responses(raw: DataFrame, wrap_midnight: bool = False) -> DataFrame:
    """Return accepted LA records with ``time_hhmm``, signed ``elapsed_micros`` and ``response_minutes`` added."""
    return reduce(
        DataFrame.withColumns, _response_columns(wrap_midnight), accepted(raw, LA)
    ).drop("created_micros")


@cache
def _response_columns(wrap_midnight: bool) -> tuple[dict[str, Column], ...]:
    created_micros = col("created_micros")
    return (
        {"created_micros": times.clock_micros(col(LA.start_field))},
        {
            "elapsed_micros": evaluate_once(
                times.clock_micros(col(LA.response_field)) - created_micros
            )
        },
        {
            "time_hhmm": times.format_hhmm(
                int_div(created_micros, 1000 * times.MILLIS_PER_MINUTE)
            ),
            "response_minutes": elapsed_minutes(col("elapsed_micros"), wrap_midnight),
        },
    )


def elapsed_minutes(micros: Column, wrap_midnight: bool) -> Column:
    """Convert the difference between two times of day from microseconds to rounded minutes.

    The times have no date component, so 23:58 to 00:03 is -1435 minutes, or 5 with ``wrap_midnight``.
    """
    if wrap_midnight:
        micros = pmod(micros, lit(times.MICROS_PER_DAY))
    return to_minutes(micros / 1e6)
