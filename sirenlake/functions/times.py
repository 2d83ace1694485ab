"""Parse and format the feeds' date and time strings, which have no time zone.

Only timezone-naive types are used, so values are unaffected by the session time zone or daylight saving time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    expr,
    instr,
    lit,
    lpad,
    substring,
    substring_index,
    when,
)

from sirenlake.functions.numbers import int_div

MINUTES_PER_DAY = 24 * 60
MILLIS_PER_MINUTE = 60_000
MILLIS_PER_HOUR = 60 * MILLIS_PER_MINUTE
MILLIS_PER_DAY = 24 * MILLIS_PER_HOUR
MICROS_PER_DAY = 1000 * MILLIS_PER_DAY

_EPOCH_DATE = "0001-01-01"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HHMM_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}T\d\d:\d\d:\d\d\.\d\d\d"
_TIME_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d\.\d{1,6}"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _parse_digits(text: Column, start: int, length: int) -> Column:
    return text.substr(start, length).try_cast("long")


def _interval_since_epoch(text: Column) -> Column:
    """Return the interval since ``_EPOCH_DATE``; casting it to an integer yields seconds."""
    return text.try_cast("timestamp_ntz") - expr(f"TIMESTAMP_NTZ '{_EPOCH_DATE}'")


def date_part(text: Column) -> Column:
    """Extract the text before the first ``T``, without validation."""
    return substring_index(text, "T", 1)


def time_part(text: Column) -> Column:
    """Extract up to five characters after the first ``T``, stopping at any second ``T``, without validation."""
    return substring_index(substring(text, instr(text, "T") + 1, 5), "T", 1)


def real_date(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` calendar date, or return null if invalid."""
    return when(_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def minute_of_day(text: Column) -> Column:
    """Parse a strict zero-padded ``HH:MM`` to minutes since midnight (0 to 1439), or return null if invalid."""
    return when(
        _full_match(text, _HHMM_PATTERN),
        _parse_digits(text, 1, 2) * 60 + _parse_digits(text, 4, 2),
    )


def format_hhmm(minute: Column) -> Column:
    """Format a minute of the day as zero-padded ``HH:MM``."""
    return concat(
        _zero_pad(int_div(minute, 60), 2), lit(":"), _zero_pad(minute % 60, 2)
    )


def _zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")


def is_clock(text: Column) -> Column:
    """Check whether ``text`` matches ``hour:minute:second.fraction``; padding is optional, the fraction required."""
    return _full_match(text, _TIME_PATTERN)


def clock_micros(clock: Column) -> Column:
    """Convert a time string that passes :func:`is_clock` to microseconds since midnight."""
    return (
        _interval_since_epoch(concat(lit(f"{_EPOCH_DATE} "), clock)) * 1_000_000
    ).cast("long")


def moment_millis(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DDTHH:MM:SS.fff`` timestamp to milliseconds, or return null if invalid.

    The epoch is 0001-01-01, so the result is never negative and aligns with hour and day boundaries.
    """
    return when(
        _full_match(text, _TIMESTAMP_PATTERN),
        _interval_since_epoch(text).cast("long") * 1000 + _parse_digits(text, 21, 3),
    )


def format_timestamp(millis: Column) -> Column:
    """Format milliseconds since 0001-01-01 as a timestamp string; the inverse of :func:`moment_millis`."""
    date = date_add(
        lit(_EPOCH_DATE).cast("date"), int_div(millis, MILLIS_PER_DAY).cast("int")
    )
    return concat(
        date.cast("string"),
        lit("T"),
        format_hhmm(int_div(millis, MILLIS_PER_MINUTE) % MINUTES_PER_DAY),
        lit(":"),
        _zero_pad(int_div(millis, 1000) % 60, 2),
        lit("."),
        _zero_pad(millis % 1000, 3),
    )
