"""Parsing, rounding and averaging of response times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    rint,
    signum,
    try_divide,
    when,
)

MINUTES_TYPE = "decimal(12,2)"

# Any duration below this many seconds fits MINUTES_TYPE.
MAX_SECONDS = 1e11

_DECIMAL_NOTATION = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def is_duration(text: Column) -> Column:
    """Check whether ``text`` is a number of seconds in decimal notation, with magnitude below ``MAX_SECONDS``.

    A cast alone would also accept ``nan``, ``inf``, ``12d`` and hexadecimal floats.
    """
    return text.rlike(_DECIMAL_NOTATION) & (
        F.abs(text.try_cast("double")) < MAX_SECONDS
    )


def round_hundredths(value: Column) -> Column:
    """Round a double half-to-even to two decimal places using its exact binary value, like Python's ``round``.

    Spark's ``round`` and ``bround`` use the shortest decimal representation instead, and round 2.675
    (actually 2.67499...) to 2.68. Scaling by 100 can only change the result if the product is exactly a
    tie. Since 100 = 64 + 32 + 4, the product's rounding error can be computed exactly, and its sign
    determines which way to break the tie.
    """
    scaled = value * 100
    nearest = rint(scaled)
    error = value * 64 - scaled + value * 32 + value * 4
    hundredths = when(
        F.abs(scaled - nearest) == 0.5, rint(scaled + signum(error) / 4)
    ).otherwise(nearest)
    return from_hundredths(hundredths.try_cast("long"))


def to_minutes(seconds: Column) -> Column:
    """Convert seconds to minutes, rounded to two decimal places."""
    return round_hundredths(seconds / 60)


def to_hundredths(minutes: Column) -> Column:
    """Convert decimal minutes to integer hundredths of a minute."""
    return (minutes * 100).cast("long")


def from_hundredths(hundredths: Column) -> Column:
    """Convert integer hundredths of a minute to decimal minutes."""
    return (hundredths * expr("0.01")).try_cast(MINUTES_TYPE)


def mean_from_total(total: Column, count: Column) -> Column:
    """Compute the mean from an exact decimal total, or null if the count is 0.

    Unlike with a sum of doubles, the result does not depend on partitioning.
    """
    return try_divide(total.cast("double"), count)


def mean_minutes(column: str = "response_minutes") -> Column:
    """Return an aggregate expression for the unrounded mean of the non-null decimal minutes."""
    return mean_from_total(F.sum(column), F.count(column))


def mean_hundredths(total: Column, count: Column) -> Column:
    """Compute the mean in hundredths of a minute, for comparing means.

    This is a single division of two integers, so mathematically equal means are also equal as doubles.
    """
    return try_divide((total * 100).cast("double"), count)


def ceil_fraction(count: Column, numerator: int, denominator: int) -> Column:
    """Compute ``ceil(count * numerator / denominator)`` using integer arithmetic."""
    return int_div(count * numerator + (denominator - 1), denominator)


def int_div(value: Column, divisor: int) -> Column:
    """Divide integers without casting to double, discarding the remainder."""
    return call_function("div", value, lit(divisor))
