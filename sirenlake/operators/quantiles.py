"""Exact order statistics from histograms.

Rows are counted per distinct value before any shuffle, and only the distinct values are sorted. Response
times have two decimal places, so even durations spanning a whole day yield at most 144,000 distinct values
per group, regardless of the number of incidents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright, when

from sirenlake.functions.numbers import ceil_fraction, int_div

_BLOCK_BITS = 20


def histogram(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Return the row count ``n`` per group and value."""
    return df.groupBy(*by, value).agg(count("*").alias("n"))


def with_places(counts: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Add each value's cumulative count (``last_place``, its highest rank) and group ``size`` to a histogram."""
    window = Window.partitionBy(*by).orderBy(value)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "last_place": F.sum("n").over(running_window),
            "size": F.sum("n").over(full_window),
        }
    )


def with_places_in_blocks(
    counts: DataFrame, by: Sequence[str], value: str
) -> DataFrame:
    """Like :func:`with_places`, for high-cardinality integers whose distinct count grows with the row count.

    Values are bucketed into ranges of about a million, and only a group's range totals go through a single task.
    """
    bucketed = counts.withColumn("block", shiftright(value, _BLOCK_BITS))
    block_totals = with_places(
        bucketed.groupBy(*by, "block").agg(F.sum("n").alias("n")), by, "block"
    )
    offsets = block_totals.select(
        *by, "block", (col("last_place") - col("n")).alias("start"), "size"
    )
    window = (
        Window.partitionBy(*by, "block")
        .orderBy(value)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = bucketed.join(offsets, [*by, "block"]).withColumn(
        "last_place", col("start") + F.sum("n").over(window)
    )
    return ranked.drop("block", "start")


def _value_at_rank(value: str, rank: Column) -> Column:
    return F.min(when(col("last_place") >= rank, col(value)))


def percentile(value: str, percent: int) -> Column:
    """Aggregate :func:`with_places` output to the value at rank ``ceil(percent * size / 100)``, not interpolated."""
    return _value_at_rank(value, ceil_fraction(col("size"), percent, 100))


def median(value: str, over: WindowSpec | None = None) -> Column:
    """Aggregate :func:`with_places` output to the middle value, or the mean of the middle two, as a double."""
    middle_values = [
        _value_at_rank(value, int_div(col("size") + offset, 2)) for offset in (1, 2)
    ]
    low, high = (
        middle_values if over is None else (expr.over(over) for expr in middle_values)
    )
    return (low + high).cast("double") / 2
