"""Time series analyses of NYC areas.

Fires are first aggregated to one row per area and day, so window partition sizes are bounded by the date
range, regardless of the number of fires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    least,
    lit,
    min_by,
    month,
    rank,
    row_number,
    sqrt,
    struct,
    try_divide,
    unix_date,
    year,
)

from sirenlake.functions.numbers import mean_hundredths, mean_from_total
from sirenlake.sources.inputs import read_star

WINDOW_DAYS = 28
SPIKE_DEVIATIONS = 3


def avg_daily_fires_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's average fire count over all observed days, and its peak day."""
    star = read_star(spark, data_dir)
    area_stats = (
        star.daily_totals()
        .groupBy("area")
        .agg(
            F.sum("num_incidents").alias("num_incidents"),
            min_by("day", struct(-col("num_incidents"), "day"))
            .cast("string")
            .alias("peak_date"),
            F.max("num_incidents").alias("peak_count"),
        )
    )
    return (
        star.named_areas.select("area")
        .distinct()
        .join(area_stats, "area", "left")
        .fillna(0)
        .withColumn("n_days", star.observed_days().agg(F.count("*")).scalar())
        .withColumn("avg_per_day", try_divide("num_incidents", "n_days"))
        .select(
            "area", "num_incidents", "n_days", "avg_per_day", "peak_date", "peak_count"
        )
    )


def monthly_area_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each area's monthly fire count month over month, and its mean response time year over year."""
    monthly_stats = (
        read_star(spark, data_dir)
        .daily_totals()
        .groupBy(
            "area",
            col("day").cast("string").substr(1, 7).alias("month"),
            (year("day") * 12 + month("day")).alias("month_no"),
        )
        .agg(
            F.sum("num_incidents").alias("num_incidents"),
            mean_from_total(F.sum("total_minutes"), F.sum("num_timed")).alias(
                "avg_response_minutes"
            ),
        )
    )

    def lag_months(column: str, months: int) -> Column:
        return F.max(column).over(
            Window.partitionBy("area")
            .orderBy("month_no")
            .rangeBetween(-months, -months)
        )

    return monthly_stats.select(
        "area",
        "month",
        "num_incidents",
        "avg_response_minutes",
        (col("num_incidents") - lag_months("num_incidents", 1)).alias("count_change"),
        lag_months("avg_response_minutes", 12).alias("year_ago_minutes"),
        rank()
        .over(Window.partitionBy("month").orderBy(desc("num_incidents")))
        .cast("long")
        .alias("area_rank"),
    )


def rolling_area_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's rolling 28-calendar-day fire count and mean response time, for every day with a fire."""
    rolling_window = (
        Window.partitionBy("area")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - WINDOW_DAYS, 0)
    )
    daily_totals = read_star(spark, data_dir).daily_totals()
    return daily_totals.select(
        "area",
        col("day").cast("string").alias("incident_date"),
        "num_incidents",
        F.sum("num_incidents").over(rolling_window).alias("num_28d"),
        mean_from_total(
            F.sum("total_minutes").over(rolling_window),
            F.sum("num_timed").over(rolling_window),
        ).alias("avg_28d_minutes"),
    )


def area_fire_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when an area's fire count is more than three standard deviations above its baseline mean.

    The baseline is the previous 28 observed days. Days without a fire add nothing to its sums, so they need
    no rows. Both sides of the comparison are multiplied by 28 and squared, which keeps the arithmetic in
    integers and avoids rounding errors at the threshold.
    """
    star = read_star(spark, data_dir)
    calendar = star.observed_days().withColumn(
        "day_no", row_number().over(Window.orderBy("day"))
    )
    baseline_window = (
        Window.partitionBy("area").orderBy("day_no").rangeBetween(-WINDOW_DAYS, -1)
    )
    count = col("num_incidents").cast("decimal(14,0)")
    total = coalesce(F.sum(count).over(baseline_window), lit(0)).cast("decimal(16,0)")
    sum_squares = coalesce(F.sum(count * count).over(baseline_window), lit(0))
    scaled_deviation = col("excess")
    scaled_variance = col("scatter")
    return (
        star.daily_totals()
        .join(calendar, "day")
        .withColumns(
            {
                "total": total,
                "excess": count * WINDOW_DAYS - total,
                "scatter": sum_squares * WINDOW_DAYS - total * total,
            }
        )
        .where(
            (col("day_no") > WINDOW_DAYS)
            & (scaled_deviation > 0)
            & (
                scaled_deviation * scaled_deviation
                > scaled_variance * SPIKE_DEVIATIONS**2
            )
        )
        .select(
            "area",
            col("day").cast("string").alias("incident_date"),
            "num_incidents",
            (col("total").cast("double") / WINDOW_DAYS).alias("baseline_mean"),
            (sqrt(scaled_variance) / WINDOW_DAYS).alias("baseline_sd"),
        )
    )


def area_response_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best change point in each area's mean response time, with at least 28 dates in each segment."""
    area_window = Window.partitionBy("area").orderBy("day")
    preceding_window = area_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = area_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    segment_columns = {}
    for name, aggregate in (
        ("days", F.count("*")),
        ("n", F.sum("num_timed")),
        ("total", F.sum("total_minutes")),
    ):
        segment_columns[f"{name}_before"] = aggregate.over(preceding_window)
        segment_columns[f"{name}_after"] = aggregate.over(full_window) - aggregate.over(
            preceding_window
        )

    n_before, n_after, total_before, total_after = map(
        col, ("n_before", "n_after", "total_before", "total_after")
    )
    mean_shift = mean_hundredths(total_after, n_after) - mean_hundredths(
        total_before, n_before
    )
    score = n_before.cast("double") * n_after * (mean_shift * mean_shift)
    change_point = struct(
        col("day").cast("string").alias("shift_date"),
        n_before,
        n_after,
        mean_from_total(total_before, n_before).alias("avg_before"),
        mean_from_total(total_after, n_after).alias("avg_after"),
    )
    return (
        read_star(spark, data_dir)
        .daily_totals()
        .where(col("num_timed") > 0)
        .withColumns(segment_columns)
        .where(least("days_before", "days_after") >= WINDOW_DAYS)
        .groupBy("area")
        .agg(min_by(change_point, struct(-score, "day")).alias("best"))
        .select("area", "best.*")
    )
