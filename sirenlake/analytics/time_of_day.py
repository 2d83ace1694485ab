"""Response time analyses by time of day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lit,
    map_from_entries,
    min_by,
    pmod,
    sequence,
    struct,
    try_divide,
    try_element_at,
    var_pop,
)

from sirenlake.functions.numbers import mean_hundredths, mean_minutes, mean_from_total
from sirenlake.functions.periods import UNKNOWN, period
from sirenlake.functions.times import MINUTES_PER_DAY, format_hhmm, real_date
from sirenlake.operators.period_means import (
    union_cities,
    compute_minute_totals,
    compute_period_means,
    explode_series,
    collect_series,
    totals,
)
from sirenlake.operators.validation import elapsed_minutes, la_responses, nyc_fires
from sirenlake.schemas import LA_HISTORY, LA_RAW, NYC_HISTORY, NYC_RAW
from sirenlake.sources.inputs import read_input, read_response_times

PERIOD_WIDTHS = (1, 2, 3, 4, 6)
CURVE_HALF_WINDOW_MINUTES = 60


def avg_response_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean response time to NYC structural fires in each two-hour period of the day."""
    return compute_period_means(nyc_fires(read_input(spark, data_dir, NYC_RAW)))


def la_response_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute LA's mean response time per period, both as stored and corrected for midnight rollover."""
    elapsed_micros = col("elapsed_micros")
    return (
        la_responses(read_input(spark, data_dir, LA_RAW))
        .withColumn(
            "wrapped_minutes", elapsed_minutes(elapsed_micros, wrap_midnight=True)
        )
        .groupBy(period())
        .agg(
            F.count("*").alias("num_responses"),
            count_if(elapsed_micros < 0).alias("n_negative"),
            mean_minutes().alias("avg_signed_minutes"),
            mean_minutes("wrapped_minutes").alias("avg_wrapped_minutes"),
        )
    )


def line_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per city with aligned ``labels`` and ``values`` arrays for charting its period means."""
    nyc, la = (
        read_input(spark, data_dir, table) for table in (NYC_HISTORY, LA_HISTORY)
    )
    means = compute_period_means(
        union_cities(nyc, la, ["time_hhmm", "response_minutes"]), by=["city"]
    )
    return collect_series(means, "period", "avg_response_minutes", by=["city"])


def period_line_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points of each city's line chart of stored response times, in plotting order."""
    return explode_series(
        line_charts(spark, data_dir), "period", "avg_response_minutes", by=["city"]
    )


def period_width_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NYC's period means at several widths in one scan, to expose patterns hidden by two-hour periods."""
    totals_by_time = totals(read_input(spark, data_dir, NYC_HISTORY), ["time_hhmm"])
    period_structs = [
        struct(lit(hours).cast("long").alias("width_hours"), period(hours=hours))
        for hours in PERIOD_WIDTHS
    ]
    count = F.sum("num_incidents")
    return (
        totals_by_time.select("*", inline(array(*period_structs)))
        .groupBy("width_hours", "period")
        .agg(
            count.alias("num_incidents"),
            mean_from_total(F.sum("total_minutes"), count).alias(
                "avg_response_minutes"
            ),
        )
    )


def weekday_period_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NYC's mean response time per weekday (Monday is 1) and period, relative to the period's weekly mean."""
    weekday = (F.weekday(real_date(col("incident_date"))) + 1).cast("long")
    dated_incidents = (
        read_input(spark, data_dir, NYC_HISTORY)
        .withColumn("weekday", weekday)
        .dropna(subset="weekday")
    )
    period_window = Window.partitionBy("period")
    mean = mean_from_total(col("total_minutes"), col("num_incidents"))
    weekly_mean = mean_from_total(
        F.sum("total_minutes").over(period_window),
        F.sum("num_incidents").over(period_window),
    )
    return totals(dated_incidents, ["weekday", period()]).select(
        "weekday",
        "period",
        "num_incidents",
        mean.alias("avg_response_minutes"),
        try_divide(mean, weekly_mean).alias("ratio_to_period"),
    )


def cyclic_response_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's centred two-hour moving average of response time for every minute of the day.

    The 1,440 per-minute totals are circularly padded by an hour at both ends, so that a plain sliding window
    wraps around midnight.
    """
    half_window = CURVE_HALF_WINDOW_MINUTES
    totals_by_minute = map_from_entries(
        collect_list(struct("minute", struct("num_incidents", "total_minutes")))
    )
    sliding_window = (
        Window.partitionBy("city")
        .orderBy("minute")
        .rowsBetween(-half_window, half_window - 1)
    )
    count = coalesce(F.sum("own.num_incidents").over(sliding_window), lit(0))
    mean = mean_from_total(F.sum("own.total_minutes").over(sliding_window), count)
    return (
        compute_minute_totals(read_response_times(spark, data_dir))
        .groupBy("city")
        .agg(totals_by_minute.alias("day"))
        .withColumn(
            "minute",
            explode(sequence(lit(-half_window), lit(MINUTES_PER_DAY + half_window))),
        )
        .select(
            "city",
            "minute",
            try_element_at("day", pmod("minute", lit(MINUTES_PER_DAY))).alias("own"),
        )
        .withColumns({"num_incidents": count, "avg_response_minutes": mean})
        .where(col("minute").between(0, MINUTES_PER_DAY - 1))
        .select(
            "city",
            format_hhmm(col("minute")).alias("time_hhmm"),
            "num_incidents",
            "avg_response_minutes",
        )
    )


def time_of_day_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each city's response time variance is explained by period, using one-way ANOVA."""
    n = col("n")
    total = col("total")
    city_window = Window.partitionBy("city")
    period_stats = (
        read_response_times(spark, data_dir)
        .groupBy("city", "period")
        .agg(
            F.count("*").alias("n"),
            F.sum("response_minutes").alias("total"),
            var_pop("response_minutes").alias("variance"),
        )
        .where(col("period") != UNKNOWN)
        .withColumn("mean", mean_hundredths(total, n))
        .withColumn(
            "city_mean",
            mean_hundredths(F.sum(total).over(city_window), F.sum(n).over(city_window)),
        )
    )
    ss_between = F.sum(n * ((col("mean") - col("city_mean")) / 100) ** 2)
    ss_within = F.sum(n * col("variance"))
    n_rows, n_groups = F.sum(n), F.count("*")
    return period_stats.groupBy("city").agg(
        n_rows.alias("num_incidents"),
        n_groups.alias("n_periods"),
        try_divide(ss_between, ss_between + ss_within).alias("eta_squared"),
        try_divide(
            try_divide(ss_between, n_groups - 1),
            try_divide(ss_within, n_rows - n_groups),
        ).alias("f_statistic"),
        min_by("period", struct(-col("mean"), "period")).alias("slowest_period"),
        min_by("period", struct("mean", "period")).alias("fastest_period"),
    )
