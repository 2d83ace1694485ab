"""Comparisons of NYC and LA response times.

The feeds do not measure the same thing. NYC reports the first arrival at structural fires, in local
time. LA has a record for every unit dispatched to any incident, with times in GMT.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, struct, var_samp, when

from sirenlake.cities import CITIES, LA
from sirenlake.functions.numbers import mean_hundredths
from sirenlake.functions.periods import shifted_labels
from sirenlake.operators.period_means import (
    compute_raw_period_means,
    compute_period_means,
    pivot_by_city,
)
from sirenlake.operators.validation import la_responses
from sirenlake.schemas import LA_RAW, NYC_RAW
from sirenlake.sources.inputs import read_input, read_response_times

LA_HOURS_FROM_GMT = -8
Z_95 = 1.96


def city_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both feeds' mean response times per period, without time zone conversion."""
    means = compute_raw_period_means(
        read_input(spark, data_dir, NYC_RAW), read_input(spark, data_dir, LA_RAW)
    )
    return pivot_by_city(means).drop("n_nyc", "n_la")


def city_comparison_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean stored response times by local time of day. LA has no dates, so daylight saving is ignored."""
    means = compute_period_means(read_response_times(spark, data_dir), by=["city"])
    shifted = means.withColumn("local", col("period")).replace(
        shifted_labels(LA_HOURS_FROM_GMT), subset="local"
    )
    local_period = when(col("city") == LA.name, col("local")).otherwise(col("period"))
    return pivot_by_city(shifted.withColumn("period", local_period))


def city_gap_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference in the cities' stored means per period, with a 95% CI for unequal variances."""
    n = count("*")
    moments = struct(
        n.alias("n"),
        mean_hundredths(F.sum("response_minutes"), n).alias("mean"),
        (var_samp("response_minutes") / n).alias("squared_error"),
    )
    city_moments = [
        F.max(when(col("city") == city.name, col("moments"))).alias(city.code)
        for city in CITIES
    ]
    mean_diff = (col("nyc.mean") - col("la.mean")) / 100
    std_error = sqrt(col("nyc.squared_error") + col("la.squared_error"))
    ci_low = mean_diff - Z_95 * std_error
    ci_high = mean_diff + Z_95 * std_error
    return (
        read_response_times(spark, data_dir)
        .groupBy("city", "period")
        .agg(moments.alias("moments"))
        .groupBy("period")
        .agg(*city_moments)
        .where((col("nyc.n") >= 2) & (col("la.n") >= 2))
        .select(
            "period",
            col("nyc.n").alias("n_nyc"),
            col("la.n").alias("n_la"),
            mean_diff.alias("diff_minutes"),
            std_error.alias("std_error"),
            ci_low.alias("ci_low"),
            ci_high.alias("ci_high"),
            ((ci_low > 0) | (ci_high < 0)).alias("significant"),
        )
    )


def la_first_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first unit to arrive at each LA incident, to match what NYC measures."""
    return (
        la_responses(read_input(spark, data_dir, LA_RAW), wrap_midnight=True)
        .where(col("incident_number").isNotNull())
        .groupBy("incident_number")
        .agg(
            F.min(struct("response_minutes", "seq", "unit_type", "time_hhmm")).alias(
                "first"
            ),
            F.max("response_minutes").cast("double").alias("last_minutes"),
            count("*").alias("n_responses"),
        )
        .select(
            "incident_number",
            "first.seq",
            "first.unit_type",
            "first.time_hhmm",
            col("first.response_minutes").cast("double").alias("response_minutes"),
            "last_minutes",
            "n_responses",
        )
    )
