"""Approximate aggregations, computed from sketches and partial aggregates built before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from sirenlake.analytics.areas import ALL
from sirenlake.functions.times import real_date
from sirenlake.operators.period_means import union_cities
from sirenlake.schemas import LA_RAW, NYC_RAW
from sirenlake.sources.inputs import read_input, read_star

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def approx_response_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 90th percentile of each area's response time, per month and overall."""
    date = col("incident_date")
    estimates = percentile_approx(
        col("response_minutes").cast("double"), [0.5, 0.9], PERCENTILE_ACCURACY
    )
    return (
        read_star(spark, data_dir)
        .fires()
        .where(col("response_minutes").isNotNull() & real_date(date).isNotNull())
        .withColumn("month", explode(array(date.substr(1, 7), lit(ALL))))
        .groupBy("area", "month")
        .agg(
            count("*").alias("num_incidents"),
            estimates[0].alias("p50_minutes"),
            estimates[1].alias("p90_minutes"),
        )
    )


def approx_distinct_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-batch and cumulative distinct incident counts from one HyperLogLog sketch per batch."""
    raw_dfs = (read_input(spark, data_dir, table) for table in (NYC_RAW, LA_RAW))
    # Add a prefix because the sketch ignores empty strings, which are valid values here; nulls stay null.
    prefixed_number = concat(lit("#"), "incident_number")
    batches = (
        union_cities(*raw_dfs, ["batch_no", "incident_number"])
        .groupBy("city", "batch_no")
        .agg(
            count("*").alias("n_records"),
            hll_sketch_agg(prefixed_number, SKETCH_BITS).alias("sketch"),
        )
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("city").orderBy("batch_no")
    )
    return batches.select(
        "city",
        "batch_no",
        "n_records",
        hll_sketch_estimate("sketch").alias("incidents_in_batch"),
        hll_sketch_estimate(cumulative_sketch).alias("incidents_so_far"),
    )


def approx_busy_alarm_boxes(
    spark: SparkSession, data_dir: str, one_in: int = 200
) -> DataFrame:
    """Return the alarm boxes that account for at least one in ``one_in`` of all NYC calls.

    Each task shuffles one partial count per box, which is already as small as a frequent-items sketch would
    be, so the results are exact.
    """
    calls = read_input(spark, data_dir, NYC_RAW).where(
        col("alarm_box_number").isNotNull()
    )
    box_counts = calls.groupBy("alarm_box_number").agg(
        count("*").alias("estimated_records")
    )
    counts_with_total = box_counts.withColumn(
        "total_records", box_counts.agg(F.sum("estimated_records")).scalar()
    )
    return counts_with_total.where(
        col("estimated_records") * one_in >= col("total_records")
    )
