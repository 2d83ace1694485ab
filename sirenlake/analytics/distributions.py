"""The distribution of stored response times in each city and period."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    greatest,
    least,
    lit,
    row_number,
    xxhash64,
)

from sirenlake.functions.numbers import to_hundredths
from sirenlake.operators.ordering import top_k_per_group
from sirenlake.operators.quantiles import histogram, percentile, with_places
from sirenlake.sources.inputs import read_response_times

STRATUM_COLUMNS = ("city", "period")

LAST_MINUTE_BIN = 30
MIN_BOOTSTRAP_ROWS = 30


def read_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incident count ``n`` per city, period and response time in integer ``hundredths`` of a minute."""
    counts = histogram(
        read_response_times(spark, data_dir), STRATUM_COLUMNS, "response_minutes"
    )
    return counts.select(
        *STRATUM_COLUMNS,
        to_hundredths(col("response_minutes")).alias("hundredths"),
        "n",
    )


def period_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail response time percentiles, which are more robust to outliers than means."""
    percentiles = [
        (percentile("hundredths", rank) / 100).alias(f"p{rank}_minutes")
        for rank in (50, 90, 99)
    ]
    return (
        with_places(read_histograms(spark, data_dir), STRATUM_COLUMNS, "hundredths")
        .groupBy(*STRATUM_COLUMNS)
        .agg(
            F.sum("n").alias("num_incidents"),
            *percentiles,
            (F.max("hundredths") / 100).alias("max_minutes"),
        )
    )


def response_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per one-minute response time bin, with the cumulative share through each bin.

    Bin -1 holds all negative values and the last bin holds all values of 30 minutes or more.
    """
    minute_bin = greatest(
        lit(-1), least(floor("response_minutes").cast("long"), lit(LAST_MINUTE_BIN))
    )
    counts = histogram(
        read_response_times(spark, data_dir).withColumn("minute_bin", minute_bin),
        STRATUM_COLUMNS,
        "minute_bin",
    )
    cumulative_share = (col("last_place") / col("size")).alias("cumulative_share")
    cumulative_counts = with_places(counts, STRATUM_COLUMNS, "minute_bin")
    return cumulative_counts.select(
        *STRATUM_COLUMNS,
        "minute_bin",
        col("n").alias("num_incidents"),
        cumulative_share,
    )


def period_stratified_sample(
    spark: SparkSession, data_dir: str, k: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample of ``k`` incidents per city and period, with sampling weights.

    Each incident is hashed to a sampling key between 0 and 1 and the lowest keys are selected, so the sample
    does not depend on row order or partitioning. High keys are filtered out before sorting: the threshold
    keeps 2k + 200 rows on average, and fewer than k with probability below 1e-40.
    """
    incidents = read_response_times(spark, data_dir)
    stratum_sizes = broadcast(
        incidents.groupBy(*STRATUM_COLUMNS).count()
    )  # At most 2 cities times 13 periods.
    sampling_key = xxhash64(lit(seed), "city", "incident_id") / 2.0**64 + 0.5
    candidates = incidents.withColumn("lot", sampling_key).join(
        stratum_sizes, list(STRATUM_COLUMNS)
    )
    sampled = top_k_per_group(
        candidates.where(col("lot") * col("count") <= 2 * k + 200),
        STRATUM_COLUMNS,
        ["lot", "incident_id"],
        k,
    )
    return sampled.select(
        *STRATUM_COLUMNS,
        row_number()
        .over(Window.partitionBy(*STRATUM_COLUMNS).orderBy("incident_id"))
        .cast("long")
        .alias("sample_no"),
        "incident_id",
        col("response_minutes").cast("double"),
        (col("count") / least("count", lit(k))).alias("weight"),
    )


def bootstrap_p90_intervals(
    spark: SparkSession, data_dir: str, resamples: int = 4000, seed: int = 0
) -> DataFrame:
    """Compute the 90th percentile and its 95% bootstrap CI for each city and period with at least 30 incidents.

    Resampling n rows is equivalent to drawing n uniform positions in the sorted data, and the k-th order
    statistic of n uniform variables follows Beta(k, n - k + 1). A single Beta draw therefore gives a
    resample's percentile exactly, without generating its other rows.
    """

    def compute_interval(key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values("hundredths")
        minutes = counts["hundredths"].to_numpy() / 100
        cumulative_counts = counts["n"].to_numpy().cumsum()
        n = int(cumulative_counts[-1])
        k = -(-9 * n // 10)
        rng = np.random.default_rng([seed, zlib.crc32(" ".join(key).encode())])
        resampled_p90s = minutes[
            cumulative_counts.searchsorted(n * rng.beta(k, n - k + 1, resamples))
        ]
        ci_low, ci_high = np.quantile(
            resampled_p90s, [0.025, 0.975], method="inverted_cdf"
        )
        return pd.DataFrame(
            [(*key, n, minutes[cumulative_counts.searchsorted(k)], ci_low, ci_high)]
        )

    schema = "city string, period string, num_incidents bigint, p90_minutes double, ci_low double, ci_high double"
    intervals = (
        read_histograms(spark, data_dir)
        .groupBy(*STRATUM_COLUMNS)
        .applyInPandas(compute_interval, schema)
    )
    return intervals.where(col("num_incidents") >= MIN_BOOTSTRAP_ROWS)
