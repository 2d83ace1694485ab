"""Response time statistics that are robust to outliers such as clock errors and extreme delays.

Both methods are iterative, but the incidents are read once: iterations run over histograms of minutes at
two-decimal precision, whose size depends on the range of the response times rather than the row count.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sirenlake.analytics.distributions import STRATUM_COLUMNS, read_histograms
from sirenlake.functions.numbers import to_hundredths
from sirenlake.functions.periods import period
from sirenlake.operators.quantiles import median, with_places
from sirenlake.sources.inputs import read_star

CLIP_DEVIATIONS = 3


def clipped_period_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's period means after iteratively dropping values beyond three standard deviations."""
    schema = "city string, period string, n_kept bigint, n_dropped bigint, n_rounds bigint, avg_response_minutes double"
    return (
        read_histograms(spark, data_dir)
        .groupBy(*STRATUM_COLUMNS)
        .applyInPandas(_sigma_clip_histogram, schema)
    )


def _sigma_clip_histogram(key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
    """Sigma-clip one histogram by narrowing an index range over its sorted values until it converges.

    The bounds use exact integer arithmetic, so a value exactly on the threshold is always kept.
    """
    counts = counts.sort_values("hundredths")
    values = counts["hundredths"].tolist()
    weights = counts["n"].tolist()
    prefix_sums = [
        list(accumulate((n * v**power for v, n in zip(values, weights)), initial=0))
        for power in range(3)
    ]
    low, high, iterations = 0, len(values), 0
    while True:
        n, total, sum_squares = (sums[high] - sums[low] for sums in prefix_sums)
        scaled_threshold = math.isqrt(CLIP_DEVIATIONS**2 * (n * sum_squares - total**2))
        new_low = bisect_left(
            values, total - scaled_threshold, low, high, key=n.__mul__
        )
        new_high = bisect_right(
            values, total + scaled_threshold, low, high, key=n.__mul__
        )
        if (new_low, new_high) == (low, high):
            return pd.DataFrame(
                [(*key, n, sum(weights) - n, iterations, total / 100 / n)]
            )
        low, high, iterations = new_low, new_high, iterations + 1


def area_period_median_polish(
    spark: SparkSession, data_dir: str, sweeps: int = 5
) -> DataFrame:
    """Fit NYC's response time as an area effect plus a period effect, using Tukey's median polish.

    Each sweep sets the area effects, then the period effects, to the exact median of the residuals from the
    other factor. Effects are in hundredths and only ever halved, so doubles represent them exactly.
    """
    cells = (
        read_star(spark, data_dir)
        .totals([period(), "response_minutes"])
        .where(col("response_minutes").isNotNull())
        .withColumns(
            {"value": to_hundredths(col("response_minutes")), "n": col("num_incidents")}
        )
        .select("area", "period", "value", "n")
        .withColumn("period_effect", lit(0.0))
    )
    effects = {
        factor: median("residual", over=Window.partitionBy(factor))
        for factor in ("area", "period")
    }
    for factor, other_factor in [("area", "period"), ("period", "area")] * sweeps:
        residuals = cells.withColumn(
            "residual", col("value") - col(f"{other_factor}_effect")
        )
        cells = with_places(residuals, [factor], "residual").withColumn(
            f"{factor}_effect", effects[factor]
        )
    fitted = (col("area_effect") + col("period_effect")) / 100
    return cells.groupBy("area", "period").agg(
        F.sum("n").alias("num_incidents"), F.max(fitted).alias("fitted_minutes")
    )
