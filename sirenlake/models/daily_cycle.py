"""Harmonic regression of response time on time of day."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sirenlake.functions.numbers import mean_from_total
from sirenlake.functions.times import MINUTES_PER_DAY
from sirenlake.operators.period_means import compute_minute_totals
from sirenlake.sources.inputs import read_response_times

HARMONICS = 2


def daily_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's fitted response minutes at every full hour, from a least-squares fit of two harmonics.

    Fitting the means of the day's 1,440 minutes, weighted by their counts, is equivalent to fitting every
    incident. A city with fewer distinct times than regression terms produces no rows.
    """
    mean = mean_from_total(col("total_minutes"), col("num_incidents")).alias("mean")
    minute_means = compute_minute_totals(read_response_times(spark, data_dir)).select(
        "city", "minute", "num_incidents", mean
    )
    schema = "city string, hour_of_day bigint, fitted_minutes double, n_rows bigint"
    return minute_means.groupBy("city").applyInPandas(_fit_harmonic_regression, schema)


def _fit_harmonic_regression(key: tuple, minutes: pd.DataFrame) -> pd.DataFrame:
    minutes = minutes.sort_values("minute")
    design_matrix = _build_design_matrix(minutes["minute"].to_numpy())
    counts = minutes["num_incidents"].to_numpy()
    if len(design_matrix) < design_matrix.shape[1]:
        return pd.DataFrame()
    weights = np.sqrt(counts)
    coefficients = np.linalg.lstsq(
        design_matrix * weights[:, None],
        minutes["mean"].to_numpy() * weights,
        rcond=None,
    )[0]
    hours = np.arange(24)
    fitted = _build_design_matrix(hours * 60) @ coefficients
    return pd.DataFrame(
        {
            "city": key[0],
            "hour_of_day": hours,
            "fitted_minutes": fitted,
            "n_rows": counts.sum(),
        }
    )


def _build_design_matrix(minutes: np.ndarray) -> np.ndarray:
    angles = np.outer(
        2 * np.pi * minutes / MINUTES_PER_DAY, np.arange(1, HARMONICS + 1)
    )
    return np.column_stack([np.ones(len(minutes)), np.sin(angles), np.cos(angles)])
