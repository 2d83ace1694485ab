"""Forecasting each NYC area's daily number of fires."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, inline, lit

from sirenlake.session import materialize
from sirenlake.sources.inputs import read_star

HORIZON_DAYS = 28

# Half-lives of the exponential recency weights, in observed days. The full history is always used.
LEVEL_HALF_LIFE = 45
CALENDAR_HALF_LIFE = 3 * 365

_DAYS_PER_YEAR = 365.25

# Days whose absolute residual, in log fire counts, exceeds this threshold are progressively down-weighted.
_HUBER_DELTA = 0.1
_IRLS_ITERATIONS = 10

# Shrinks weekday and seasonal effects towards zero with the weight of this many days; matters for a short history.
_RIDGE_PENALTY = 3.0


def calendar_weights(
    city_daily_counts: Mapping[date, int], days: Sequence[date]
) -> list[float]:
    """Return the weekday and seasonal multiplier for each of ``days``, relative to a typical day.

    Fits a ridge-penalised Huber regression to the city's log daily fire counts, for robustness to outliers
    such as storm days.
    """
    if not city_daily_counts:
        return [1.0] * len(days)

    def build_design_matrix(dates: Sequence[date]) -> np.ndarray:
        ordinals = np.array([day.toordinal() for day in dates], dtype=int)
        angles = 2 * np.pi * ordinals / _DAYS_PER_YEAR
        return np.column_stack(
            [
                np.ones(len(dates)),
                np.eye(7)[ordinals % 7],
                np.sin(angles),
                np.cos(angles),
            ]
        )

    train_days = sorted(city_daily_counts)
    design_matrix = build_design_matrix(train_days)
    log_counts = np.log([city_daily_counts[day] for day in train_days])
    log_counts, huber_weights = log_counts - np.median(log_counts), np.ones(
        len(log_counts)
    )
    penalty = np.diag([0, *[_RIDGE_PENALTY] * (design_matrix.shape[1] - 1)])
    for _ in range(_IRLS_ITERATIONS):
        weighted = (
            design_matrix.T
            * huber_weights
            * _recency_weights(len(log_counts), CALENDAR_HALF_LIFE)
        )
        coefficients = np.linalg.solve(
            weighted @ design_matrix + penalty, weighted @ log_counts
        )
        huber_weights = _HUBER_DELTA / np.maximum(
            np.abs(log_counts - design_matrix @ coefficients), _HUBER_DELTA
        )
    return np.exp(build_design_matrix(days) @ coefficients).tolist()


def forecast_area_incidents(
    areas: DataFrame,
    history: DataFrame,
    train_days: Sequence[date],
    days: Sequence[date],
) -> DataFrame:
    """Return ``forecast_incidents`` for each ``area`` on the given ``days``, trained on all ``train_days``.

    A forecast is the city's calendar weight for the day times the area's level, which is the recency-weighted
    median of its counts divided by the calendar weights. ``history`` holds ``num_incidents`` per ``area`` and
    ``day``, omitting zero-count days. The result is empty if there are no training days.
    """
    train_days, days = sorted(train_days), days if train_days else []
    weights = calendar_weights(
        dict(history.groupBy("day").sum("num_incidents").collect()),
        [*train_days, *days],
    )
    recency = _recency_weights(len(train_days), LEVEL_HALF_LIFE)
    train_weights = {
        "day": pa.array(train_days, pa.date32()),
        "weight": np.array(weights[: len(recency)]),
        "recency": recency,
    }

    # In descending order the omitted zero-count days would come last. If the median is among them, the cumulative
    # weight never reaches half the total and the level defaults to 0.
    level = col("num_incidents") / col("weight")
    cumulative_weight = F.sum("recency").over(
        Window.partitionBy("area").orderBy(level.desc(), "day")
    )
    levels = (
        history.join(
            history.sparkSession.createDataFrame(pa.table(train_weights)), "day"
        )
        .withColumn("reached", cumulative_weight)
        .where(col("reached") >= float(recency.sum()) / 2)
        .groupBy("area")
        .agg(F.max(level).alias("level"))
    )
    horizon_json = json.dumps(
        [
            {"day": str(day), "weight": weight}
            for day, weight in zip(days, weights[len(train_days) :])
        ]
    )
    return (
        areas.join(levels, "area", "left")
        .select(
            "area",
            "level",
            inline(
                from_json(lit(horizon_json), "array<struct<day: date, weight: double>>")
            ),
        )
        .select(
            "area",
            "day",
            (coalesce("level", lit(0.0)) * col("weight")).alias("forecast_incidents"),
        )
    )


def area_fire_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's actual and forecast fire counts for the last 28 observed days, trained on earlier days."""
    star = read_star(spark, data_dir)
    observed_days = sorted(row.day for row in star.observed_days().collect())
    train_days = observed_days[:-HORIZON_DAYS]
    holdout_days = observed_days[-HORIZON_DAYS:]
    counts = materialize(star.daily_totals().select("area", "day", "num_incidents"))
    history = counts.where(
        ~col("day").cast("string").isin(list(map(str, holdout_days)))
    )
    return (
        forecast_area_incidents(
            star.named_areas.select("area").distinct(),
            history,
            train_days,
            holdout_days,
        )
        .join(counts, ["area", "day"], "left")
        .select(
            "area",
            col("day").cast("string").alias("incident_date"),
            "num_incidents",
            "forecast_incidents",
        )
        .fillna({"num_incidents": 0})
    )


def _recency_weights(n_days: int, half_life: int) -> np.ndarray:
    """Return exponential decay weights in chronological order; the most recent day has weight 1."""
    return 0.5 ** (np.arange(n_days)[::-1] / half_life)
