"""Shared helpers for the predictive models: time-based train/holdout split and categorical encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sirenlake.functions.numbers import ceil_fraction, int_div
from sirenlake.functions.times import minute_of_day
from sirenlake.operators.quantiles import with_places


def split_train_holdout(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split into training and holdout sets, holding out the top 20% (rounded up) of the column's distinct values."""
    ranked_values = with_places(
        df.select(column, lit(1).alias("n")).distinct(), [], column
    )
    is_holdout = col("last_place") > col("size") - ceil_fraction(col("size"), 1, 5)
    cutoff = lit(ranked_values.where(is_holdout).agg(F.min(column)).first()[0])
    return df.where(col(column) < cutoff), df.where(col(column) >= cutoff)


def hour_of_day() -> Column:
    """Extract the hour from ``time_hhmm``, or null if the time is malformed."""
    return int_div(minute_of_day(col("time_hhmm")), 60)


def category_encoder(columns: Sequence[str], width: int) -> FeatureHasher:
    """Build a hashing one-hot encoder, which needs no vocabulary and handles null and unseen values."""
    input_cols = list(columns)
    return FeatureHasher(
        inputCols=input_cols,
        categoricalCols=input_cols,
        outputCol="features",
        numFeatures=width,
    )
