"""Predicting NYC response time from a fire's time, location and classification."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    weekday,
)

from sirenlake.functions.times import real_date
from sirenlake.models.features import category_encoder, hour_of_day, split_train_holdout
from sirenlake.operators.joins import join_lookup
from sirenlake.operators.validation import nyc_fires
from sirenlake.schemas import NYC_RAW
from sirenlake.session import materialize
from sirenlake.sources.inputs import read_input

FEATURE_COLUMNS = ("hour", "weekday", "area", "incident_classification")

# Pseudo-count for shrinkage: each alarm box is treated as having this many extra fires with zero residual.
BOX_PRIOR_FIRES = 6


@dataclass(frozen=True)
class ResponseTimeModel:
    """A ridge regression on the low-cardinality features, plus a per-alarm-box effect with shrinkage.

    The target is log(1 + minutes), so outliers have little influence and predictions lie near the median. The
    box effects are kept in a DataFrame because the number of boxes is unbounded.
    """

    regression: PipelineModel
    box_effects: DataFrame

    @classmethod
    def fit(cls, fires: DataFrame) -> ResponseTimeModel:
        """Fit the model in a single scan of ``fires``. Requires at least one fire with a valid ``day``."""
        label = log1p(greatest("response_minutes", lit(0)))
        n = F.sum("n")
        total = F.sum("total")
        per_box = _with_time_features(fires).groupBy(
            *FEATURE_COLUMNS, "alarm_box_number"
        )
        box_totals = materialize(
            per_box.agg(count("*").alias("n"), F.sum(label).alias("total"))
        )
        train_df = materialize(
            box_totals.groupBy(*FEATURE_COLUMNS).agg(
                (total / n).alias("label"), n.alias("n")
            )
        )
        ridge = LinearRegression(weightCol="n", solver="normal", regParam=1e-3)
        regression = Pipeline(
            stages=[category_encoder(FEATURE_COLUMNS, width=512), ridge]
        ).fit(train_df)

        effect = (total - F.sum(col("n") * col("prediction"))) / (n + BOX_PRIOR_FIRES)
        box_effects = (
            regression.transform(box_totals)
            .groupBy("alarm_box_number")
            .agg(effect.alias("box_effect"))
        )
        return cls(regression, materialize(box_effects))

    def predict(self, fires: DataFrame) -> DataFrame:
        """Add a ``predicted_minutes`` column to ``fires``."""
        scored = self.regression.transform(
            join_lookup(
                _with_time_features(fires), self.box_effects, "alarm_box_number", "left"
            )
        )
        minutes = expm1(col("prediction") + coalesce("box_effect", lit(0.0)))
        return scored.select(
            *fires.columns, greatest(minutes, lit(0.0)).alias("predicted_minutes")
        )


def _with_time_features(fires: DataFrame) -> DataFrame:
    return fires.withColumns({"hour": hour_of_day(), "weekday": weekday("day")})


def response_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted minutes for fires on the latest 20% of dates, trained on the earlier dates."""
    fires = nyc_fires(read_input(spark, data_dir, NYC_RAW)).select(
        "seq",
        "incident_date",
        real_date(col("incident_date")).alias("day"),
        "time_hhmm",
        "area",
        "alarm_box_number",
        "incident_classification",
        col("response_minutes").cast("double"),
    )
    train_df, holdout_df = split_train_holdout(
        fires.dropna(subset="day"), "incident_date"
    )
    if train_df.isEmpty():
        predictions = holdout_df.limit(0).withColumn("predicted_minutes", lit(0.0))
    else:
        predictions = ResponseTimeModel.fit(train_df).predict(holdout_df)
    return predictions.select("seq", "response_minutes", "predicted_minutes")
