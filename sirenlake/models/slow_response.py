"""Scoring LA dispatches by their probability of a slow response."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sirenlake.models.features import category_encoder, hour_of_day, split_train_holdout
from sirenlake.operators.quantiles import histogram, percentile, with_places
from sirenlake.operators.validation import la_responses
from sirenlake.schemas import LA_RAW
from sirenlake.session import materialize
from sirenlake.sources.inputs import read_input

FEATURE_COLUMNS = ("hour", "first_in_district", "unit_type")
SLOW_PERCENTILE = 90


@dataclass(frozen=True)
class SlowResponseModel:
    """A logistic regression that predicts whether a response takes longer than ``slow_after_minutes``."""

    slow_after_minutes: Decimal
    regression: PipelineModel

    @classmethod
    def fit(cls, responses: DataFrame) -> SlowResponseModel:
        """Fit the model, labelling responses above the 90th percentile as slow. Requires at least one response.

        Responses are pre-aggregated by features and label, so the solver never iterates over individual rows.
        """
        ranked = with_places(
            histogram(responses, [], "response_minutes"), [], "response_minutes"
        )
        threshold = ranked.agg(percentile("response_minutes", SLOW_PERCENTILE)).first()[
            0
        ]
        label = (col("response_minutes") > threshold).cast("double").alias("label")
        train_df = materialize(
            responses.withColumn("hour", hour_of_day())
            .groupBy(*FEATURE_COLUMNS, label)
            .count()
        )
        logistic = LogisticRegression(
            family="binomial", weightCol="count", regParam=1e-3, maxIter=20
        )
        return cls(
            threshold,
            Pipeline(
                stages=[category_encoder(FEATURE_COLUMNS, width=2**14), logistic]
            ).fit(train_df),
        )

    def score(self, dispatches: DataFrame) -> DataFrame:
        """Add a ``slow_probability`` column to ``dispatches``."""
        scored = self.regression.transform(dispatches.withColumn("hour", hour_of_day()))
        return scored.select(
            *dispatches.columns,
            vector_to_array("probability")[1].alias("slow_probability"),
        )


def slow_response_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``is_slow`` and ``slow_probability`` for the latest 20% of batches, trained on the earlier batches."""
    responses = la_responses(read_input(spark, data_dir, LA_RAW), wrap_midnight=True)
    train_df, holdout_df = split_train_holdout(responses, "batch_no")
    if train_df.isEmpty():
        return holdout_df.limit(0).select(
            "seq", lit(False).alias("is_slow"), lit(0.0).alias("slow_probability")
        )
    model = SlowResponseModel.fit(train_df)
    is_slow = (col("response_minutes") > model.slow_after_minutes).alias("is_slow")
    return model.score(holdout_df).select("seq", is_slow, "slow_probability")
