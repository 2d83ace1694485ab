"""K-means clustering of LA districts by the time-of-day distribution of their calls."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    col,
    get,
    lit,
    sqrt,
    when,
    zip_with,
)

from sirenlake.functions.periods import period, period_labels
from sirenlake.operators.validation import la_responses
from sirenlake.schemas import LA_RAW
from sirenlake.session import materialize
from sirenlake.sources.inputs import read_input

MAX_ITERATIONS = 500
MAX_STARTS = 20


def district_profiles(responses: DataFrame) -> DataFrame:
    """Return each district's ``num_responses`` and ``profile``, its share of responses per period of the day."""
    per_period = (
        responses.dropna(subset="first_in_district")
        .groupBy("first_in_district", period())
        .count()
    )
    total = F.sum("count")
    shares = [
        F.sum(when(col("period") == label, col("count")).otherwise(0)) / total
        for label in period_labels()
    ]
    return per_period.groupBy("first_in_district").agg(
        total.alias("num_responses"), array(*shares).alias("profile")
    )


def district_profile_clusters(
    spark: SparkSession, data_dir: str, k: int = 4
) -> DataFrame:
    """Return the k-means cluster of each district's profile and the Euclidean distance to its centroid.

    Clusters are numbered in order of their lowest district. There are fewer than ``k`` clusters only if there
    are fewer than ``k`` distinct profiles.
    """
    profiles = materialize(
        district_profiles(la_responses(read_input(spark, data_dir, LA_RAW)))
    )
    k = profiles.select("profile").distinct().limit(k).count()
    cluster_no, distance = lit(1), lit(0.0)
    if k > 1:
        features_df = profiles.withColumn("features", array_to_vector("profile"))
        model, cluster_order = _fit_kmeans(features_df, k)
        profiles = model.transform(features_df)
        centroid = get(array(*map(lit, model.clusterCenters())), "prediction")
        squared_diffs = zip_with(
            "profile", centroid, lambda share, mean: (share - mean) ** 2
        )
        cluster_no = array_position(lit(cluster_order), col("prediction"))
        distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return profiles.select(
        "first_in_district",
        "num_responses",
        cluster_no.cast("long").alias("cluster_no"),
        distance.alias("distance"),
    )


def _fit_kmeans(features_df: DataFrame, k: int) -> tuple[KMeansModel, list[int]]:
    """Return a converged model with no empty clusters, and its cluster ids ordered by lowest district."""
    for seed in range(MAX_STARTS):
        model = KMeans(
            k=k, initSteps=k, seed=seed, tol=1e-12, maxIter=MAX_ITERATIONS
        ).fit(features_df)
        min_districts = (
            model.transform(features_df)
            .groupBy("prediction")
            .agg(F.min("first_in_district").alias("first"))
            .take(k)
        )
        if len(min_districts) == k:
            return model, [
                row.prediction
                for row in sorted(min_districts, key=lambda row: row.first)
            ]
    raise RuntimeError(f"k-means left a cluster empty in each of {MAX_STARTS} starts")
