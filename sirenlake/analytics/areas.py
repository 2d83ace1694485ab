"""Area-level analyses of stored NYC fire incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, get, grouping_id, lit, when

from sirenlake.functions.numbers import mean_from_total
from sirenlake.functions.periods import period
from sirenlake.operators.joins import join_large, join_lookup
from sirenlake.operators.ordering import top_k_per_group
from sirenlake.operators.quantiles import percentile, with_places
from sirenlake.sources.inputs import read_star

ALL = "ALL"

# Aggregation level names for a cube over area and period, indexed by grouping id.
_AGGREGATION_LEVELS = ("cell", "area", "period", "all")


def incidents_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored fires per area name, returning zero for areas that have none."""
    return read_star(spark, data_dir).count_by_area()


def area_incident_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer-join areas to their links and incidents, keeping unmatched areas and links."""
    joined = read_star(spark, data_dir).outer_join()
    minutes = col("response_minutes").cast("double")
    return joined.select(
        "area_id",
        "area",
        "link_incident_id",
        "incident_id",
        "incident_date",
        "time_hhmm",
        minutes,
    )


def area_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fire counts and mean response time by area and period, with subtotals and a grand total."""
    cube = (
        read_star(spark, data_dir)
        .totals([period()])
        .cube("area", "period")
        .agg(
            get(lit(list(_AGGREGATION_LEVELS)), grouping_id().cast("int")).alias(
                "level"
            ),
            F.sum("num_incidents").alias("num_incidents"),
            mean_from_total(F.sum("total_minutes"), F.sum("num_timed")).alias(
                "avg_response_minutes"
            ),
        )
    )
    return cube.select(
        "level", "area", "period", "num_incidents", "avg_response_minutes"
    ).fillna(ALL)


def slowest_responses_per_area(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the ``k`` slowest responses per area and period, counting each incident once per area."""
    star = read_star(spark, data_dir)
    incident_areas = (
        join_lookup(star.links, star.named_areas, "area_id")
        .select("incident_id", "area")
        .distinct()
    )
    timed_incidents = star.incidents.where(col("response_minutes").isNotNull())
    fires = join_large(incident_areas, timed_incidents, "incident_id").select(
        "*", period()
    )
    slowest = top_k_per_group(
        fires, ["area", "period"], [desc("response_minutes"), "incident_id"], k
    )
    minutes = col("response_minutes").cast("double")
    return slowest.select(
        "area", "period", "position", "incident_id", "incident_date", minutes
    )


def response_target_compliance(
    spark: SparkSession, data_dir: str, target_minutes: float = 7.0, percent: int = 90
) -> DataFrame:
    """Compute each area's response time at the ``percent`` percentile and check it against the target."""
    counts = (
        read_star(spark, data_dir)
        .totals(["response_minutes"])
        .withColumnRenamed("num_timed", "n")
    )
    on_time_count = F.sum(
        when(col("response_minutes") <= target_minutes, col("n")).otherwise(0)
    )
    percentile_minutes = percentile("response_minutes", percent).cast("double")
    return (
        with_places(
            counts.dropna(subset="response_minutes"), ["area"], "response_minutes"
        )
        .groupBy("area")
        .agg(
            F.sum("n").alias("num_incidents"),
            (on_time_count / F.sum("n")).alias("on_time_share"),
            percentile_minutes.alias("needed_minutes"),
            (percentile_minutes <= target_minutes).alias("meets_target"),
        )
    )
