"""Repair the stored NYC area and link tables, whose key constraints have never been enforced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from sirenlake.functions.names import normalize_name
from sirenlake.operators.joins import join_large, join_lookup
from sirenlake.plans.nyc import open_store_with_history, read_stored_star
from sirenlake.schemas import AREAS, INCIDENT_AREAS, Table
from sirenlake.session import materialize
from sirenlake.sources.store import Transaction

MERGED_AREAS = Table(
    "merged_areas", {"area_id": "bigint", "area": "string", "merged_into": "bigint"}
)
DANGLING_LINKS = Table(
    "dangling_links",
    {**INCIDENT_AREAS.columns, "n_links": "bigint", "reason": "string"},
)

# Link table schema written by a repair. Readers that use the INCIDENT_AREAS schema do not see n_links.
_COUNTED_LINKS = INCIDENT_AREAS.with_columns(n_links="bigint")


def repair_star(transaction: Transaction) -> None:
    """Deduplicate areas by normalized name, remap their links, and remove dangling and duplicate links.

    Among matching areas, the lowest ID is canonical and keeps its spelling; areas with a null name are never
    merged. The merged ID mappings and the dangling links, with their reason, are appended to audit tables.
    Incidents are not modified, and a rerun leaves the areas and the linked ID pairs unchanged.
    """
    star = read_stored_star(transaction)
    area_id = col("area_id")
    canonical_id = col("merged_into")
    name_window = Window.partitionBy(
        normalize_name(col("area")), when(isnull("area"), area_id)
    )
    areas_df = materialize(
        star.areas.withColumn("merged_into", F.min(area_id).over(name_window))
    )

    # Aggregate before joining to limit skew: a heavily linked incident is reduced to one row per area.
    link_counts_df = star.links.groupBy("incident_id", "area_id").agg(
        count("*").alias("n_links")
    )
    incidents_df = star.incidents.select("incident_id", lit(True).alias("has_incident"))
    resolved_df = join_lookup(
        materialize(join_large(link_counts_df, incidents_df, "incident_id", "left")),
        areas_df,
        "area_id",
        "left",
    )
    reason = when(isnull("has_incident"), "no_incident").when(
        canonical_id.isNull(), "no_area"
    )
    valid_link_groups = resolved_df.where(reason.isNull()).groupBy(
        "incident_id", canonical_id.alias("area_id")
    )

    transaction.drop(AREAS, INCIDENT_AREAS)
    transaction.append_all(
        {
            AREAS: areas_df.where(area_id == canonical_id),
            MERGED_AREAS: areas_df.where(area_id != canonical_id),
            _COUNTED_LINKS: valid_link_groups.agg(F.sum("n_links").alias("n_links")),
            DANGLING_LINKS: resolved_df.withColumn("reason", reason).where(
                reason.isNotNull()
            ),
        }
    )


def star_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair a copy of the stored areas and links, and return each link with its count before deduplication."""
    store = open_store_with_history(spark, data_dir, out_dir)
    with store.transaction() as transaction:
        repair_star(transaction)
    snapshot = store.snapshot()
    links_df = join_lookup(
        snapshot.read(_COUNTED_LINKS), snapshot.read(AREAS), "area_id"
    )
    return links_df.select("incident_id", "area_id", "area", "n_links")
