"""The NYC star schema: incidents, areas, and the links between them. Key constraints are not enforced in storage."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from sirenlake.functions.evaluation import evaluate_once
from sirenlake.functions.times import real_date
from sirenlake.operators.joins import join_large, join_skewed, join_lookup
from sirenlake.operators.ordering import with_row_number
from sirenlake.session import materialize


@dataclass(frozen=True)
class StarSchema:
    """Joins and aggregations over the incidents, links and areas tables.

    Links are heavily skewed towards a few areas, so incident rows are never shuffled by area: they are either
    aggregated per ``area_id`` before the names are joined, or joined with :func:`join_lookup`.

    Attributes:
        incidents: ``incident_id`` (unique), ``incident_date``, ``time_hhmm``, ``response_minutes``.
        links: ``incident_id``, ``area_id``. Links may be duplicated or orphaned.
        areas: ``area_id`` (unique), ``area``. Names may be duplicated or null.
    """

    incidents: DataFrame
    links: DataFrame
    areas: DataFrame

    @property
    def named_areas(self) -> DataFrame:
        return self.areas.where(col("area").isNotNull())

    def linked_incidents(self) -> DataFrame:
        """Return one row per link to an existing incident."""
        return join_skewed(self.links, self.incidents, "incident_id")

    def fires(self) -> DataFrame:
        """Return one row per link from an existing incident to a named area."""
        return join_lookup(self.linked_incidents(), self.named_areas, "area_id")

    def count_by_area(self) -> DataFrame:
        """Return ``num_incidents`` per distinct ``area`` name, including null, with 0 for areas without a fire."""
        # Pre-aggregating reduces a heavily linked incident to one row per area, so the join has no hot key.
        link_counts = join_large(
            self.links.groupBy("incident_id", "area_id").count(),
            self.incidents,
            "incident_id",
        )
        per_area_id = link_counts.groupBy("area_id").agg(F.sum("count").alias("count"))
        total = coalesce(F.sum("count"), lit(0)).alias("num_incidents")
        return (
            self.areas.join(per_area_id, "area_id", "left").groupBy("area").agg(total)
        )

    def totals(self, by: Sequence[Column | str]) -> DataFrame:
        """Compute additive totals of the fires per named ``area`` and ``by``.

        ``num_incidents`` counts all fires, ``num_timed`` those with non-null ``response_minutes``, and
        ``total_minutes`` is the exact sum of those minutes.
        """
        per_area_id = (
            self.linked_incidents()
            .groupBy("area_id", *by)
            .agg(
                count("*").alias("num_incidents"),
                count("response_minutes").alias("num_timed"),
                F.sum("response_minutes").alias("total_minutes"),
            )
        )
        group_keys = per_area_id.columns[1 : len(by) + 1]
        measures = per_area_id.columns[len(by) + 1 :]
        sums = [F.sum(measure).alias(measure) for measure in measures]
        return (
            per_area_id.join(self.named_areas, "area_id")
            .groupBy("area", *group_keys)
            .agg(*sums)
        )

    def daily_totals(self) -> DataFrame:
        """Compute :meth:`totals` per ``day``, dropping fires with an invalid date."""
        return _filter_valid_dates(self.totals(["incident_date"]))

    def observed_days(self) -> DataFrame:
        """Return each valid ``day`` with at least one incident, linked or not."""
        return _filter_valid_dates(self.incidents.select("incident_date").distinct())

    def outer_join(self) -> DataFrame:
        """Left-join areas to links to incidents; ``link_incident_id`` is the incident id stored on the link.

        Spark cannot broadcast the preserved side of an outer join and would shuffle every link onto a
        few area ids. Instead, links get their area through a lookup join, and unlinked areas are unioned in.
        """
        links = self.links.select(
            "area_id", col("incident_id").alias("link_incident_id")
        )
        incidents = self.incidents.withColumn("link_incident_id", col("incident_id"))
        joined_links = join_skewed(links, incidents, "link_incident_id", "left")
        unlinked_areas = self.areas.join(
            self.links.select("area_id").distinct(), "area_id", "left_anti"
        )
        return join_lookup(joined_links, self.areas, "area_id").unionByName(
            unlinked_areas, allowMissingColumns=True
        )


def _filter_valid_dates(df: DataFrame) -> DataFrame:
    day = evaluate_once(real_date(col("incident_date")))
    return df.withColumn("day", day).where(col("day").isNotNull()).drop("incident_date")


def get_first_seen_areas(records: DataFrame) -> DataFrame:
    """Return each distinct non-null borough as ``area``, with its minimum ``seq`` as ``first_seq``."""
    area_names = records.select(col("incident_borough").alias("area"), "seq").where(
        col("area").isNotNull()
    )
    return area_names.groupBy("area").agg(F.min("seq").alias("first_seq"))


def build_new_areas(seen_areas: DataFrame, areas: DataFrame, last_id: int) -> DataFrame:
    """Return the ``seen_areas`` missing from ``areas``, assigning ids after ``last_id`` in first-seen order."""
    new_areas = materialize(seen_areas.join(areas, "area", "left_anti"))
    return with_row_number(new_areas, ["first_seq"], "area_id", last_id)


def get_canonical_area_ids(areas: DataFrame) -> DataFrame:
    """Return the lowest ``area_id`` for each area name, which is the id used for linking."""
    return areas.groupBy("area").agg(F.min("area_id").alias("area_id"))


def build_links(incidents: DataFrame, areas: DataFrame) -> DataFrame:
    """Link each ``incident_id`` to its area's canonical id. Incidents without a matching area get no link."""
    return join_lookup(
        incidents.select("incident_id", "area"), get_canonical_area_ids(areas), "area"
    ).select("incident_id", "area_id")
