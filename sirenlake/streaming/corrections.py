"""Incrementally maintained counts and means that use only the latest record for each NYC incident."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from sirenlake.functions.numbers import MINUTES_TYPE, mean_from_total
from sirenlake.functions.periods import period
from sirenlake.operators.joins import build_key_filter
from sirenlake.operators.validation import nyc_fires
from sirenlake.plans.ledger import register_new_records
from sirenlake.plans.merges import has_incident_number
from sirenlake.schemas import NYC_RAW, Table
from sirenlake.session import run_concurrently, materialize
from sirenlake.sources.store import Store, Transaction
from sirenlake.streaming.runner import AVAILABLE_NOW, TriggerOptions, read_inbox, start

_GROUP_COLUMNS = {"area": "string", "period": "string"}

# An incident whose latest record is not a fire is kept with a null period, so an older record cannot restore it.
CURRENT_FIRES = Table(
    "nyc_current_fires",
    {
        "incident_number": "string",
        "seq": "bigint",
        **_GROUP_COLUMNS,
        "response_minutes": MINUTES_TYPE,
    },
    key=("incident_number",),
)
CORRECTED_SUMMARY = Table(
    "nyc_corrected_summary",
    {
        **_GROUP_COLUMNS,
        "num_incidents": "bigint",
        "avg_response_minutes": "double",
        "total_minutes": "decimal(32,2)",
    },
)
UNCOUNTED_RECORDS = Table("nyc_uncounted_records", NYC_RAW.columns)


def start_corrected_summary(
    inbox: str, store: Store, pace: TriggerOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that maintains fire counts and mean response minutes per area and period.

    A correction, however late, may add a fire, change its response time, move it to another group or retract it.
    Records without an incident number are quarantined. Neither arrival order nor replays affect the result.
    """

    def quarantine_records(transaction: Transaction, raw: DataFrame) -> None:
        if (
            new_records := register_new_records(transaction, UNCOUNTED_RECORDS, raw)
        ) is not None:
            transaction.append(UNCOUNTED_RECORDS, new_records)

    def write_batch(transaction: Transaction, raw: DataFrame) -> None:
        # Spark does not prune columns in a micro-batch, so each additional pass would decode its files in full.
        versions = materialize(_to_incident_versions(raw))
        run_concurrently(
            store.spark,
            lambda: apply_corrections(
                transaction, versions.where(has_incident_number()).drop("unnumbered")
            ),
            lambda: quarantine_records(
                transaction,
                versions.where(~has_incident_number()).select("unnumbered.*"),
            ),
        )

    return start(
        CORRECTED_SUMMARY,
        read_inbox(store.spark, inbox, NYC_RAW, pace),
        store,
        write_batch,
        pace,
    )


def apply_corrections(transaction: Transaction, versions: DataFrame) -> None:
    """Upsert the affected incidents, retracting their previous values from the summary and adding the latest.

    ``versions`` has the columns of ``CURRENT_FIRES``, with one row per incoming record, and is read several times.
    """
    # Process fires and non-fire records in separate tasks, so that each task sorts only part of an input split.
    incoming = versions.where("period IS NOT NULL").union(
        versions.where("period IS NULL")
    )
    previous = CURRENT_FIRES.empty(transaction.spark)
    if transaction.has_table(CURRENT_FIRES):
        affected_keys = materialize(incoming.select("incident_number").distinct())
        previous = materialize(
            transaction.read(
                CURRENT_FIRES, build_key_filter(affected_keys, are_distinct=True)
            )
        )
    latest = materialize(_get_latest_versions(incoming.unionByName(previous)))

    def to_deltas(incidents: DataFrame, sign: int) -> DataFrame:
        return incidents.dropna(subset="period").select(
            *_GROUP_COLUMNS, lit(sign), sign * col("response_minutes")
        )

    count = F.sum("num_incidents")
    total = F.sum("total_minutes")
    summary = (
        transaction.read(CORRECTED_SUMMARY)
        .select(*_GROUP_COLUMNS, "num_incidents", "total_minutes")
        .union(to_deltas(previous, -1))
        .union(to_deltas(latest, 1))
        .groupBy(*_GROUP_COLUMNS)
        .agg(count.alias("num_incidents"), total.alias("total_minutes"))
        .where(col("num_incidents") > 0)
        .withColumn(
            "avg_response_minutes",
            mean_from_total(col("total_minutes"), col("num_incidents")),
        )
    )
    run_concurrently(
        transaction.spark,
        lambda: transaction.upsert(CURRENT_FIRES, latest),
        lambda: transaction.replace(CORRECTED_SUMMARY, summary),
    )


def _to_incident_versions(raw: DataFrame) -> DataFrame:
    """Convert records to incident versions. A record with no incident number is kept in full in ``unnumbered``."""
    return nyc_fires(raw, keep_others=True).select(
        "incident_number",
        "seq",
        "area",
        when(col("is_fire"), period()).alias("period"),
        "response_minutes",
        when(~has_incident_number(), struct(*raw.columns)).alias("unnumbered"),
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    version = struct("seq", *_GROUP_COLUMNS, "response_minutes")
    return (
        versions.groupBy("incident_number")
        .agg(F.max(version).alias("latest"))
        .select("incident_number", "latest.*")
    )
