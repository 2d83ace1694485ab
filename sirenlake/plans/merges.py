"""Incremental merges that keep the stored NYC tables up to date.

A ledger identifies which incoming records are new, and only the keys they affect are read and written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    when,
)

from sirenlake.functions.numbers import mean_from_total
from sirenlake.operators.ordering import max_or_zero
from sirenlake.operators.validation import nyc_fires
from sirenlake.plans.folding import upsert_aggregates
from sirenlake.plans.ledger import register_new_records
from sirenlake.schemas import NYC_RAW, Table
from sirenlake.session import run_concurrently, materialize
from sirenlake.sources.inputs import read_input
from sirenlake.sources.store import Store, open_store

_VERSION_FIELDS = (
    "valid_incident_rspns_time_indc",
    "first_activation_datetime",
    "incident_response_seconds_qy",
    "incident_borough",
)

CURRENT_RECORDS = Table(
    "nyc_current_records",
    {
        "incident_number": "string",
        "seq": "bigint",
        "first_seq": "bigint",
        "n_records": "bigint",
        **dict.fromkeys(_VERSION_FIELDS, "string"),
    },
    key=("incident_number",),
)
UNNUMBERED_RECORDS = Table("nyc_unnumbered_records", NYC_RAW.columns)

# last_batch is the highest batch with fires for the date; n_added is the number of fires that batch added.
DAILY_SUMMARY = Table(
    "nyc_daily_summary",
    {
        "incident_date": "string",
        "num_incidents": "bigint",
        "total_minutes": "decimal(32,2)",
        "last_batch": "bigint",
        "n_added": "bigint",
    },
    key=("incident_date",),
)


def has_incident_number() -> Column:
    """Return whether a raw record's incident number is neither null nor empty."""
    return coalesce(col("incident_number") != "", lit(False))


def merge_versions(store: Store, raw: DataFrame) -> None:
    """Upsert the latest record (highest ``seq``) for each incident, regardless of arrival order.

    Records without an incident number go to a separate table. Previously merged records are ignored.
    """
    with store.transaction() as transaction:
        if (new_df := register_new_records(transaction, CURRENT_RECORDS, raw)) is None:
            return
        versions_df = new_df.where(has_incident_number()).withColumns(
            {"first_seq": col("seq"), "n_records": lit(1)}
        )
        cumulative_aggs = {
            "first_seq": F.min("first_seq"),
            "n_records": F.sum("n_records"),
        }
        run_concurrently(
            store.spark,
            lambda: upsert_aggregates(
                transaction,
                CURRENT_RECORDS,
                versions_df,
                cumulative_aggs,
                latest=["seq", *_VERSION_FIELDS],
            ),
            lambda: transaction.append(
                UNNUMBERED_RECORDS, new_df.where(~has_incident_number())
            ),
        )


def merge_daily_summary(store: Store, raw: DataFrame) -> None:
    """Add the fires in ``raw`` to the daily totals, including late-arriving records of any age.

    A batch may be split across several calls. Previously merged records are ignored.
    """
    fires_df = nyc_fires(raw).select(
        "seq", "batch_no", "incident_date", "response_minutes"
    )
    with store.transaction() as transaction:
        if (
            new_df := register_new_records(transaction, DAILY_SUMMARY, fires_df)
        ) is None:
            return
        daily_df = (
            new_df.groupBy("incident_date", col("batch_no").alias("last_batch"))
            .agg(
                count("*").alias("num_incidents"),
                F.sum("response_minutes").alias("total_minutes"),
            )
            .withColumn("n_added", col("num_incidents"))
        )
        cumulative_aggs = {
            "num_incidents": F.sum("num_incidents"),
            "total_minutes": F.sum("total_minutes"),
            "last_batch": F.max("last_batch"),
            "n_added": _last_batch_fire_count(),
        }
        upsert_aggregates(
            transaction, DAILY_SUMMARY, materialize(daily_df), cumulative_aggs
        )


def _last_batch_fire_count() -> Column:
    """Aggregate a date's stored row and its incoming rows (one per batch) into the highest batch's fire count."""

    def merge_counts(acc: Column, row: Column) -> Column:
        prior_count = when(row.last_batch == acc.last_batch, acc.n_added).otherwise(0)
        return row.withField("n_added", row.n_added + prior_count)

    sorted_batches = sort_array(collect_list(struct("last_batch", "n_added")))
    return aggregate(
        sorted_batches,
        lit(None).cast("struct<last_batch: bigint, n_added: bigint>"),
        merge_counts,
    ).n_added


def _split_last_batch(raw: DataFrame, last_batch: int) -> tuple[DataFrame, DataFrame]:
    return raw.where(col("batch_no") < last_batch), raw.where(
        col("batch_no") == last_batch
    )


def incident_version_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the earlier batches, then the last batch, and return the latest record for each NYC incident."""
    raw = read_input(spark, data_dir, NYC_RAW)
    store = open_store(spark, out_dir)
    for increment_df in _split_last_batch(raw, max_or_zero(raw, "batch_no")):
        merge_versions(store, increment_df)
    return store.read(CURRENT_RECORDS)


def daily_summary_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return daily NYC fire counts and mean response times, with the number of fires the last batch added."""
    raw = read_input(spark, data_dir, NYC_RAW)
    store = open_store(spark, out_dir)
    last_batch = max_or_zero(raw, "batch_no")
    for increment_df in _split_last_batch(raw, last_batch):
        merge_daily_summary(store, increment_df)
    return store.read(DAILY_SUMMARY).select(
        "incident_date",
        "num_incidents",
        mean_from_total(col("total_minutes"), col("num_incidents")).alias(
            "avg_response_minutes"
        ),
        when(col("last_batch") == last_batch, col("n_added"))
        .otherwise(0)
        .alias("n_added"),
    )
