"""Append LA responses to the stored incident table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number

from sirenlake.cities import LA
from sirenlake.operators.joins import join_lookup
from sirenlake.operators.ordering import first_n, with_row_number
from sirenlake.operators.period_means import compute_period_means
from sirenlake.operators.validation import la_responses, get_rejected_records
from sirenlake.plans.options import DEFAULT_LOAD_OPTIONS, LoadOptions
from sirenlake.schemas import (
    LA_HISTORY,
    LA_INCIDENTS,
    LA_RAW,
    Table,
    rejects_table,
    unreadable_files_table,
)
from sirenlake.session import run_concurrently, materialize
from sirenlake.sources import bodies
from sirenlake.sources.archive import Archive, open_archive
from sirenlake.sources.inputs import input_path, read_input
from sirenlake.sources.report import append_to_report, means_section, read_report
from sirenlake.sources.store import Snapshot, Store, Transaction, open_store

LOADED_BATCHES = Table("la_loaded_batches", {"batch_no": "bigint"})
LOADED_FILES = Table("la_loaded_files", {"file_id": "bigint", "status": "string"})
LOADED_FOLDERS = Table("la_loaded_folders", {"folder": "string"})


def append_responses(
    transaction: Transaction,
    raw: DataFrame,
    order_by: Sequence[str] = ("seq",),
    wrap_midnight: bool = False,
) -> None:
    """Append the valid responses in ``raw`` with sequential IDs and quarantine the rejects. Duplicates are kept."""

    def append_accepted() -> None:
        last_id, numbered_df = run_concurrently(
            transaction.spark,
            lambda: transaction.last_id("incident_id", LA_INCIDENTS),
            lambda: with_row_number(
                la_responses(raw, wrap_midnight), order_by, "number"
            ),
        )
        transaction.append(
            LA_INCIDENTS, numbered_df.withColumn("incident_id", col("number") + last_id)
        )

    run_concurrently(
        transaction.spark,
        append_accepted,
        lambda: transaction.append(rejects_table(LA), get_rejected_records(raw, LA)),
    )


def append_new_batches(transaction: Transaction, raw: DataFrame) -> None:
    """Append the batches in ``raw`` that have not been loaded yet, each in full and in ``batch_no`` order.

    The rows and their batch numbers are committed atomically, so an interrupted run writes both or neither.
    """
    incoming_batches_df = raw.select("batch_no").distinct()
    new_batches_df = materialize(
        incoming_batches_df.join(
            transaction.read(LOADED_BATCHES), "batch_no", "left_anti"
        )
    )
    if not new_batches_df.isEmpty():
        append_responses(
            transaction,
            join_lookup(raw, new_batches_df, "batch_no"),
            order_by=("batch_no", "seq"),
        )
        transaction.append(LOADED_BATCHES, new_batches_df)


def compute_batch_totals(snapshot: Snapshot) -> DataFrame:
    """Return the row count, ID range and total response minutes of each loaded batch."""
    return (
        snapshot.read(LA_INCIDENTS)
        .where(col("batch_no").isNotNull())
        .groupBy("batch_no")
        .agg(
            count("*").alias("n_loaded"),
            F.min("incident_id").alias("first_id"),
            F.max("incident_id").alias("last_id"),
            F.sum("response_minutes").cast("double").alias("total_minutes"),
        )
    )


def append_files(
    transaction: Transaction,
    archive: Archive,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> None:
    """Append the responses from the archive's files and mark those files as loaded in the same commit.

    Files are tracked by ID, regardless of archive location or arrival order. With ``only_new_files``, folders
    loaded by earlier runs are skipped without listing their files.
    """
    folders = archive.added_folders()
    new_ids_df = None
    if options.only_new_files:
        loaded_folders = frozenset(
            row.folder for row in transaction.read(LOADED_FOLDERS).collect()
        )
        archive = replace(archive, skipped=loaded_folders)
        new_ids_df = materialize(
            archive.file_ids().join(
                transaction.read(LOADED_FILES), "file_id", "left_anti"
            )
        )
        if new_ids_df.isEmpty():
            return
    else:
        transaction.drop(unreadable_files_table(LA))
    raw, file_status_df = archive.read(LA.load_fields, only=new_ids_df)
    load_metadata = {
        LOADED_FILES: file_status_df,
        unreadable_files_table(LA): file_status_df.where(~bodies.is_readable()),
    }
    if new_folders := sorted(folders.keys() - archive.skipped):
        load_metadata[LOADED_FOLDERS] = transaction.spark.createDataFrame(
            pa.table({"folder": new_folders})
        )
    run_concurrently(
        transaction.spark,
        lambda: append_responses(transaction, raw, wrap_midnight=options.wrap_midnight),
        lambda: transaction.append_all(load_metadata),
    )


def append_from_archive(
    transaction: Transaction,
    archive: Archive,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> list[DataFrame]:
    """Run :func:`append_files` and return the report section computed from the full table."""
    append_files(transaction, archive, options)
    return [means_section(compute_period_means(transaction.read(LA_INCIDENTS)), LA)]


def append_new_files(spark: SparkSession, archive_dir: str, out_dir: str) -> DataFrame:
    """Append the archive files that have not been loaded yet and return the full table. No report is written."""
    store = Store(spark, out_dir)
    with store.transaction() as transaction:
        append_files(
            transaction,
            open_archive(spark, LA, archive_dir),
            LoadOptions(only_new_files=True),
        )
    return _read_all_incidents(store)


def _read_all_incidents(store: Store) -> DataFrame:
    return store.read(LA_INCIDENTS).select(
        "incident_id", "time_hhmm", col("response_minutes").cast("double")
    )


def append_la(
    spark: SparkSession,
    archive_dir: str,
    out_dir: str,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> DataFrame:
    """Append the archive to the LA table, add a means section to the report, and return the report lines.

    The means cover the full table, including existing rows. Unreadable files are recorded and left in place.
    Not idempotent: a rerun appends the same records again unless ``options.only_new_files`` is set.
    """
    store = Store(spark, out_dir)
    with store.transaction() as transaction:
        append_to_report(
            transaction,
            *append_from_archive(
                transaction, open_archive(spark, LA, archive_dir), options
            ),
        )
    return read_report(store.snapshot())


def open_store_with_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> Store:
    """Open a store whose LA table is seeded from ``la_history``."""
    return open_store(spark, out_dir, {LA_INCIDENTS: input_path(data_dir, LA_HISTORY)})


def la_incident_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append ``la_raw`` to the stored history and return the full table."""
    store = open_store_with_history(spark, data_dir, out_dir)
    with store.transaction() as transaction:
        append_responses(transaction, read_input(spark, data_dir, LA_RAW))
    return _read_all_incidents(store)


def limit_before_validation(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the valid responses among the first ``limit`` raw LA records, which may be fewer than ``limit``."""
    responses_df = la_responses(first_n(read_input(spark, data_dir, LA_RAW), limit))
    incident_id = (
        row_number().over(Window.orderBy("seq")).cast("long").alias("incident_id")
    )
    return responses_df.select(
        incident_id, "seq", "time_hhmm", col("response_minutes").cast("double")
    )
