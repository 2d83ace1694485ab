"""Streaming jobs that ingest records into stored tables with exactly-once semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from sirenlake.cities import LA, NYC
from sirenlake.functions.numbers import MINUTES_TYPE
from sirenlake.operators.joins import build_key_filter, anti_join_null_safe
from sirenlake.operators.validation import nyc_fires, get_rejected_records
from sirenlake.schemas import LA_RAW, Table, unreadable_files_table
from sirenlake.session import materialize
from sirenlake.sources import bodies
from sirenlake.sources.archive import Archive
from sirenlake.sources.store import Store, Transaction
from sirenlake.streaming.runner import AVAILABLE_NOW, TriggerOptions, read_inbox, start

_POSITION_COLUMNS = {"file_id": "bigint", "record_no": "bigint"}

INGESTED_FIRES = Table(
    "nyc_ingested_fires",
    {
        **_POSITION_COLUMNS,
        "incident_date": "string",
        "time_hhmm": "string",
        "response_minutes": MINUTES_TYPE,
        "area": "string",
    },
)
INGEST_REJECTS = Table(
    "nyc_ingest_rejects", {**_POSITION_COLUMNS, "reason": "string", "record": "string"}
)
UNREADABLE_FILES = unreadable_files_table(NYC)
DISTINCT_RECORDS = Table(
    "la_distinct_records",
    dict.fromkeys(LA.fields, "string"),
    sorted_by=("incident_number",),
)


def start_archive_ingest(
    folder: str, store: Store, pace: TriggerOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Ingest fires from NYC archive files as they land; quarantine rejected records and unreadable files.

    Files must land atomically, for example by a rename. The streaming source skips zero-byte files, so they
    are listed separately each time the job starts.
    """
    archive = Archive(store.spark, NYC, folder)
    with store.transaction() as transaction:
        blank = archive.blank_files().withColumn("status", lit(bodies.UNDECODABLE))
        transaction.append(
            UNREADABLE_FILES,
            blank.join(transaction.read(UNREADABLE_FILES), "file_id", "left_anti"),
        )

    def write_batch(transaction: Transaction, batch: DataFrame) -> None:
        decoded = materialize(batch)
        records = bodies.flatten_fields(
            bodies.explode_records(decoded, keep=["file_id"])
        )
        transaction.append_all(
            {
                INGESTED_FIRES: nyc_fires(records),
                INGEST_REJECTS: get_rejected_records(
                    records, NYC, keys=list(_POSITION_COLUMNS)
                ),
                UNREADABLE_FILES: decoded.where(~bodies.is_readable()),
            }
        )

    stream = bodies.decode(
        archive.watch(**pace.source_options),
        bodies.record_schema(NYC.load_fields),
        NYC.nested,
    )
    return start(INGESTED_FIRES, stream.drop("body"), store, write_batch, pace)


def start_distinct_records(
    inbox: str, store: Store, pace: TriggerOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Deduplicate and store LA records, no matter how late a duplicate arrives.

    Records are deduplicated against the stored table, so no streaming state accumulates. Each micro-batch reads
    only the parts of the table that may contain its incident numbers.
    """

    def write_batch(transaction: Transaction, batch: DataFrame) -> None:
        records = materialize(batch.distinct())
        if transaction.has_table(DISTINCT_RECORDS):
            records = anti_join_null_safe(
                records, transaction.read(DISTINCT_RECORDS, build_key_filter(records))
            )
        transaction.append(DISTINCT_RECORDS, records)

    return start(
        DISTINCT_RECORDS,
        read_inbox(store.spark, inbox, LA_RAW, pace).select(*LA.fields),
        store,
        write_batch,
        pace,
    )
