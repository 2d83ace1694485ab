"""Ingest feed responses into the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from sirenlake.cities import LA, NYC, City
from sirenlake.schemas import failed_pages_table
from sirenlake.session import run_concurrently, materialize
from sirenlake.sources import bodies
from sirenlake.sources.archive import (
    Archive,
    open_input_archive,
    read_numbered_responses,
)
from sirenlake.sources.feed import (
    FeedError,
    PagedFeed,
    validate_pages,
    get_failed_pages,
    page_range,
    read_recorded_pages,
)
from sirenlake.sources.store import Store, Transaction, open_store

PAGES_PER_STEP = 4096


def get_archive_folder(store: Store, city: City) -> str:
    """Return the path of a city's archive within the job's output folder."""
    return f"{store.root}/archive/{city.code}"


def archive_pages(
    transaction: Transaction, pages_df: DataFrame, archive: Archive
) -> None:
    """Append valid pages to the archive, unchanged and in order, and record failed pages in the store.

    The archive write is not part of the transaction, so fetched pages persist even if a later step fails.
    """
    validated_df = materialize(validate_pages(pages_df, archive.city).drop("responses"))
    run_concurrently(
        archive.spark,
        lambda: archive.append_responses(
            validated_df.where(bodies.is_readable()), order_by="page_id"
        ),
        lambda: transaction.append(
            failed_pages_table(archive.city), get_failed_pages(validated_df)
        ),
    )


def backfill(
    feed: PagedFeed, archive: Archive, pages_per_step: int = PAGES_PER_STEP
) -> None:
    """Download a feed's full history into a dedicated archive. Rerun to resume or to fetch new records.

    The archive is always a prefix of the feed, and every write checkpoints the total record count. Runs resume
    from that offset, so no record is stored twice. Each step writes the pages before its first failed page,
    then raises :class:`FeedError` if any page failed.
    """
    n_archived = _count_archived_records(feed, archive)
    remaining_feed = feed.after(n_archived)
    n_pages = remaining_feed.page_count()
    for start_page in range(1, n_pages + 1, pages_per_step):
        pages_df = remaining_feed.fetch(
            page_range(
                archive.spark, start_page, min(start_page + pages_per_step - 1, n_pages)
            )
        )
        validated_df = materialize(
            validate_pages(pages_df, archive.city, as_written=False).drop("responses")
        )
        # Collect one small status row per page so it can be reused without loading the response bodies.
        status_df = validated_df.select("page_id", "status_code", "status", "n_records")
        status_df = archive.spark.createDataFrame(status_df.toArrow())
        failures = get_failed_pages(status_df).select("page_id", "status").collect()
        first_failure = min(failures, default=None)
        should_archive = (
            col("page_id") < first_failure.page_id if first_failure else lit(True)
        )
        n_archived += sum(
            page.n_records for page in status_df.where(should_archive).collect()
        )
        archive.append_responses(
            validated_df.where(should_archive),
            "page_id",
            note={"feed": feed.identity, "records": n_archived},
        )
        if first_failure:
            raise FeedError(
                f"{len(failures)} page(s) failed, first page {first_failure.page_id} ({first_failure.status}); run again"
            )


def read_backfilled_records(
    archive: Archive, fields: list[str] | None = None
) -> DataFrame:
    """Read the records of a backfilled nested archive, with their ``page_no`` and ``record_no`` within the page."""
    pages_df = read_numbered_responses(
        archive, fields, counts=["response_no"]
    ).withColumnRenamed("response_no", "page_no")
    records_df = pages_df.select(
        "page_no", posexplode("response").alias("index", "record")
    )
    return records_df.select(
        "page_no", (col("index") + 1).cast("long").alias("record_no"), "record.*"
    )


def _count_archived_records(feed: PagedFeed, archive: Archive) -> int:
    checkpoint = archive.last_note()
    if checkpoint is None:
        archive.require_empty()
        return 0
    if checkpoint["feed"] != feed.identity:
        raise FeedError(
            f"{archive.folder} is a backfill of {checkpoint['feed']}, not of {feed.identity}"
        )
    return checkpoint["records"]


def _archive_recorded_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None, city: City
) -> Archive:
    store = open_store(spark, out_dir)
    archive = open_input_archive(spark, data_dir, city, get_archive_folder(store, city))
    with store.transaction() as transaction:
        archive_pages(transaction, read_recorded_pages(spark, data_dir, city), archive)
    return archive


def nyc_fetch_to_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append valid NYC feed responses to the nested archive and return a summary of each archived response."""
    archive = _archive_recorded_pages(spark, data_dir, out_dir, NYC)
    responses_df = read_numbered_responses(archive, ["incident_number"])
    return responses_df.withColumn("outline", bodies.outline(col("response"))).select(
        "response_no", "outline.*"
    )


def la_fetch_to_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append valid LA feed responses to the flat archive and return all archived records."""
    records_df, _ = _archive_recorded_pages(spark, data_dir, out_dir, LA).read(
        LA.load_fields
    )
    return records_df.select((col("seq") + 1).alias("record_no"), *LA.load_fields)
