"""Read the recorded feeds and the archives as DataFrames of raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sirenlake.cities import CITIES, LA, NYC, by_city
from sirenlake.operators.ordering import append_records
from sirenlake.operators.period_means import union_cities
from sirenlake.schemas import FEED_PAGES, LA_RAW, failed_pages_table
from sirenlake.session import materialize, ensure_parallelism
from sirenlake.sources import bodies
from sirenlake.sources.archive import open_input_archive
from sirenlake.sources.feed import validate_pages, get_failed_pages
from sirenlake.sources.inputs import read_input
from sirenlake.sources.store import open_store


def feed_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the records from both recorded feeds that match their city's filter, as unvalidated strings.

    Failed pages are written to one table per city under ``out_dir``.
    """
    pages = ensure_parallelism(
        read_input(spark, data_dir, FEED_PAGES).where(
            col("city").isin(NYC.name, LA.name)
        )
    )
    decoded = materialize(
        validate_pages(pages, None, sorted({*NYC.load_fields, *LA.load_fields})).drop(
            "body"
        )
    )
    failed = {
        failed_pages_table(city): get_failed_pages(
            decoded.where(col("city") == city.name)
        )
        for city in CITIES
    }
    with open_store(spark, out_dir).transaction() as transaction:
        transaction.drop(*failed)
        transaction.append_all(failed)
    records = bodies.flatten_fields(
        bodies.explode_records(decoded.where(bodies.is_readable()), ["page_id", "city"])
    )
    return records.where(by_city(lambda city: city.feed_filter.condition())).select(
        "page_id",
        "record_no",
        "city",
        "incident_number",
        by_city(lambda city: col(city.start_field)).alias("start_text"),
        by_city(lambda city: col(city.response_field)).alias("response_text"),
    )


def json_array_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flat LA archive as raw records with sequence numbers."""
    records, _ = open_input_archive(spark, data_dir, LA).read()
    return records.select("seq", "file_id", *LA.fields)


def json_nested_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nested NYC archive as raw records with sequence numbers, selecting the fields used for loading."""
    fields = [field for field in NYC.load_fields if field != "incident_number"]
    records, _ = open_input_archive(spark, data_dir, NYC).read(fields)
    return records.select("seq", "file_id", "response_no", *fields)


def tolerant_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each archive file: ok, empty, missing, undecodable or wrong layout."""
    nyc, la = (
        open_input_archive(spark, data_dir, city).decode(["incident_number"])
        for city in CITIES
    )
    return union_cities(nyc, la, ["file_id", "status", "n_records"])


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the LA archive and the fetched batches into one sequence, archive first. Duplicates are kept."""
    records = append_records(
        json_array_scan(spark, data_dir), read_input(spark, data_dir, LA_RAW)
    )
    return records.select("seq", "file_id", "batch_no", *LA.fields)
