"""Loading NYC's structural fires into the incident, area and link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number

from sirenlake.cities import NYC, City
from sirenlake.operators.joins import join_large, join_lookup
from sirenlake.operators.ordering import first_n, with_row_number
from sirenlake.operators.period_means import compute_period_means
from sirenlake.operators.star import (
    StarSchema,
    build_links,
    get_first_seen_areas,
    build_new_areas,
)
from sirenlake.operators.validation import (
    accepted,
    is_candidate,
    nyc_fires,
    get_rejected_records,
)
from sirenlake.plans.ledger import ledger_of, register_new_records
from sirenlake.schemas import (
    AREAS,
    INCIDENT_AREAS,
    NYC_HISTORY,
    NYC_INCIDENTS,
    NYC_RAW,
    rejects_table,
    unreadable_files_table,
)
from sirenlake.session import run_concurrently, materialize
from sirenlake.sources import bodies
from sirenlake.sources.archive import Archive, open_archive
from sirenlake.sources.inputs import input_path, read_input
from sirenlake.sources.report import (
    counts_section,
    means_section,
    read_report,
    replace_report,
)
from sirenlake.sources.store import Snapshot, Store, Transaction, open_store


def read_stored_star(snapshot: Snapshot) -> StarSchema:
    """Read the NYC incident, link and area tables from a snapshot."""
    incidents_df = snapshot.read(NYC_INCIDENTS).select(*NYC_HISTORY.columns)
    return StarSchema(incidents_df, snapshot.read(INCIDENT_AREAS), snapshot.read(AREAS))


def append_incidents(
    transaction: Transaction, raw: DataFrame, city: City = NYC
) -> DataFrame:
    """Append the fires in ``raw`` in ``seq`` order, quarantine the rejects, and return the new rows.

    New IDs start after the highest ID in the incident or link table, so dangling links never match a new fire.
    """

    def append_fires() -> DataFrame:
        last_id = transaction.last_id("incident_id", NYC_INCIDENTS, INCIDENT_AREAS)
        return transaction.append(
            NYC_INCIDENTS,
            with_row_number(nyc_fires(raw, city), ["seq"], "incident_id", last_id),
        )

    fires_df, _ = run_concurrently(
        transaction.spark,
        append_fires,
        lambda: transaction.append(
            rejects_table(city), get_rejected_records(raw, city)
        ),
    )
    return fires_df


def merge_areas(transaction: Transaction, first_seen_df: DataFrame) -> DataFrame:
    """Insert the first-seen area names missing from the area table and return them with their new IDs."""
    return transaction.append(
        AREAS,
        build_new_areas(
            first_seen_df,
            transaction.read(AREAS),
            transaction.last_id("area_id", AREAS),
        ),
    )


def append_star(transaction: Transaction, raw: DataFrame, city: City = NYC) -> None:
    """Load raw records into the incident, area and link tables.

    Every candidate's borough becomes an area, even if the record is rejected. Links are built from the
    written incidents, so skipped records cannot misalign their IDs.
    """
    incidents_df, _ = run_concurrently(
        transaction.spark,
        lambda: append_incidents(transaction, raw, city),
        lambda: merge_areas(
            transaction, get_first_seen_areas(raw.where(is_candidate(city)))
        ),
    )
    transaction.append(
        INCIDENT_AREAS, build_links(incidents_df, transaction.read(AREAS))
    )


def rebuild_star(transaction: Transaction, raw: DataFrame, city: City = NYC) -> None:
    """Rebuild the star schema and the quarantine table from ``raw``."""
    transaction.drop(
        NYC_INCIDENTS,
        INCIDENT_AREAS,
        AREAS,
        rejects_table(city),
        ledger_of(NYC_INCIDENTS),
    )
    append_star(transaction, raw, city)


def append_delivery(store: Store, raw: DataFrame) -> None:
    """Load raw records into the star schema, skipping those ingested by earlier calls."""
    candidates_df = raw.where(is_candidate(NYC))
    with store.transaction() as transaction:
        if (
            new_df := register_new_records(transaction, NYC_INCIDENTS, candidates_df)
        ) is not None:
            append_star(transaction, new_df)


def rebuild_from_archive(transaction: Transaction, archive: Archive) -> list[DataFrame]:
    """Rebuild the NYC tables from the archive and return the report sections computed from them."""
    city = archive.city
    raw, file_status_df = archive.read(city.load_fields)
    run_concurrently(
        transaction.spark,
        lambda: rebuild_star(transaction, raw, city),
        lambda: transaction.replace(
            unreadable_files_table(city), file_status_df.where(~bodies.is_readable())
        ),
    )
    star = read_stored_star(transaction)
    return [
        counts_section(star.count_by_area()),
        means_section(compute_period_means(star.incidents), city),
    ]


def open_store_with_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> Store:
    """Open a store whose three NYC tables are seeded from the stored history."""
    seed_tables = {
        NYC_INCIDENTS: NYC_HISTORY,
        INCIDENT_AREAS: INCIDENT_AREAS,
        AREAS: AREAS,
    }
    return open_store(
        spark,
        out_dir,
        {table: input_path(data_dir, seed) for table, seed in seed_tables.items()},
    )


def refresh_nyc(
    spark: SparkSession, archive_dir: str, out_dir: str, city: City = NYC
) -> DataFrame:
    """Rebuild the NYC tables from the archive, overwrite the report, and return the report lines.

    The tables, quarantine and report are replaced in one commit; LA tables in the same folder are not
    modified. Unreadable files are recorded and left in place. Pass a ``city`` with a different feed filter
    to load incident types other than structural fires.
    """
    store = Store(spark, out_dir)
    with store.transaction() as transaction:
        replace_report(
            transaction,
            *rebuild_from_archive(transaction, open_archive(spark, city, archive_dir)),
        )
    return read_report(store.snapshot())


def _select_incident_columns(incidents_df: DataFrame) -> DataFrame:
    response_minutes = col("response_minutes").cast("double")
    return incidents_df.select(
        "incident_id", "seq", "incident_date", "time_hhmm", response_minutes
    )


def nyc_incident_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the incident table from ``nyc_raw``. Links to the previous incidents are dropped as well."""
    store = open_store(spark, out_dir)
    with store.transaction() as transaction:
        transaction.drop(
            NYC_INCIDENTS, INCIDENT_AREAS, rejects_table(NYC), ledger_of(NYC_INCIDENTS)
        )
        append_incidents(transaction, read_input(spark, data_dir, NYC_RAW))
    return _select_incident_columns(store.read(NYC_INCIDENTS))


def nyc_area_link_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the star schema from ``nyc_raw`` and return every link with its area name."""
    store = open_store(spark, out_dir)
    with store.transaction() as transaction:
        rebuild_star(transaction, read_input(spark, data_dir, NYC_RAW))
    star = read_stored_star(store.snapshot())
    return join_lookup(star.links, star.areas, "area_id").select(
        "incident_id", "area_id", "area"
    )


def nyc_star_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally append ``nyc_raw`` to the stored history and return the added fires."""
    store = open_store_with_history(spark, data_dir, out_dir)
    append_delivery(store, read_input(spark, data_dir, NYC_RAW))
    snapshot = store.snapshot()
    added_df = _select_incident_columns(
        snapshot.read(NYC_INCIDENTS).where(col("seq").isNotNull())
    )
    first_id = added_df.agg(F.min("incident_id")).first()[0]
    links_df = snapshot.read(INCIDENT_AREAS).where(col("incident_id") >= lit(first_id))
    return join_large(added_df, links_df, "incident_id", "left")


def dimension_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the boroughs in ``nyc_raw`` into the area dimension. Existing areas keep their IDs."""
    store = open_store(spark, out_dir, {AREAS: input_path(data_dir, AREAS)})
    first_seen_df = materialize(
        get_first_seen_areas(
            read_input(spark, data_dir, NYC_RAW).where(is_candidate(NYC))
        )
    )
    with store.transaction() as transaction:
        added_df = merge_areas(transaction, first_seen_df).select(
            "area_id", lit(True).alias("is_new")
        )
    merged_df = (
        store.read(AREAS)
        .join(first_seen_df, "area", "left")
        .join(added_df, "area_id", "left")
    )
    return merged_df.select(
        "area_id", "area", "first_seq", col("is_new").isNotNull().alias("is_new")
    )


def limit_after_validation(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the first ``limit`` valid NYC fires. Filtered and rejected records do not count toward the limit."""
    fires_df = nyc_fires(
        first_n(accepted(read_input(spark, data_dir, NYC_RAW), NYC), limit)
    )
    return _select_incident_columns(
        fires_df.withColumn(
            "incident_id", row_number().over(Window.orderBy("seq")).cast("long")
        )
    )
