"""Archive maintenance jobs. Each job writes to a new archive and never modifies the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    flatten,
    get,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    struct,
    transform,
    when,
)

from sirenlake.cities import LA, NYC, City
from sirenlake.functions.evaluation import evaluate_once
from sirenlake.functions.json_structure import split_json_array
from sirenlake.functions.json_text import to_json_array
from sirenlake.functions.numbers import int_div
from sirenlake.functions.truncated_json import recover_records
from sirenlake.operators.joins import join_large
from sirenlake.operators.ordering import with_row_number, with_prefix_sum
from sirenlake.operators.period_means import union_cities
from sirenlake.session import (
    run_concurrently,
    materialize,
    new_scratch_path,
    store_once,
)
from sirenlake.sources import bodies, files
from sirenlake.sources.archive import (
    FILE_BYTES,
    Archive,
    open_input_archive,
    collect_json_array,
    read_numbered_responses,
)
from sirenlake.sources.large_file import split_archive_file

RECORDS_PER_FILE = 1000
UNREADABLE_FILES = "_unreadable_files"


def compact(
    source: Archive, target: Archive, records_per_file: int = RECORDS_PER_FILE
) -> DataFrame:
    """Compact the readable records into files of ``records_per_file`` records, preserving their text and order.

    Responses in a nested archive, including empty ones, are kept intact. Each is assigned to a file by its
    starting record offset, so file sizes vary. A source that is a single large file is split first. Unreadable
    files are recorded in the Parquet table ``_unreadable_files`` under the target. Returns each new ``file_id``
    with the ``first_source_id`` and ``last_source_id`` of its source files.
    """
    target.require_empty()
    if source.folder and (files.size(source.spark, source.folder) or 0) > FILE_BYTES:
        large_file = source.folder
        source = Archive(
            source.spark, source.city, new_scratch_path(source.spark, "archive")
        )
        split_archive_file(large_file, source)
    items_df = store_once(_explode_archive_items(source), "items")
    offsets_df = with_prefix_sum(
        items_df.dropna(subset="index"),
        ["source_id"],
        col("size"),
        "earlier",
        block_bits=0,
    )
    block = int_div(col("earlier") + col("before"), records_per_file)
    items_by_block = offsets_df.withColumns(
        {"block": block, "place": struct("source_id", "index")}
    ).groupBy("block")

    # A response with more than records_per_file records can leave gaps in the block numbers, so renumber them.
    lineage_df = items_by_block.agg(
        F.min("source_id").alias("first_source_id"),
        F.max("source_id").alias("last_source_id"),
    )
    lineage_df = materialize(
        with_row_number(materialize(lineage_df), ["block"], "file_id")
    )
    target.add_files(
        join_large(
            items_by_block.agg(collect_json_array("text", "place").alias("body")),
            lineage_df,
            "block",
        )
    )
    unreadable_df = items_df.where(~bodies.is_readable()).select(
        col("source_id").alias("file_id"), "status"
    )
    unreadable_df.write.mode("append").parquet(f"{target.folder}/{UNREADABLE_FILES}")
    return lineage_df.select("file_id", "first_source_id", "last_source_id")


def _explode_archive_items(archive: Archive) -> DataFrame:
    """Explode each file's JSON array into one row per item.

    Each row has the item's ``text``, its record count (``size``) and its record offset in the file (``before``).
    A file without items yields a single placeholder row with its ``status``.
    """
    item_texts = split_json_array(
        when(bodies.is_readable(), col("body")).otherwise("[]")
    )
    record_offsets = (
        bodies.records_before()
        if archive.city.nested
        else sequence(lit(0), col("n_records"))
    )
    start_offset, end_offset = (get("totals", col("index") + step) for step in (0, 1))
    return (
        archive.decode(["incident_number"])
        .select(
            col("file_id").alias("source_id"),
            "status",
            "body",
            record_offsets.alias("totals"),
        )
        .select(
            "source_id",
            "status",
            "totals",
            posexplode_outer(item_texts).alias("index", "text"),
        )
        .select(
            "source_id",
            "status",
            "index",
            "text",
            start_offset.alias("before"),
            (end_offset - start_offset).alias("size"),
        )
    )


def salvage(source: Archive, target: Archive) -> DataFrame:
    """Recover complete records from truncated files and write them verbatim to ``target``, one response per file.

    Returns the recovered records with their source ``file_id`` and their ``record_no`` within that file. Only
    files that Spark fails to decode are processed in Python.
    """
    target.require_empty()
    corrupt_df = source.decode(["incident_number"]).where(
        col("status") == bodies.UNDECODABLE
    )
    recovered_df = materialize(
        corrupt_df.select(
            "file_id",
            evaluate_once(recover_records(col("body"), source.city.nested)).alias(
                "records"
            ),
        )
        .select(
            "file_id",
            size("records").alias("n_records"),
            to_json_array(col("records")).alias("body"),
        )
        .where(col("n_records") > 0)
    )
    target.append_responses(recovered_df, order_by="file_id")
    decoded_df = bodies.decode(
        recovered_df, bodies.record_schema(source.city.fields), nested=False
    )
    return bodies.flatten_fields(
        bodies.explode_records(decoded_df, keep=["file_id"])
    ).drop("response_no")


def import_archive_files(
    spark: SparkSession, nyc_file: str, la_file: str, out_dir: str
) -> DataFrame:
    """Split each city's single archive file into an archive under ``out_dir`` and return the imported records.

    ``record_no`` and, for NYC, ``response_no`` are 1-based positions in the original file.
    """

    def import_city_file(city: City, path: str, location_field: str) -> DataFrame:
        archive = Archive(spark, city, f"{out_dir}/{city.code}")
        split_archive_file(path, archive)
        rename_map = {
            city.start_field: "start_text",
            city.response_field: "response_text",
            location_field: "place_text",
        }
        count_cols = (
            ["response_no", "records_before"] if city.nested else ["records_before"]
        )
        responses_df = read_numbered_responses(
            archive, ["incident_number", *rename_map], count_cols
        )
        return (
            responses_df.select("*", posexplode("response").alias("index", "record"))
            .select(
                (col("records_before") + col("index") + 1).alias("record_no"),
                (col("response_no") if city.nested else lit(None).cast("long")).alias(
                    "response_no"
                ),
                "record.*",
            )
            .withColumnsRenamed(rename_map)
        )

    nyc_df, la_df = run_concurrently(
        spark,
        lambda: import_city_file(NYC, nyc_file, "alarm_box_location"),
        lambda: import_city_file(LA, la_file, "first_in_district"),
    )
    return union_cities(nyc_df, la_df, ["*"])


def archive_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the LA archive's small files into evenly sized files and return a summary of each output file."""
    target = Archive(spark, LA, out_dir or new_scratch_path(spark, "compacted"))
    lineage_df = compact(open_input_archive(spark, data_dir, LA), target)
    compacted_df = target.decode(["incident_number"]).select(
        "file_id", bodies.outline(flatten("responses")).alias("file")
    )
    return compacted_df.join(lineage_df, "file_id").select(
        col("file_id").alias("file_no"),
        "file.n_records",
        "first_source_id",
        "last_source_id",
        "file.first_incident",
        "file.last_incident",
    )


def nyc_archive_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the NYC archive into files of about 1,000 records and return a summary of each response."""
    target = Archive(spark, NYC, out_dir or new_scratch_path(spark, "compacted"))
    compact(open_input_archive(spark, data_dir, NYC), target)
    response_summaries = posexplode(transform("responses", bodies.outline)).alias(
        "index", "outline"
    )
    compacted_df = target.decode(["incident_number"]).select(
        col("file_id").alias("file_no"), response_summaries
    )
    return compacted_df.select(
        "file_no", (col("index") + 1).cast("long").alias("response_no"), "outline.*"
    )


def archive_salvage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover and return the complete records from truncated files in both archives."""
    out_dir = out_dir or new_scratch_path(spark, "salvaged")

    def recover_city_records(city: City) -> DataFrame:
        target = Archive(spark, city, f"{out_dir}/{city.code}")
        return salvage(
            open_input_archive(spark, data_dir, city), target
        ).withColumnRenamed(city.start_field, "start_text")

    recovered_dfs = run_concurrently(
        spark, lambda: recover_city_records(NYC), lambda: recover_city_records(LA)
    )
    return union_cities(
        *recovered_dfs, ["file_id", "record_no", "incident_number", "start_text"]
    )
