"""Data quality audits for stored tables and archives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    map_keys,
    md5,
    posexplode_outer,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    to_json,
    when,
)
from pyspark.sql.types import MapType, StringType

from sirenlake.cities import CITIES
from sirenlake.functions.times import minute_of_day, real_date
from sirenlake.operators.joins import join_lookup
from sirenlake.operators.ordering import with_row_number
from sirenlake.operators.period_means import union_cities
from sirenlake.operators.star import get_canonical_area_ids
from sirenlake.schemas import LA_HISTORY, NYC_HISTORY
from sirenlake.session import materialize
from sirenlake.sources import bodies
from sirenlake.sources.archive import Archive, open_input_archive
from sirenlake.sources.inputs import read_input, read_star

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "'"


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity of the incident, link and area tables, returning one row per problem and id."""
    star = read_star(spark, data_dir)
    is_stored = col("is_stored")
    n_links = col("n_links")
    incident_problems_df = _explode_problems(
        _count_links(star.links, star.incidents, "incident_id"),
        link_without_incident=~is_stored,
        incident_without_link=n_links == 0,
        several_links=n_links > 1,
    )
    area_names_df = star.areas.withColumnRenamed("area_id", "id").join(
        get_canonical_area_ids(star.areas), "area", "left"
    )
    area_problems_df = _explode_problems(
        _count_links(star.links, star.areas, "area_id").join(
            area_names_df, "id", "left"
        ),
        link_without_area=~is_stored,
        area_without_link=n_links == 0,
        unnamed_area=is_stored & isnull("area"),
        repeated_area_name=col("id") > col("area_id"),
    )
    return incident_problems_df.select("problem", "id", "n_links").union(
        area_problems_df.select("problem", "id", "n_links")
    )


def _count_links(links_df: DataFrame, parent_df: DataFrame, key_col: str) -> DataFrame:
    """Compute ``n_links`` and ``is_stored`` for every ``id`` in either table, using a single shuffle."""
    keys_df = links_df.select(
        col(key_col).alias("id"), lit(False).alias("stored")
    ).union(parent_df.select(key_col, lit(True)))
    return keys_df.groupBy("id").agg(
        count_if(~col("stored")).alias("n_links"), F.max("stored").alias("is_stored")
    )


def _explode_problems(rows: DataFrame, **conditions: Column) -> DataFrame:
    """Emit each row once per matching condition, with the condition's name in the ``problem`` column."""
    problem = explode(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
    return rows.withColumn("problem", problem).where(col("problem").isNotNull())


def stored_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored incidents that fail each value check, since the loads apply only minimal validation."""
    minutes = col("response_minutes")
    checks = {
        "bad_time": minute_of_day(col("time_hhmm")).isNull(),
        "no_minutes": minutes.isNull(),
        "zero_minutes": minutes == 0,
        "negative_minutes": minutes < 0,
        "over_an_hour": minutes > 60,
    }
    is_invalid_date = real_date(col("incident_date")).isNull()
    nyc_problems_df = _explode_problems(
        read_input(spark, data_dir, NYC_HISTORY), bad_date=is_invalid_date, **checks
    )
    la_problems_df = _explode_problems(
        read_input(spark, data_dir, LA_HISTORY), **checks
    )
    return (
        union_cities(nyc_problems_df, la_problems_df, ["problem", "incident_id"])
        .groupBy("city", "problem")
        .agg(count("*").alias("num_incidents"), F.min("incident_id").alias("first_id"))
    )


def la_reappended_rows(
    spark: SparkSession, data_dir: str, run_length: int = 3
) -> DataFrame:
    """Find duplicate LA rows appended by a rerun, each with the ``original_id`` of the row it duplicates.

    The table has no natural key, and individual rows can match by chance. A row counts as a duplicate if it
    is in a sliding window of ``run_length`` consecutive rows whose times and minutes all match those of an
    earlier window. Gaps between ids are ignored.
    """
    window_offset = explode(sequence(lit(0), lit(run_length - 1)))
    row_values = struct("time_hhmm", "response_minutes").alias("row")
    window_rows = sort_array(collect_list(struct("incident_id", row_values)))
    windows_df = materialize(
        with_row_number(
            read_input(spark, data_dir, LA_HISTORY), ["incident_id"], "position"
        )
        .withColumn("step", window_offset)
        .groupBy(col("position") - col("step"))
        .agg(window_rows.alias("members"))
        .where(size("members") == run_length)
        .select(
            col("members.incident_id").alias("ids"),
            md5(to_json("members.row")).alias("digest"),
        )
    )
    original_id_cols = [
        F.min("ids")[index].alias(f"original_{index}") for index in range(run_length)
    ]
    duplicate_windows_df = (
        windows_df.groupBy("digest")
        .agg(count("*").alias("n"), *original_id_cols)
        .where("n > 1")
    )
    id_pairs = arrays_zip(
        col("ids").alias("incident_id"),
        array(*duplicate_windows_df.columns[2:]).alias("original_id"),
    )
    return (
        join_lookup(windows_df, materialize(duplicate_windows_df), "digest")
        .select(inline(id_pairs))
        .where(col("incident_id") > col("original_id"))
        .groupBy("incident_id")
        .agg(F.min("original_id").alias("original_id"))
    )


def archive_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON value types of archived records to detect schema drift in the feeds."""
    first_char = col("initial")
    entries_df = union_cities(
        *(
            _explode_record_entries(open_input_archive(spark, data_dir, city))
            for city in CITIES
        ),
        ["*"],
    )
    field_stats_df = materialize(
        entries_df.groupBy("city", "field").agg(
            count("*").alias("n_present"),
            count_if(first_char == _STRING_MARKER).alias("n_text"),
            count_if(first_char.isNull()).alias("n_null"),
            count_if(first_char.isin("{", "[", "t", "f")).alias("n_other"),
            F.min("file_id").alias("first_file_id"),
            count_if("ends_record").alias("records_ended"),
        )
    )
    record_counts_df = field_stats_df.groupBy("city").agg(
        F.sum("records_ended").alias("n_records")
    )
    return (
        field_stats_df.where(col("field").isNotNull())
        .join(record_counts_df, "city")
        .select(
            "city",
            "field",
            "n_text",
            (col("n_present") - col("n_text") - col("n_null") - col("n_other")).alias(
                "n_number"
            ),
            "n_null",
            "n_other",
            (col("n_records") - col("n_present")).alias("n_missing"),
            "first_file_id",
        )
    )


def _explode_record_entries(archive: Archive) -> DataFrame:
    """Return one row per record and key, with the first character of the value as ``initial``.

    For duplicate keys, only the last occurrence is kept. Exactly one row per record has ``ends_record``
    set; for a record without keys, that row's ``field`` is null. Decoding converts every value to a string,
    so JSON strings are first prefixed with a marker to distinguish ``"7"`` from ``7``.
    """
    marked_df = archive.files().withColumn(
        "body", regexp_replace("body", _JSON_STRING, f'"{_STRING_MARKER}$1"')
    )
    decoded_df = bodies.decode(
        marked_df, MapType(StringType(), StringType()), archive.city.nested
    )
    keys = map_keys("record")
    keys_with_duplicates = when(size(array_distinct(keys)) < size(keys), keys)
    subsequent_keys = F.slice(
        "repeated_keys", col("index") + 2, array_size("repeated_keys")
    )
    return (
        bodies.explode_records(decoded_df, keep=["file_id"])
        .withColumns(
            {"repeated_keys": keys_with_duplicates, "last_index": size(keys) - 1}
        )
        .select(
            "file_id",
            "repeated_keys",
            "last_index",
            posexplode_outer("record").alias("index", "key", "value"),
        )
        .where(~coalesce(array_contains(subsequent_keys, col("key")), lit(False)))
        .select(
            "file_id",
            substr("key", lit(2)).alias("field"),
            col("value").substr(1, 1).alias("initial"),
            (coalesce("index", lit(-1)) == col("last_index")).alias("ends_record"),
        )
    )
