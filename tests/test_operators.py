"""Tests for the shared operators, including code paths that only very large inputs trigger."""

import random
import statistics
from collections import Counter
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from sirenlake.cities import LA, NYC
from sirenlake.operators import joins, ordering, quantiles, validation
from sirenlake.operators.star import StarSchema
from sirenlake.schemas import AREAS, INCIDENT_AREAS, LA_RAW, NYC_HISTORY, NYC_RAW
from tests.comparison import get_physical_plan, rows
from tests.made_up import (
    make_la_record,
    make_nyc_record,
    make_df,
    make_raw_rows,
    make_incident,
)


def make_scattered_keys(n: int) -> list[int]:
    rng = random.Random(1)
    keys = list(
        {
            -(2**63),
            2**63 - 1,
            *range(-n, n),
            *(rng.randrange(-(2**63), 2**63) for _ in range(n)),
        }
    )
    rng.shuffle(keys)
    return keys


@pytest.fixture(
    params=[ordering.MAX_COLLECTED_BLOCKS, 3],
    ids=["few blocks", "too many blocks to collect"],
)
def block_limit(request, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_COLLECTED_BLOCKS", request.param)


def test_row_numbers_are_consecutive_for_any_keys(spark, block_limit):
    keys = [(key % 5 * 2**50, key) for key in make_scattered_keys(100)]
    df = spark.createDataFrame(keys, "batch long, seq long")
    numbered_df = ordering.with_row_number(df, ["batch", "seq"], "id", after=40)
    assert numbered_df.columns == ["batch", "seq", "id"]
    assert rows(numbered_df) == [
        (*key, row_number) for row_number, key in enumerate(sorted(keys), 41)
    ]


@pytest.mark.parametrize("block_bits", [0, 4])
def test_prefix_sum_totals_preceding_weights(
    spark, monkeypatch, block_limit, block_bits
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    weights = sorted((key, key % 7) for key in make_scattered_keys(100))
    df = spark.createDataFrame(weights[::-1], "key long, weight long")
    totals_df = ordering.with_prefix_sum(
        df, ["key"], col("weight"), "before", block_bits=block_bits
    )
    assert [row[2] for row in rows(totals_df)] == list(
        accumulate((weight for _, weight in weights[:-1]), initial=0)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_lookup_avoids_skew_when_table_is_too_large_to_broadcast(
    spark, monkeypatch, how
):
    skewed_key = when(col("id") > 50, col("id") % 2 * 99 + 1).when(
        col("id") > 5, col("id")
    )
    facts_df = spark.range(0, 20_000, 1, 8).select("id", skewed_key.alias("key"))
    lookup_df = spark.range(20).select(
        col("id").alias("key"), col("id").cast("string").alias("name")
    )
    assert "SortMergeJoin" not in get_physical_plan(
        joins.join_lookup(facts_df, lookup_df, "key", how)
    )

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    joined_df = joins.join_lookup(facts_df, lookup_df, "key", how)
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert rows(joined_df) == rows(facts_df.join(lookup_df, "key", how))
    assert (
        max(Counter(rows(joined_df.select(spark_partition_id()))).values())
        <= 20_000 / 8
    )


@pytest.mark.parametrize("max_bytes", [0, 2**20])
def test_null_safe_anti_join_distinguishes_null_from_empty_string(
    spark, monkeypatch, max_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
    incoming_df = spark.createDataFrame(
        [(None, None), (None, ""), ("", None), ("a", "b")], "x string, y string"
    )
    existing_df = spark.createDataFrame(
        [(None, None), ("", None), ("b", "a")], incoming_df.schema
    )
    assert rows(joins.anti_join_null_safe(incoming_df, existing_df)) == [
        (None, ""),
        ("a", "b"),
    ]


def test_range_buckets_split_hot_key_in_sort_order(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(4000).select(lit("hot").alias("key"), "id")
    buckets = [row[2] for row in rows(ordering.with_range_bucket(df, ["key", "id"]))]
    assert buckets == sorted(buckets) and max(Counter(buckets).values()) < 4000 / 4


@pytest.mark.parametrize(
    "with_places", [quantiles.with_places, quantiles.with_places_in_blocks]
)
def test_order_statistics_are_exact(spark, with_places):
    rng = random.Random(2)
    groups = {
        n: sorted(rng.choice([5, rng.randrange(-(10**7), 10**7)]) for _ in range(n))
        for n in (1, 2, 10, 301)
    }
    df = spark.createDataFrame(
        [(size, value) for size, values in groups.items() for value in values],
        "g long, v long",
    )
    ranked_df = with_places(quantiles.histogram(df, ["g"], "v"), ["g"], "v")
    assert rows(
        ranked_df.groupBy("g").agg(quantiles.median("v"), quantiles.percentile("v", 90))
    ) == [
        (size, statistics.median(values), values[-(-9 * size // 10) - 1])
        for size, values in groups.items()
    ]


def test_nyc_records_are_filtered_rejected_or_accepted(spark):
    records = [
        make_nyc_record("2021-01-04T01:59:59.000", "100"),
        make_nyc_record(valid_incident_rspns_time_indc="N", seconds="n/a"),
        make_nyc_record(at=None, seconds="n/a"),
        make_nyc_record(at="", seconds="n/a"),
        make_nyc_record(seconds="inf"),
        make_nyc_record("2021-01-05T12:00:00.000", "160.5", area=None),
    ]
    raw_df = make_df(spark, NYC_RAW, make_raw_rows(records))
    assert rows(
        validation.nyc_fires(raw_df),
        "seq",
        "incident_date",
        "time_hhmm",
        "response_minutes",
        "area",
    ) == [
        (0, "2021-01-04", "01:59", Decimal("1.67"), "NORTH"),
        (5, "2021-01-05", "12:00", Decimal("2.67"), None),
    ]
    rejected_rows = rows(validation.get_rejected_records(raw_df, NYC))
    assert [row[:2] for row in rejected_rows] == [
        (2, "missing_field"),
        (3, "bad_time"),
        (4, "bad_number"),
    ]
    assert '"incident_response_seconds_qy":"inf"' in rejected_rows[2][2]


@pytest.mark.parametrize(
    ("wrap_midnight", "across_midnight"), [(False, "-1435.00"), (True, "5.00")]
)
def test_la_response_minutes_are_computed_from_creation_and_arrival_times(
    spark, wrap_midnight, across_midnight
):
    records = [
        make_la_record("09:59:59.999", "10:04:59.999"),
        make_la_record("23:58:00.000", "00:03:00.000"),
        make_la_record("1:2:3.4", "1:2:10.9"),
        make_la_record(created="12:00:00"),
        make_la_record(created=None),
        make_la_record(arrived=None),
    ]
    raw_df = make_df(spark, LA_RAW, make_raw_rows(records))
    assert rows(
        validation.la_responses(raw_df, wrap_midnight),
        "seq",
        "time_hhmm",
        "response_minutes",
    ) == [
        (0, "09:59", Decimal("5.00")),
        (1, "23:58", Decimal(across_midnight)),
        (2, "01:02", Decimal("0.12")),
    ]
    assert rows(validation.get_rejected_records(raw_df, LA), "seq", "reason") == [
        (3, "bad_time"),
        (4, "missing_field"),
    ]


def test_count_by_area_ignores_orphaned_links_and_counts_duplicates(spark):
    areas = [
        {"area_id": area_id, "area": name}
        for area_id, name in enumerate(["A", "B", "A", None, "UNSERVED"])
    ]
    links = [
        {"incident_id": pair[0], "area_id": pair[1]}
        for pair in [(1, 0), (1, 0), (2, 2), (9, 1), (2, 3), (1, 77)]
    ]
    star_schema = StarSchema(
        make_df(spark, NYC_HISTORY, [make_incident(1, "4.00"), make_incident(2, None)]),
        make_df(spark, INCIDENT_AREAS, links),
        make_df(spark, AREAS, areas),
    )
    assert rows(star_schema.count_by_area()) == [
        (None, 1),
        ("A", 3),
        ("B", 0),
        ("UNSERVED", 0),
    ]
