"""Tests for proportional fairness of the source mixing schedule."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, expr, spark_partition_id, when

from sirenlake.llm.mixing import (
    mix_sources,
    pfair_slots,
    tempered_weights,
    to_integer_weights,
)
from sirenlake.llm.pfair import ScheduleCycle, assign_cycle_slots
from tests.comparison import rows


def corpus(spark, **sizes: int):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return spark.createDataFrame(list(enumerate(sources)), "doc_id long, source string")


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=12))
def test_pfair_lag_stays_below_one_block(weights):
    slots_by_source = pfair_slots(weights)
    cycle_length = sum(weights)
    assert sorted(slot for slots in slots_by_source for slot in slots) == list(
        range(cycle_length)
    )
    for weight, slots in zip(weights, slots_by_source):
        assert all(
            abs(sum(slot < time for slot in slots) * cycle_length - weight * time)
            < cycle_length
            for time in range(1, cycle_length + 1)
        )


def test_weights_reduce_to_smallest_integer_ratio():
    assert to_integer_weights([0.5, 0.3, 0.2, 0]) == [
        5,
        3,
        2,
        0,
    ] and to_integer_weights([1 / 3, 2 / 3]) == to_integer_weights([50, 100])
    for weights in ([1, -1], [1, 1e-7]):
        with pytest.raises(ValueError):
            to_integer_weights(weights)


def test_mix_follows_weights_until_a_source_is_exhausted(spark):
    weights = {"web": 0.5, "code": 0.3, "books": 0.2}
    docs_df = corpus(spark, web=900, code=60, books=200, other=5)
    mixed_rows = mix_sources(docs_df, weights, block_size=4).collect()
    assert sorted(row.doc_id for row in mixed_rows) == list(range(1165))
    selected_rows = sorted(
        (row for row in mixed_rows if row.selected), key=lambda row: row.position
    )
    source_counts = Counter()
    for position, row in enumerate(selected_rows):
        source_counts[row.source] += 1
        assert row.position == position and row.release <= row.slot < row.deadline
        assert all(
            abs(source_counts[source] - weight * (position + 1)) < 4
            for source, weight in weights.items()
        )
    assert source_counts == {"web": 104, "code": 60, "books": 40}
    assert rows(mix_sources(docs_df.repartition(3), weights, block_size=4)) == sorted(
        map(tuple, mixed_rows)
    )


def test_mix_supports_multiple_epochs_and_document_sizes(spark):
    doc_size = when(col("source") == "long", 10)
    mixed_df = mix_sources(
        corpus(spark, long=2, short=200),
        {"long": 1, "short": 1},
        10,
        doc_size,
        max_epochs=3,
    )
    counts_df = mixed_df.where("selected").groupBy("source", "epoch").count()
    assert rows(counts_df) == [
        ("long", 0, 2),
        ("long", 1, 2),
        ("long", 2, 2),
        ("short", 0, 60),
    ]


def test_mix_handles_nulls_duplicates_missing_sources_and_column_collisions(spark):
    docs = [(None, None), (1, "a"), (1, "a"), (2, "unnamed")]
    schema = "doc_id long, source string, part string, slot string"
    docs = spark.createDataFrame([(*row, "x", "y") for row in docs], schema)
    mixed_df = mix_sources(docs, {"a": 1, "absent": 5, None: 1}, block_size=1)
    assert rows(
        mixed_df.withColumn("is_a", col("source").eqNullSafe("a")),
        "slot",
        "is_a",
        "part",
        "selected",
    ) == [(slot, slot % 2 == 0, "x", True) for slot in range(4)]


def test_tempered_weights_downsample_only_large_sources(spark):
    docs_df = corpus(spark, hot=1600, usual=396, tiny=1, small=1, little=2)
    weights_df = tempered_weights(docs_df, block_size=1)
    assert dict(weights_df.collect()) == {
        "hot": 800,
        "usual": 396,
        "tiny": 1,
        "small": 1,
        "little": 2,
    }
    assert (
        mix_sources(docs_df, weights_df, block_size=1)
        .where("selected AND source <> 'hot'")
        .count()
        == 400
    )


def test_skewed_source_is_spread_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    mixed_df = mix_sources(corpus(spark, hot=8000), {"hot": 1})
    partition_sizes = [
        row[1]
        for row in mixed_df.groupBy(spark_partition_id())
        .agg(count("position"))
        .collect()
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 8000 / 3


def brute_force_schedule(weights):
    """Return the earliest-deadline-first (subtask index, slot) pairs by scanning every stream at every slot."""
    cycle_length = sum(weights)
    n_scheduled = [0] * len(weights)
    offsets = [0, *accumulate(weights)]
    assignments = []
    for slot in range(cycle_length):
        released = [
            stream
            for stream, weight in enumerate(weights)
            if n_scheduled[stream] * cycle_length // weight <= slot
        ]
        stream = min(
            released,
            key=lambda stream: -(
                -(n_scheduled[stream] + 1) * cycle_length // weights[stream]
            ),
        )
        assignments.append((offsets[stream] + n_scheduled[stream], slot))
        n_scheduled[stream] += 1
    return sorted(assignments)


@pytest.mark.parametrize("seed", range(3))
def test_segmented_schedule_matches_earliest_deadline_first(spark, seed):
    rng = random.Random(seed)
    groups = [
        (rng.randint(1, rng.choice([2, 9, 200])), rng.randint(1, 6)) for _ in range(12)
    ]
    weights = [weight for weight, n_streams in groups for _ in range(n_streams)]
    assert sorted(
        map(
            tuple,
            assign_cycle_slots(spark, ScheduleCycle(groups), min_stretch=1).collect(),
        )
    ) == brute_force_schedule(weights)


def test_small_sources_are_fully_selected_in_large_corpus(spark):
    source = expr(
        "CASE WHEN id < 300 THEN 'small' WHEN id < 305 THEN 'tiny' WHEN id >= 310 THEN string(id % 8) END"
    )
    docs_df = spark.range(800_000).select(
        col("id").alias("doc_id"), source.alias("source")
    )
    selected_df = mix_sources(docs_df, tempered_weights(docs_df)).where(
        "selected AND release <= slot AND slot < deadline"
    )
    counts = dict(selected_df.groupBy("source").count().collect())
    assert sum(counts.values()) > 640_000 and (
        counts["small"],
        counts.get("tiny"),
        counts.get(None),
    ) == (300, 5, 5)


def test_high_cardinality_sources_each_get_one_slot_per_cycle(spark):
    n_sources = 30_000
    docs_df = spark.range(3 * n_sources).select(
        col("id").alias("doc_id"), (col("id") % n_sources).alias("source")
    )
    mixed_rows = (
        mix_sources(docs_df, tempered_weights(docs_df, block_size=1), block_size=1)
        .where("selected")
        .collect()
    )
    assert sorted(row.slot for row in mixed_rows) == list(range(3 * n_sources))
    assert (
        len({(row.source, row.slot // n_sources) for row in mixed_rows})
        == 3 * n_sources
    )
    assert all(
        row.release == row.block * n_sources <= row.slot < row.deadline
        for row in mixed_rows
    )


def test_dataframe_and_dict_weights_produce_same_mix(spark):
    weights = {"web": 7, "absent": 4, None: 2, "": 2, "code": 2, "muted": 0}
    docs_df = corpus(spark, web=300, code=70, other=3, more=40, muted=4, **{"": 5})
    weights_df = spark.createDataFrame(
        list(weights.items()), "source string, weight long"
    )
    assert sorted(mix_sources(docs_df, weights_df, 2).collect()) == sorted(
        mix_sources(docs_df, weights, 2).collect()
    )
