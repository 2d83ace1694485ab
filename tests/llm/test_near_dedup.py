"""Test shingling, sketches, connected components and near-duplicate detection against reference results."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import lit

from sirenlake.llm import hyperminhash, query_sql
from sirenlake.llm.arrays import pairwise_intersection_sizes
from sirenlake.llm.components import connected_components
from sirenlake.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from sirenlake.llm.shingles import shingle_sets
from sirenlake.llm.tables import DOCUMENTS
from sirenlake.llm.tiles import build_spanning_edges
from sirenlake.sources.inputs import read_input
from tests.comparison import assert_same_rows, rows, run_sql


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAbÉé\0 \t\r\x1f\u00a0", max_size=60), min_size=1),
    st.integers(1, 5),
)
def test_hashed_shingle_intersections_match_word_shingles(texts, shingle_size):
    def get_word_shingles(text: str | None) -> set:
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    reference_sets = list(map(get_word_shingles, texts))
    actual = pairwise_intersection_sizes(
        *shingle_sets(pa.array(texts, pa.string()), shingle_size), columns_at_once=3
    )
    assert actual.tolist() == [
        [len(left & right) for right in reference_sets] for left in reference_sets
    ]


def build_sketches(*sets: np.ndarray) -> np.ndarray:
    return hyperminhash.sketch_sets(
        np.array(list(map(len, sets))), np.concatenate(list(map(np.sort, sets)))
    )


@pytest.mark.parametrize("size", [20, 200, 20_000])
def test_estimates_and_register_match_rates_approximate_jaccard(size):
    estimates, match_rates = [], []
    for union in np.random.default_rng(0).integers(0, 2**64, (100, size), np.uint64):
        sketches = build_sketches(union[: size * 9 // 10], union[size // 10 :])
        estimates.append(hyperminhash.estimate_jaccard(sketches)[0][0, 1])
        match_rates.append(
            np.mean(sketches["registers"][0] == sketches["registers"][1])
        )
    assert [np.mean(estimates), np.mean(match_rates)] == pytest.approx(
        [0.8, 0.8], abs=0.01
    )


def test_collision_correction_removes_short_register_bias():
    sketches = build_sketches(
        *np.random.default_rng(0).integers(0, 2**64, (400, 3000), np.uint64)
    )
    disjoint_pairs = np.triu_indices(400, 1)
    bias = (
        hyperminhash.expected_collisions(sketches["size"])[disjoint_pairs].mean()
        / hyperminhash.N_BUCKETS
    )
    assert (
        bias > 1e-4
        and abs(hyperminhash.estimate_jaccard(sketches)[0][disjoint_pairs].mean())
        < bias / 10
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1])
def test_lsh_bands_fit_sketch_and_bound_false_negative_rate(threshold):
    n_bands, band_width = hyperminhash.plan_lsh_bands(threshold, 3e-6)
    assert (
        n_bands * band_width <= hyperminhash.N_BUCKETS
        and (1 - threshold**band_width) ** n_bands <= 3e-6
    )


def test_connected_components_of_chains_and_stars_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    shuffled_ids = random.Random(0).sample(range(-(2**62), -(2**61)), 300)
    chains = [list(range(300)), shuffled_ids, [2**63 - 1, -(2**63)], [5000, 5000]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [
        (4000, leaf) for leaf in range(1000, 4000)
    ]
    expected = {
        (node, min(chain)) for chain in [*chains, range(1000, 4001)] for node in chain
    }
    assert rows(
        connected_components(spark.createDataFrame(edges, "id long, peer long"))
    ) == sorted(expected)


def test_large_duplicate_group_is_processed_in_linear_time(spark):
    n_compared = spark.sparkContext.accumulator(0)

    def match_all(payloads: pa.Array) -> np.ndarray:
        n_compared.add(len(payloads))
        return np.ones((len(payloads),) * 2, bool)

    members_df = spark.range(3000).select(
        "id", lit(1).cast("long").alias("group"), lit(b"x").alias("payload")
    )
    edges_df = build_spanning_edges(members_df, match_all, block_rows=50)
    assert edges_df.count() == 2999 and edges_df.select("peer").distinct().count() == 1
    assert n_compared.value < 3 * 3000


def test_finds_all_duplicates_with_small_blocks_and_task_retries(spark, odd_corpus):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    docs_df = read_input(spark, odd_corpus, DOCUMENTS)
    duplicates_df = find_near_duplicates(
        docs_df.mapInArrow(fail_on_first_attempt, docs_df.schema),
        SimilarityConfig(3, 0.85),
        block_rows=8,
    )
    assert_same_rows(duplicates_df, run_sql(odd_corpus, query_sql.DUPLICATE_DOCUMENTS))


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = [
        ("x", 2, "a b"),
        ("x", 2, "a b"),
        ("y", 3, "A  b"),
        ("z", None, "c"),
        ("p", 4, None),
        ("q", 5, None),
    ]
    deduped_df = drop_near_duplicates(
        spark.createDataFrame(docs, "kept string, doc_id long, text string")
    )
    assert rows(deduped_df) == [("p", 4, None), ("q", 5, None), ("x", 2, "a b")]
