"""Tests for exact top-k search and embedding near-duplicate detection against NumPy and SQL references."""

import numpy as np
import pytest

from sirenlake.llm import query_sql
from sirenlake.llm.embedding_dedup import CosinePrefilter, find_embedding_duplicates
from sirenlake.llm.tables import EMBEDDINGS
from sirenlake.llm.topk_search import Shard, build_index, search
from sirenlake.sources.inputs import read_input
from tests.comparison import assert_same_rows, rows, run_sql


def make_vectors_df(spark, matrix: np.ndarray):
    return spark.createDataFrame(
        list(enumerate(matrix.tolist())), "vec_id long, vector array<long>"
    )


@pytest.mark.parametrize(
    "largest", [1, 100, 10**8], ids=["many ties", "usual", "beyond doubles"]
)
def test_search_across_shards_and_blocks_matches_brute_force(spark, largest):
    matrix = np.random.default_rng(0).integers(-largest, largest + 1, (900, 12))
    matrix[::3] = matrix[0]
    vectors_df = make_vectors_df(spark, matrix)
    result_df = search(
        build_index(vectors_df, shard_rows=250),
        vectors_df.where("vec_id % 20 = 0"),
        k=7,
        block_rows=20,
    )
    expected = []
    for query_id in range(0, 900, 20):
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate((matrix @ matrix[query_id]).tolist())
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:7], 1)
        ]
    assert rows(result_df) == expected


def test_pruning_keeps_top_k_and_leaves_few_candidates_to_rescore(spark):
    matrix = np.round(32 * np.random.default_rng(0).standard_normal((3000, 64))).astype(
        int
    )
    shard = Shard(build_index(make_vectors_df(spark, matrix)).shards.toArrow())
    for query_id, query in enumerate(matrix[:20]):
        candidates = shard.possible_members(query, 5, np.arange(3000) != query_id)
        assert (
            set(np.argsort(-matrix @ query)[1:6]) <= set(candidates)
            and len(candidates) < 200
        )


def test_search_handles_edge_case_rows(spark):
    edge_cases = [
        (1, [2, 1]),
        (1, [2, 1]),
        (2, [-3]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [9, 9]),
        (6, [2**62, 2**62]),
    ]
    schema = "vec_id long, vector array<long>, shard string, score string"
    vectors_df = spark.createDataFrame([(*row, "x", "y") for row in edge_cases], schema)
    index = build_index(vectors_df, shard_rows=2)
    assert rows(search(index, vectors_df, k=5)) == [
        *((1, 1, 3, 0), (1, 2, 2, -6)),
        *((2, 1, 3, 0), (2, 2, 1, -6)),
        *((3, 1, 1, 0), (3, 2, 2, 0)),
    ]
    assert rows(
        search(index, vectors_df.where("vec_id = 2"), k=1, exclude_self=False)
    ) == [(2, 1, 2, 9)]


def test_cosine_estimates_are_unbiased_and_above_lower_bound():
    pair = np.zeros((2, 40))
    pair[0, 0], pair[1, :2] = 1, (0.93, np.sqrt(1 - 0.93**2))
    estimates = []
    for seed in range(500):
        prefilter = CosinePrefilter(0.93, 1e-6, seed=seed)
        encoded = prefilter.encode(pair[1:])
        estimates.append(prefilter.estimate(pair[:1], *encoded).item())
        assert estimates[-1] >= prefilter.least_estimate(*encoded).item() > 0.6
    assert (
        np.mean(estimates) == pytest.approx(0.93, abs=0.005)
        and np.std(estimates) > 0.01
    )


def test_shuffle_per_vector_grows_sublinearly_with_label_size():
    prefilter = CosinePrefilter(0.93, 1e-6)
    assert prefilter.plan_cells(5000) == (0, 1)
    n_bits, n_tables = prefilter.plan_cells(10**9)
    assert 10**9 / 2**n_bits <= prefilter.block_rows and n_tables < 200


@pytest.mark.parametrize(
    "block_rows", [40, 6], ids=["several blocks", "several tables"]
)
def test_duplicate_pairs_are_counted_once_across_blocks_and_hash_tables(
    spark, odd_corpus, block_rows
):
    assert (CosinePrefilter(0.93, 1e-6, block_rows).plan_cells(150)[1] > 1) == (
        block_rows == 6
    )
    result_df = find_embedding_duplicates(
        read_input(spark, odd_corpus, EMBEDDINGS), block_rows=block_rows
    )
    assert_same_rows(result_df, run_sql(odd_corpus, query_sql.DUPLICATE_EMBEDDINGS))


def test_embedding_dedup_handles_edge_case_rows(spark):
    edge_cases = [
        (1, [1e300, 0.0]),
        (2, [1e-300, 0.0]),
        (2, [1e-300, 0.0]),
        (3, [1.0, 0.0, 0.0]),
        (4, []),
        (None, [1.0, 0.0]),
    ]
    schema = (
        "vec_id long, embedding array<double>, label string, n_links string, id string"
    )
    result_df = find_embedding_duplicates(
        spark.createDataFrame([(*row, "a", "x", "y") for row in edge_cases], schema)
    )
    assert rows(result_df) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
        (3, 0, 3, True),
        (4, 0, 4, True),
    ]
