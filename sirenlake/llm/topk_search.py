"""Exact inner-product search over integer vectors with an impact-ordered, score-at-a-time index."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from sirenlake.llm.arrays import to_padded_matrix, run_start_mask
from sirenlake.operators.ordering import top_k_per_group

SHARD_ROWS = 4096
QUERY_BLOCK_ROWS = 512

# Fractions of a shard's postings at which a query tries to stop early, and the fraction of rows it may then rescore.
_EARLY_STOP_CHECKPOINTS = (0.5, 0.7, 0.85, 1.0)
_RESCORE_FRACTION = 1 / 16
_ROUNDING_TOLERANCE = 1e-9
_SHARD_SCHEMA = (
    "shard long, ids array<long>, vectors array<long>, residuals array<double>, "
    "dimensions array<long>, impacts array<double>, sizes array<long>, postings array<int>"
)


@dataclass(frozen=True)
class ImpactIndex:
    """A vector index with one row per shard, which can be searched or written to a table.

    A shard's postings are grouped into segments: rows with the same quantized value (the impact) in one
    dimension. Each shard also stores the exact vectors and the norms of their quantization residuals.
    """

    shards: DataFrame
    n_shards: int


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> ImpactIndex:
    """Build an index from ``(vec_id, vector)`` rows, where each vector is an integer array.

    A row is skipped if its id, its vector or any component is null, or if the vector's squared norm exceeds
    64 bits, since its scores could overflow. Duplicate ids are resolved by keeping the lexicographically
    largest vector. Shorter vectors are zero-padded. Other columns are ignored.
    """
    sharded, n_shards = _assign_blocks(vectors, "shard", shard_rows)
    return ImpactIndex(
        sharded.groupBy("shard").applyInArrow(_build_shard_index, _SHARD_SCHEMA),
        n_shards,
    )


def search(
    index: ImpactIndex,
    queries: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return the top ``k`` inner products for each query ``(vec_id, vector)`` as ``query_id, rank, vec_id, score``.

    Each query block is cogrouped with each shard, so neither side is broadcast. A query accumulates segments in
    descending order of absolute score contribution, and stops early only when bounds on the remaining segments
    leave few top-k candidates. Those candidates are rescored exactly.

    Ties are broken by ascending ``vec_id``. If there are fewer than ``k`` candidates, all are returned; with no
    queries or no candidates, the result is empty. Queries are filtered and deduplicated as in
    :func:`build_index`. With ``exclude_self``, the row with the query's own id is excluded.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_df, n_blocks = _assign_blocks(queries, "block", block_rows)
    query_df = query_df.withColumn(
        "shard", explode(sequence(lit(0).cast("long"), lit(index.n_shards - 1)))
    )
    shards = index.shards.withColumn(
        "block", explode(sequence(lit(0).cast("long"), lit(n_blocks - 1)))
    )
    tiles = shards.groupBy("shard", "block").cogroup(query_df.groupBy("shard", "block"))
    shard_results = tiles.applyInArrow(
        lambda shard, block: _search_shard(shard, block, k, exclude_self),
        "query_id long, vec_id long, score long",
    )
    top_k = top_k_per_group(shard_results, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select(
        "query_id", col("position").cast("int").alias("rank"), "vec_id", "score"
    )


class Shard:
    """One row of an :class:`ImpactIndex`, deserialized for searching."""

    def __init__(self, row: pa.Table) -> None:
        arrays = {
            name: row[name][0].values.to_numpy()
            for name in row.column_names
            if name not in ("shard", "block")
        }
        self.ids = arrays["ids"]
        self.residuals = arrays["residuals"]
        self.vectors = arrays["vectors"].reshape(
            len(self.ids), len(arrays["vectors"]) // max(1, len(self.ids))
        )
        self.dimensions = arrays["dimensions"]
        self.impacts = arrays["impacts"]
        self.sizes = arrays["sizes"]
        self.segments = np.split(
            arrays["postings"].astype(np.intp), np.cumsum(self.sizes)[:-1]
        )

    def possible_members(
        self, query: np.ndarray, k: int, eligible: np.ndarray
    ) -> np.ndarray:
        """Return the indices of eligible rows that the score bounds cannot prune from the top ``k``."""
        candidates = np.flatnonzero(eligible)
        contributions = query[self.dimensions] * self.impacts
        order = np.argsort(-np.abs(contributions))[: np.count_nonzero(contributions)]
        if len(candidates) <= k or not len(order):
            return candidates
        cum_sizes = np.cumsum(self.sizes[order])
        stops = sorted(
            {
                int(np.searchsorted(cum_sizes, frac * cum_sizes[-1])) + 1
                for frac in _EARLY_STOP_CHECKPOINTS
            }
        )
        error_bounds = np.linalg.norm(query) * self.residuals
        partial_scores = np.where(eligible, 0.0, -np.inf)
        for start, stop in zip([0, *stops], stops):
            current, remaining = order[start:stop], order[stop:]
            postings = np.concatenate(
                [self.segments[segment] for segment in current.tolist()]
            )
            partial_scores += np.bincount(
                postings,
                np.repeat(contributions[current], self.sizes[current]),
                len(partial_scores),
            )

            # A row is in at most one segment per dimension, which bounds its remaining score. The lowest exact
            # score among the current top k is a lower bound on the final k-th best score.
            max_remaining = np.zeros(len(query))
            np.maximum.at(
                max_remaining, self.dimensions[remaining], contributions[remaining]
            )
            threshold = (
                self.vectors[np.argpartition(partial_scores, -k)[-k:]] @ query
            ).min()
            candidates = np.flatnonzero(
                partial_scores + error_bounds + max_remaining.sum() >= threshold
            )
            if len(candidates) <= max(k, _RESCORE_FRACTION * len(partial_scores)):
                break
        return candidates


def _assign_blocks(
    vectors: DataFrame, block_col: str, block_rows: int
) -> tuple[DataFrame, int]:
    rows = vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    n_blocks = max(1, math.ceil(rows.count() / block_rows))
    valid_rows = rows.where(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    partitioned = valid_rows.withColumn(
        block_col, pmod(xxhash64("vec_id"), lit(n_blocks))
    ).repartition(block_col)
    return (
        partitioned.groupBy(block_col, "vec_id").agg(F.max("vector").alias("vector")),
        n_blocks,
    )


def _filter_scorable_vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and vectors of rows whose inner products fit in 64 bits, sorted by id."""
    rows = rows.sort_by("vec_id")
    vectors = to_padded_matrix(rows["vector"])
    fits_int64 = np.linalg.norm(vectors, axis=1) ** 2 < 2**63 * (
        1 - _ROUNDING_TOLERANCE
    )
    return rows["vec_id"].to_numpy()[fits_int64], vectors[fits_int64]


def _build_shard_index(rows: pa.Table) -> pa.Table:
    ids, vectors = _filter_scorable_vectors(rows)
    step = max(
        1,
        round(
            np.linalg.norm(vectors) / math.sqrt(max(1, np.count_nonzero(vectors))) / 4
        ),
    )
    quantized = step * np.round(vectors / step)
    residuals = np.linalg.norm(
        vectors - quantized, axis=1
    ) + _ROUNDING_TOLERANCE * np.linalg.norm(vectors, axis=1)
    row, dimension = np.nonzero(quantized)
    impact = quantized[row, dimension]
    order = np.lexsort((impact, -np.abs(impact), dimension))
    row = row[order]
    dimension = dimension[order]
    impact = impact[order]
    starts = np.flatnonzero(run_start_mask(dimension) | run_start_mask(impact))
    arrays = {
        "ids": ids,
        "vectors": vectors.ravel(),
        "residuals": residuals,
        "dimensions": dimension[starts],
        "impacts": impact[starts],
        "sizes": np.diff(starts, append=len(row)),
        "postings": row.astype(np.int32),
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    return pa.table({"shard": rows["shard"][:1], **list_columns})


def _search_shard(
    shard_row: pa.Table, query_block: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if shard_row.num_rows and query_block.num_rows:
        shard = Shard(shard_row)
        query_ids, queries = _filter_scorable_vectors(query_block)
        n_dims = shard.vectors.shape[1]
        queries = np.pad(queries, ((0, 0), (0, n_dims)))[:, :n_dims]
        for query_id, query in zip(query_ids, queries):
            candidates = shard.possible_members(
                query, k, (shard.ids != query_id) | (not exclude_self)
            )
            scores = shard.vectors[candidates] @ query
            top_k = np.argsort(-scores, kind="stable")[:k]
            results.append(
                np.stack(
                    [
                        np.full(len(top_k), query_id),
                        shard.ids[candidates[top_k]],
                        scores[top_k],
                    ]
                )
            )
    return pa.table(
        list(np.concatenate(results, axis=1)), names=["query_id", "vec_id", "score"]
    )
