"""Near-duplicate embedding detection, prefiltered by 1-bit codes with error bounds (RaBitQ; Gao and Long, 2024)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    first,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    xxhash64,
)

from sirenlake.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    to_padded_matrix,
    run_start_mask,
)
from sirenlake.llm.components import connected_components, min_reachable_nodes
from sirenlake.llm.skew import join_salted, salt_count
from sirenlake.llm.tiles import map_tiles
from sirenlake.llm.vectors import is_finite
from sirenlake.operators.joins import join_large
from sirenlake.session import materialize

BLOCK_ROWS = 1024

_CODE_WORD_BITS = 64
_MAX_CELL_BITS = 40
_FINGERPRINT_TYPE = "struct<high: bigint, low: bigint>"


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.93,
    miss_probability: float = 1e-6,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Cluster ``(vec_id, embedding, label)`` rows with the same label and a cosine similarity >= ``threshold``.

    Returns ``vec_id``, ``n_links`` (the number of other rows matched directly), ``component_id`` (the smallest id
    in the connected component) and ``kept`` (whether the row has that id).

    Identical vectors are deduplicated first. Each is stored with the sign bits of a random rotation and a
    correction factor, which give an unbiased cosine estimate and an error bound. Only pairs that the bound cannot
    rule out are verified, in double precision, so there are no false positives. Each label is split into cells by
    random-hyperplane LSH, with the cell count chosen to minimise the shuffle, and compared in tiles of two blocks.
    At any input size, a pair at the threshold is missed with probability at most ``miss_probability``. Candidate
    pairs are never shuffled.

    A row has no matches if its label is null, or its vector is null, empty, zero or contains a null or non-finite
    component. Vectors of different lengths never match. Duplicate rows match each other, rows with a null id are
    dropped, and other columns are ignored. Empty input gives an empty result.
    """
    if not 0 < threshold <= 1 or not 0 < miss_probability < 1:
        raise ValueError(
            "the threshold and the miss probability must lie between 0 and 1"
        )
    prefilter = CosinePrefilter(threshold, miss_probability, block_rows, seed)
    vector, label = col("embedding"), col("label")
    is_valid = label.isNotNull() & is_finite(vector) & exists(vector, lambda x: x != 0)
    fingerprint = struct(
        xxhash64(label, vector).alias("high"), xxhash64(vector, label).alias("low")
    )
    rows = embeddings.select(col("vec_id").cast("long"), vector, label).where(
        col("vec_id").isNotNull()
    )
    valid = rows.where(is_valid).withColumn("fingerprint", fingerprint)

    distinct = valid.groupBy(
        "fingerprint", xxhash64(label, size(vector)).alias("space")
    ).agg(
        F.min("vec_id").alias("id"),
        count("*").alias("n_copies"),
        first(vector).alias("vector"),
    )
    encoded = _encode_vectors(materialize(distinct), prefilter)
    edges = materialize(_build_edges(encoded, prefilter))

    degrees = edges.groupBy("fingerprint").agg(F.sum("n_links").alias("n_links"))
    nodes = join_large(
        encoded.select("fingerprint", "id", "n_copies"),
        connected_components(edges),
        "id",
        "left",
    )
    nodes = join_large(nodes, degrees, "fingerprint", "left")
    joined = join_salted(
        valid,
        nodes,
        "fingerprint",
        salt_count(encoded, "fingerprint", "n_copies"),
        ["vec_id"],
    )
    n_links = coalesce("n_links", lit(0)) + col("n_copies") - 1
    clustered = joined.select(
        "vec_id",
        n_links.alias("n_links"),
        coalesce("component", "id").alias("component_id"),
    )
    singletons = rows.where(~is_valid).select("vec_id", lit(0), "vec_id")
    return clustered.union(singletons).withColumn(
        "kept", col("vec_id") == col("component_id")
    )


@dataclass(frozen=True)
class CosinePrefilter:
    """Prunes pairs with LSH and RaBitQ before exact comparison. Each gets half of the ``miss_probability`` budget."""

    threshold: float
    miss_probability: float
    block_rows: int = BLOCK_ROWS
    seed: int = 0
    _rotations: dict[int, np.ndarray] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed sign bits of the rotated vectors, and the cosine between each vector and its code."""
        rotated = self._rotate(unit_vectors)
        return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(
            axis=1
        ) / math.sqrt(rotated.shape[1])

    def estimate(
        self, unit_vectors: np.ndarray, codes: np.ndarray, factors: np.ndarray
    ) -> np.ndarray:
        """Return unbiased estimates of the cosine similarity between each unit vector and each encoded vector."""
        signs = 2 * np.unpackbits(codes, axis=1).astype(np.float32) - 1
        return self._rotate(unit_vectors) @ (
            signs.T / (factors * math.sqrt(signs.shape[1]))
        )

    def least_estimate(self, codes: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Return each code's cutoff: a lower estimate means the cosine is below the threshold with high probability."""
        deviations = math.sqrt(
            2 * math.log(2 / self.miss_probability) / (8 * codes.shape[1] - 1)
        )
        error = (
            np.sqrt((1 - self.threshold**2) * np.maximum(0, 1 - factors**2))
            / factors
            * deviations
        )
        return self.threshold - error - 1e-4

    def plan_cells(self, n_vectors: int) -> tuple[int, int]:
        """Return the hyperplanes per LSH table and the number of tables that minimise the tiles per vector."""
        p_same_side = 1 - math.acos(self.threshold) / math.pi

        def n_tables(bits: int) -> int:
            p_collision = p_same_side**bits
            return (
                math.ceil(
                    math.log(self.miss_probability / 2) / math.log1p(-p_collision)
                )
                if p_collision < 1
                else 1
            )

        def n_tiles(bits: int) -> int:
            return n_tables(bits) * math.ceil(n_vectors / 2**bits / self.block_rows)

        best_bits = min(range(_MAX_CELL_BITS + 1), key=n_tiles)
        return best_bits, n_tables(best_bits)

    def cells(self, unit_vectors: np.ndarray, bits: int, table: int) -> np.ndarray:
        """Return each vector's cell id in an LSH table, with one sign bit per hyperplane."""
        planes = np.random.default_rng([self.seed, table + 1]).standard_normal(
            (unit_vectors.shape[1], bits)
        )
        return (unit_vectors @ planes > 0) @ (1 << np.arange(bits))

    def _rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        dimensions = unit_vectors.shape[1]
        if dimensions not in self._rotations:
            code_bits = _CODE_WORD_BITS * math.ceil(dimensions / _CODE_WORD_BITS)
            basis, scales = np.linalg.qr(
                np.random.default_rng(self.seed).standard_normal(
                    (code_bits, dimensions)
                )
            )
            self._rotations[dimensions] = (basis * np.sign(np.diag(scales))).T.astype(
                np.float32
            )
        return unit_vectors.astype(np.float32) @ self._rotations[dimensions]


def _with_group_size(df: DataFrame, key: str, size_col: str) -> DataFrame:
    sizes = materialize(df.groupBy(key).agg(count("*").alias(size_col)))
    return join_salted(df, sizes, key, salt_count(sizes, key, size_col), ["id"])


def _encode_vectors(distinct: DataFrame, prefilter: CosinePrefilter) -> DataFrame:
    """Materialize each vector with its ``code``, its correction ``factor`` and its cell in every LSH table."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = np.stack(
                [
                    pc.list_value_length(batch["vector"]).to_numpy(),
                    batch["n_vectors"].to_numpy(),
                ],
                1,
            )
            for shape in np.unique(shapes, axis=0):
                sub_batch = batch.filter((shapes == shape).all(axis=1))
                unit_vectors = _l2_normalize(_to_scaled_float64(sub_batch["vector"]))
                codes, factors = prefilter.encode(unit_vectors)
                bits, n_tables = prefilter.plan_cells(int(shape[1]))
                cells = np.stack(
                    [
                        prefilter.cells(unit_vectors, bits, table)
                        for table in range(n_tables)
                    ],
                    axis=1,
                )
                offsets = np.arange(len(unit_vectors) + 1, dtype=np.int32)
                new_columns = {
                    "code": to_binary_array(codes.ravel(), offsets * codes.shape[1]),
                    "factor": factors,
                    "bits": np.full(len(unit_vectors), bits),
                    "cells": pa.ListArray.from_arrays(
                        offsets * n_tables, cells.ravel()
                    ),
                }
                yield pa.record_batch(
                    dict(zip(sub_batch.column_names, sub_batch.columns)) | new_columns
                )

    with_sizes = _with_group_size(distinct, "space", "n_vectors")
    schema = f"{with_sizes.schema.toDDL()}, code binary, factor float, bits long, cells array<long>"
    return materialize(with_sizes.mapInArrow(encode, schema))


def _build_edges(encoded: DataFrame, prefilter: CosinePrefilter) -> DataFrame:
    """Return each matched vector's match count and smallest reachable id (``peer``) within each tile."""
    members = encoded.select("*", posexplode("cells").alias("table", "cell")).drop(
        "cells"
    )
    members = _with_group_size(
        members.withColumn("group", xxhash64("space", "table", "cell")),
        "group",
        "n_members",
    )
    n_blocks = ceil(col("n_members") / prefilter.block_rows)
    members = members.withColumn("block", pmod(xxhash64("group", "id"), n_blocks))
    schema = f"fingerprint {_FINGERPRINT_TYPE}, id long, n_links long, peer long"
    return map_tiles(
        members,
        n_blocks,
        lambda tile: _build_tile_edges(tile.sort_by("id"), prefilter),
        schema,
    )


def _build_tile_edges(tile: pa.Table, prefilter: CosinePrefilter) -> pa.Table:
    low, high, bits, table = (
        tile[name][0].as_py() for name in ("low", "high", "bits", "table")
    )
    ids, block, n_copies, factors = (
        tile[name].to_numpy() for name in ("id", "block", "n_copies", "factor")
    )
    codes = to_bytes_and_offsets(tile["code"].combine_chunks())[0].reshape(len(ids), -1)
    vectors = _to_scaled_float64(tile["vector"])
    unit_vectors = _l2_normalize(vectors)

    low_indices = np.flatnonzero(block == low)
    high_indices = np.flatnonzero(block == high)
    encoded = codes[high_indices], factors[high_indices]
    is_candidate = prefilter.estimate(
        unit_vectors[low_indices], *encoded
    ) >= prefilter.least_estimate(*encoded)
    rows, columns = np.nonzero(
        np.triu(is_candidate, 1) if low == high else is_candidate
    )
    pairs = np.stack([low_indices[rows], high_indices[columns]])
    # Deduplicate across LSH tables: count a pair only in the first table where it shares a cell.
    for earlier_table in range(table):
        if pairs.size:
            cells = prefilter.cells(unit_vectors, bits, earlier_table)
            pairs = pairs[:, cells[pairs[0]] != cells[pairs[1]]]
    pairs = pairs[:, _cosine_similarities(vectors, *pairs) >= prefilter.threshold]

    n_links = np.bincount(
        pairs.ravel(), n_copies[pairs[::-1].ravel()], len(ids)
    ).astype(np.int64)
    peer = ids[min_reachable_nodes(len(ids), *pairs)]
    fingerprint = tile["fingerprint"].cast(
        pa.struct({"high": pa.int64(), "low": pa.int64()})
    )
    return pa.table(
        {"fingerprint": fingerprint, "id": ids, "n_links": n_links, "peer": peer}
    ).filter(n_links > 0)


def _to_scaled_float64(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to float64, scaling each by a power of two to avoid overflow or underflow when squaring."""
    matrix = to_padded_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosine_similarities(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact cosine similarity of each index pair. Pairs must be sorted by ``left``."""
    starts = np.flatnonzero(run_start_mask(left))
    groups = zip(left[starts], np.split(right, starts[1:]))
    products = np.concatenate(
        [np.empty(0), *(vectors[candidates] @ vectors[i] for i, candidates in groups)]
    )
    norms = np.linalg.norm(vectors, axis=1)
    return products / (norms[left] * norms[right])
