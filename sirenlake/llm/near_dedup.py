"""Near-duplicate detection using HyperMinHash LSH banding, verified with exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    substring,
    xxhash64,
)

from sirenlake.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    pairwise_intersection_sizes,
    slice_batches,
)
from sirenlake.llm.components import connected_components
from sirenlake.llm.hyperminhash import (
    SKETCH_DTYPE,
    estimate_jaccard,
    plan_lsh_bands,
    sketch_sets,
)
from sirenlake.llm.shingles import shingle_sets
from sirenlake.llm.skew import join_salted, salt_count
from sirenlake.llm.tiles import BLOCK_ROWS, build_spanning_edges
from sirenlake.operators.joins import join_large
from sirenlake.session import materialize

_MARGIN_STD_ERRORS = 5.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: a Jaccard similarity of at least ``threshold`` over ``words``-word shingles.

    ``miss_probability`` is the LSH false negative rate for a pair exactly at the threshold. The rate drops
    sharply for more similar pairs.
    """

    words: int = 5
    threshold: float = 0.8
    miss_probability: float = 3e-6

    def __post_init__(self) -> None:
        if (
            self.words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_probability < 1
        ):
            raise ValueError(f"{self} is out of range")


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Group documents ``(doc_id, text)`` into connected components of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest ID) and ``kept`` (whether the
    document has that ID).

    1. Sketch every text in one pass, and collapse documents with identical shingle sets to one representative.
    2. Compare sketches that share an LSH band, and discard pairs whose collision-corrected Jaccard estimate is
       well below the threshold. The remaining pairs form candidate clusters.
    3. Join the texts to their clusters and verify the candidates on their full shingle sets.

    Texts that are null or contain no words have no shingles and never match. Texts are never truncated. Duplicate
    input rows produce duplicate output rows, rows with a null ID are dropped, and other columns are ignored.
    Empty input returns an empty result.
    """
    texts = docs.select(col("doc_id").cast("long").alias("id"), "text").where(
        col("id").isNotNull()
    )
    schema = "doc_id long, n_shingles long, fingerprint binary, sketch binary"
    sketched = materialize(
        texts.mapInArrow(partial(_compute_sketches, words=similarity.words), schema)
    )
    nonempty_docs = sketched.where(col("n_shingles") > 0)
    distinct_sets = nonempty_docs.groupBy("fingerprint").agg(
        F.min("doc_id").alias("id"),
        count("*").alias("n_copies"),
        first("sketch").alias("sketch"),
    )
    distinct_sets = materialize(distinct_sets)

    candidate_filter = partial(_candidate_pair_mask, threshold=similarity.threshold)
    clusters = connected_components(
        build_spanning_edges(
            _build_lsh_buckets(distinct_sets, similarity), candidate_filter, block_rows
        )
    )
    candidates = join_large(texts, clusters, "id").select(
        col("component").alias("group"),
        "id",
        col("text").cast("binary").alias("payload"),
    )
    components = connected_components(
        build_spanning_edges(
            candidates, partial(_exact_jaccard_mask, similarity=similarity), block_rows
        )
    )

    set_components = join_large(
        distinct_sets.select("fingerprint", "id"), components, "id", "left"
    )
    doc_components = join_salted(
        nonempty_docs,
        set_components,
        "fingerprint",
        salt_count(distinct_sets, "fingerprint", "n_copies"),
        ["doc_id"],
    )
    grouped = doc_components.select(
        "doc_id", "n_shingles", coalesce("component", "id").alias("component_id")
    )
    empty_docs = sketched.where(col("n_shingles") == 0).select(
        "doc_id", "n_shingles", "doc_id"
    )
    return grouped.union(empty_docs).withColumn(
        "kept", col("doc_id") == col("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per component found by :func:`find_near_duplicates`."""
    representative_ids = (
        find_near_duplicates(docs, similarity).where("kept").select("doc_id")
    )
    return (
        join_large(docs, representative_ids, "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .select(docs["*"])
    )


def _build_lsh_buckets(
    distinct_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Group sketches that share an LSH band, deduplicating buckets with identical members."""
    n_bands, band_width = plan_lsh_bands(
        similarity.threshold, similarity.miss_probability
    )
    band_bytes = band_width * SKETCH_DTYPE["registers"].base.itemsize
    band_keys = [
        xxhash64(lit(band), substring("sketch", 1 + band * band_bytes, band_bytes))
        for band in range(n_bands)
    ]
    bands = distinct_sets.select("id", explode(array(*band_keys)).alias("group"))
    buckets = bands.groupBy("group").agg(
        count("*").alias("n_members"), bit_xor(xxhash64("id")).alias("roster")
    )
    buckets = materialize(buckets.where(col("n_members") > 1))
    distinct_buckets = (
        buckets.groupBy("roster", "n_members")
        .agg(F.min("group").alias("group"))
        .select("group")
    )
    members = join_salted(
        bands,
        distinct_buckets,
        "group",
        salt_count(buckets, "group", "n_members"),
        ["id"],
    )
    return join_large(
        members, distinct_sets.select("id", col("sketch").alias("payload")), "id"
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        sizes, hashes = shingle_sets(batch["text"], words)
        fingerprints = [
            xxhash.xxh3_128_digest(doc_hashes)
            for doc_hashes in np.split(hashes, np.cumsum(sizes)[:-1])
        ]
        sketches = to_binary_array(
            sketch_sets(sizes, hashes), np.arange(len(sizes) + 1)
        )
        columns = {
            "doc_id": batch["id"],
            "n_shingles": sizes,
            "fingerprint": fingerprints,
            "sketch": sketches,
        }
        yield pa.record_batch(columns)


def _candidate_pair_mask(sketches: pa.Array, threshold: float) -> np.ndarray:
    estimate, n_buckets = estimate_jaccard(
        to_bytes_and_offsets(sketches)[0].view(SKETCH_DTYPE)
    )
    margin = (
        _MARGIN_STD_ERRORS * np.sqrt(threshold * (1 - threshold) / n_buckets)
        + 1 / n_buckets
    )
    return estimate >= threshold - margin


def _exact_jaccard_mask(texts: pa.Array, similarity: SimilarityConfig) -> np.ndarray:
    sizes, hashes = shingle_sets(texts, similarity.words)
    intersections = pairwise_intersection_sizes(sizes, hashes)
    threshold = Fraction(similarity.threshold).limit_denominator()
    return (intersections > 0) & (
        intersections * threshold.denominator
        >= (sizes[:, None] + sizes - intersections) * threshold.numerator
    )
