"""Detect credentials in text: high-recall patterns find candidates and a random forest filters false positives."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from sirenlake.llm.arrays import slice_batches
from sirenlake.llm.secret_candidates import find_candidate_spans, extract_features
from sirenlake.session import materialize

MAX_TRAINING_ROWS = 100_000

_TRAINING_PARTITIONS = 4
_CANDIDATE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "kind": pa.string(),
        "value": pa.string(),
        "features": pa.list_(pa.float64()),
    }
)


def find_candidates(docs: DataFrame, path_col: str = "path") -> DataFrame:
    """Return one row ``(doc_id, start, end, kind, value, features)`` per potential credential.

    ``docs`` must have ``doc_id``, ``text`` and the source path column ``path_col``; other columns are ignored.
    Texts are scanned in full, regardless of length. ``start`` and ``end`` are zero-based character offsets, with
    ``end`` exclusive. Null and empty texts yield no candidates, a null path is treated as empty, null ids are
    preserved, and duplicate rows yield duplicate candidates.
    """
    texts = docs.select(
        col("doc_id").cast("long"), "text", col(path_col).cast("string").alias("path")
    )
    return texts.mapInArrow(_extract_candidates, from_arrow_schema(_CANDIDATE_SCHEMA))


def train_secret_filter(
    findings: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    n_trees: int = 40,
    seed: int = 0,
) -> RandomForestClassificationModel:
    """Train a random forest on rows of :func:`find_candidates` labeled with a boolean ``is_secret``.

    At most ``max_rows`` rows are sampled by hash, and unlabeled rows are ignored. Both classes must be present,
    since a model trained on a single class would accept or reject every candidate.
    """
    labeled = findings.where(col("is_secret").isNotNull() & col("features").isNotNull())
    sample_key = shiftrightunsigned(xxhash64("doc_id", "start", "features"), 11) / 2**53
    label = col("is_secret").cast("double").alias("label")
    labeled = materialize(labeled.select(sample_key.alias("lot"), "features", label))
    sampled = (
        labeled.where(col("lot") < 2 * max_rows / max(1, labeled.count()))
        .orderBy("lot")
        .limit(max_rows)
    )
    # Bootstrap sampling depends on row position, so fix the partitioning and sort order for reproducibility.
    examples = materialize(
        sampled.repartition(_TRAINING_PARTITIONS).sortWithinPartitions("lot")
    )
    if examples.select("label").distinct().count() < 2:
        raise ValueError("training needs both true and false findings")
    classifier = RandomForestClassifier(numTrees=n_trees, maxDepth=10, seed=seed)
    return classifier.fit(examples.withColumn("features", array_to_vector("features")))


def scan_secrets(
    docs: DataFrame,
    model: RandomForestClassificationModel,
    path_col: str = "path",
    threshold: float = 0.5,
) -> DataFrame:
    """Score the output of :func:`find_candidates`, replacing ``features`` with the predicted ``probability``.

    ``is_secret`` is true when the probability is at least ``threshold``. Empty input returns no rows.
    """
    candidates = find_candidates(docs, path_col).withColumn(
        "features", array_to_vector("features")
    )
    probability = vector_to_array(col("probability"))[1]
    prediction_cols = probability.alias("probability"), (
        probability >= threshold
    ).alias("is_secret")
    return model.transform(candidates).select(
        "doc_id", "start", "end", "kind", "value", *prediction_cols
    )


def _extract_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        candidates = [
            (
                doc_id,
                start,
                end,
                kind,
                text[start:end],
                extract_features(text, start, end, kind, path or ""),
            )
            for doc_id, text, path in zip(
                *(column.to_pylist() for column in batch.columns)
            )
            for start, end, kind in find_candidate_spans(text or "")
        ]
        if candidates:
            yield pa.record_batch(
                [list(column) for column in zip(*candidates)], schema=_CANDIDATE_SCHEMA
            )
