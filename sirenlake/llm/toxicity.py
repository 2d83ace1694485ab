"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

The method is that of Wang and Manning, "Baselines and Bigrams" (2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    exp,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from sirenlake.llm.arrays import sizes_to_offsets, slice_batches, run_start_mask
from sirenlake.llm.rows import unwrap_row, wrap_row
from sirenlake.session import materialize, store_once

NGRAM_SIZES = (3, 4, 5, 7, 9)
HASH_BITS = 22
MAX_TRAINING_ROWS = 200_000
MAX_FEATURES = 16_384
# An n-gram counts this often at most, so that repetition tells but length alone does not.
SATURATION = 3

# What one in ten thousand n-grams reaches by chance.
_MIN_LIKELIHOOD_RATIO = 15.14
_REGULARIZATION = 1.0
_MAX_TRAINING_TASKS = 32
_HASH_RANGE_SIZE = 2**16
_PADDING = " " * (max(NGRAM_SIZES) - 1)
_MAX_BATCH_ROWS = 2 ** (32 - HASH_BITS)
_MAX_BATCH_BYTES = 2**17


@dataclass(frozen=True)
class ToxicityModel:
    """The hashed ``ngrams`` that matter, the weight of each of their occurrences, and the ``intercept``."""

    ngrams: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add to each row the ``score`` of its whole ``text``, from 0 to 1, and ``predicted``: 1 from 0.5 up.

        Nothing but the text counts, so equal texts tie and repeated rows or null ids need no care. A null or
        empty text has no n-grams and gets the score of the intercept. The new columns replace any of the same
        name, and an empty table stays empty.
        """
        ngrams = self.ngrams
        weights = self.weights
        intercept = self.intercept

        def margins(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            places = _places(ngrams)
            for texts in columns:
                parts = [np.empty(0)]
                for part in _slice_text_batches([pa.record_batch({"text": texts})]):
                    row, feature, count = _count_ngram_occurrences(part["text"], places)
                    parts.append(
                        intercept
                        + np.bincount(row, weights[feature] * count, part.num_rows)
                    )
                yield pa.array(np.concatenate(parts))

        # As a non-deterministic function it is not evaluated again for a filter on the score.
        margin = arrow_udf(margins, "double").asNondeterministic()
        scored = wrap_row(docs, score=1 / (1 + exp(-margin("text"))))
        return unwrap_row(
            scored, score=col("score"), predicted=(col("score") >= 0.5).cast("int")
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Learn from the documents ``(doc_id, text)`` that have a label ``(doc_id, toxic)`` of 0 or 1.

    At most ``max_rows`` labels are used, drawn by a hash of the id. The n-grams of their whole texts are counted
    per class, and at most ``max_features`` of them are kept: those whose presence tells most about the class.

    Null ids and labels teach nothing, a null text is empty, and a document labelled both ways is toxic. Without
    two classes or any telling n-gram the model gives every text the smoothed share of toxic labels, which is
    below 0.5 if there are none at all.
    """
    sample = broadcast(_sample_labels(labels, max_rows))
    training = materialize(
        docs.select("doc_id", "text").join(sample, "doc_id").select("text", "toxic")
    )
    # The sample is bounded, and every task that counts or fits sends a whole table of counts or weights.
    training = training.coalesce(
        min(_MAX_TRAINING_TASKS, docs.sparkSession.sparkContext.defaultParallelism)
    )
    n_rows, n_toxic = training.agg(F.count("*"), count_if(col("toxic") == 1)).first()
    ngrams, ratios = _select_top_ngrams(
        training, n_toxic, n_rows - n_toxic, max_features
    )
    if not len(ngrams):
        return ToxicityModel(
            ngrams, ratios, math.log((n_toxic + 1) / (n_rows - n_toxic + 2))
        )

    schema = StructType().add("label", "double").add("counts", VectorUDT())
    counted = store_once(
        training.mapInArrow(partial(_vectorize_examples, ngrams=ngrams), schema),
        "examples",
    )
    examples = ElementwiseProduct(
        scalingVec=ratios, inputCol="counts", outputCol="features"
    ).transform(counted)
    fitted = LogisticRegression(
        regParam=_REGULARIZATION / n_rows, standardization=False, maxIter=40
    ).fit(examples)
    return ToxicityModel(
        ngrams, ratios * fitted.coefficients.toArray(), fitted.intercept
    )


def _sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    toxic = col("toxic").cast("int")
    usable = labels.where(col("doc_id").isNotNull() & toxic.isin(0, 1))
    lot = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53
    # Few more than the winning lots are sorted.
    drawn = usable.where(lot < 2 * max_rows / max(1, usable.count()))
    return (
        drawn.groupBy("doc_id")
        .agg(F.max(toxic).alias("toxic"))
        .orderBy(lot, "doc_id")
        .limit(max_rows)
    )


def _select_top_ngrams(
    training: DataFrame, n_toxic: int, n_clean: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams with the highest likelihood-ratio statistic, and their log-count ratios."""
    if not n_toxic or not n_clean:
        return np.empty(0, np.int64), np.empty(0)
    counts = training.mapInArrow(_count_ngrams, "first long, counts binary").groupBy(
        "first"
    )
    schema = "ngram long, ratio double, evidence double"
    telling = counts.applyInArrow(
        lambda part: _score_ngrams(part, n_clean, n_toxic), schema
    )
    best = telling.orderBy(desc("evidence"), "ngram").limit(limit).toArrow()
    return best["ngram"].to_numpy(), best["ratio"].to_numpy()


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many clean and toxic texts of a task each n-gram occurs, as one row per range of hash values."""
    counts = np.zeros((2, 2**HASH_BITS), np.int32)
    for batch in _slice_text_batches(batches):
        row, ngram, _ = _count_ngram_occurrences(batch["text"])
        np.add.at(
            counts.reshape(-1),
            batch["toxic"].to_numpy()[row] * 2**HASH_BITS + ngram,
            np.int32(1),
        )
    for first in range(0, 2**HASH_BITS, _HASH_RANGE_SIZE):
        packed = pa.compress(
            counts[:, first : first + _HASH_RANGE_SIZE].tobytes(), "zstd", asbytes=True
        )
        yield pa.record_batch({"first": [first], "counts": [packed]})


def _score_ngrams(part: pa.Table, n_clean: int, n_toxic: int) -> pa.Table:
    """Sum the tasks' counts of one range of hash values, and keep the n-grams that tell the classes apart."""
    n_bytes = 2 * _HASH_RANGE_SIZE * np.int32().itemsize
    unpacked = (
        pa.decompress(counts.as_buffer(), n_bytes, "zstd") for counts in part["counts"]
    )
    present = sum(np.frombuffer(counts, np.int32) for counts in unpacked).reshape(
        2, _HASH_RANGE_SIZE
    )
    sizes = np.array([[n_clean], [n_toxic]])
    seen = np.stack([present, sizes - present])
    expected = seen.sum(axis=1, keepdims=True) * sizes / sizes.sum()
    evidence = 2 * (
        seen
        * np.log(np.divide(seen, expected, out=np.ones(seen.shape), where=seen > 0))
    ).sum(axis=(0, 1))
    clean_rate, toxic_rate = present / sizes + 1 / sizes.sum()
    ratio = np.log(toxic_rate / clean_rate)
    ngram = part["first"][0].as_py() + np.arange(_HASH_RANGE_SIZE)
    return pa.table({"ngram": ngram, "ratio": ratio, "evidence": evidence}).filter(
        evidence >= _MIN_LIKELIHOOD_RATIO
    )


def _vectorize_examples(
    batches: Iterator[pa.RecordBatch], ngrams: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Each text's label, and its counts of the ``ngrams`` as a sparse vector."""
    places = _places(ngrams)
    for batch in _slice_text_batches(batches):
        row, feature, count = _count_ngram_occurrences(batch["text"], places)
        bounds = sizes_to_offsets(np.bincount(row, minlength=batch.num_rows)).astype(
            np.int32
        )
        vector = {
            "type": pa.array(np.zeros(batch.num_rows, np.int8)),
            "size": pa.array(np.full(batch.num_rows, len(ngrams), np.int32)),
            "indices": pa.ListArray.from_arrays(bounds, feature.astype(np.int32)),
            "values": pa.ListArray.from_arrays(bounds, count.astype(np.float64)),
        }
        fields = [
            pa.field(name, array.type, nullable=name != "type")
            for name, array in vector.items()
        ]
        counts = pa.StructArray.from_arrays(list(vector.values()), fields=fields)
        yield pa.record_batch(
            {"label": batch["toxic"].cast(pa.float64()), "counts": counts}
        )


def _slice_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return slice_batches(batches, "text", _MAX_BATCH_BYTES, _MAX_BATCH_ROWS)


def _places(ngrams: np.ndarray) -> np.ndarray:
    """For every hash value, its place among ``ngrams`` from 1, or 0."""
    places = np.zeros(2**HASH_BITS, np.min_scalar_type(len(ngrams)))
    places[ngrams] = np.arange(1, len(ngrams) + 1)
    return places


def _count_ngram_occurrences(
    texts: pa.Array, places: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's row with its hashed n-grams, or the ``places`` of those that have one, and their counts.

    Letters are lower-cased, and ASCII punctuation and white space read as a space.
    """
    # The padding keeps any n-gram from reaching into the next text.
    padded = [_PADDING + text.lower() if text else "" for text in texts.to_pylist()]
    characters = np.frombuffer(
        ("".join(padded) + _PADDING).encode("utf-32-le"), np.uint32
    )
    in_word = (
        (characters - np.uint32(ord("a")) < 26)
        | (characters - np.uint32(ord("0")) < 10)
        | (characters > 127)
    )
    characters = np.where(in_word, characters, np.uint32(ord(" ")))
    rows = np.repeat(
        np.arange(len(padded), dtype=np.uint32) << HASH_BITS, list(map(len, padded))
    )

    pairs = []
    rolling = np.zeros(len(rows), np.uint32)
    for size in range(1, max(NGRAM_SIZES) + 1):
        rolling += characters[size - 1 : size - 1 + len(rows)]
        rolling *= np.uint32(0x9E3779B1)
        if size not in NGRAM_SIZES:
            continue
        hashed = rolling >> (32 - HASH_BITS)
        if places is None:
            pairs.append(rows | hashed)
        else:
            place = places.take(hashed)
            known = np.flatnonzero(place > 0)
            pairs.append(rows[known] | (place[known] - 1))
    ordered = np.sort(np.concatenate(pairs))
    starts = np.flatnonzero(run_start_mask(ordered))
    distinct = ordered[starts].astype(np.int64)
    counts = np.diff(starts, append=len(ordered))
    return (
        distinct >> HASH_BITS,
        distinct & (2**HASH_BITS - 1),
        np.minimum(counts, SATURATION),
    )
