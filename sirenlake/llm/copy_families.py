"""Distinguish lines shared by unrelated texts from lines that are frequent only because one text was duplicated."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from sirenlake.llm.arrays import slice_batches
from sirenlake.llm.shingles import shingle_sets
from sirenlake.llm.skew import join_salted, salt_count
from sirenlake.operators.joins import join_large, join_lookup
from sirenlake.session import materialize

MAX_NOVEL_FRACTION = Fraction(1, 5)

# Editing a word changes only two bigrams, so scattered edits count far less than a passage of new text.
_SHINGLE_WIDTH = 2


def filter_cross_family_lines(
    texts: DataFrame, lines: DataFrame, min_families: int
) -> DataFrame:
    """Return the frequent ``lines`` that occur in at least ``min_families`` families of duplicate texts.

    ``texts`` has columns ``(text_hash, text)`` and ``lines`` has ``(text_hash, doc_key, line_no, line_hash, n_bytes)``.

    A line's original is the text with the highest fraction of bytes in frequent lines, since edited lines are not
    frequent; ties go to the text with the most distinct word bigrams. Every other text containing the line is compared
    with the original on all its bigrams. It is a duplicate if most of its bigrams occur in the original and its
    non-frequent lines add at most ``MAX_NOVEL_FRACTION`` of novel ones.

    The original and its duplicates form one family. Each remaining text joins the family of an original that it
    duplicates via another line, or else forms its own. Identical texts always count once.
    """
    by_text = lines.groupBy("text_hash").agg(
        collect_set(struct("line_no", "line_hash", "n_bytes")).alias("held")
    )
    sizes = texts.mapInArrow(
        _count_bigrams, "text_hash long, n_pairs long, length long"
    ).distinct()
    text_stats = materialize(join_large(by_text, sizes, "text_hash"))
    n_bytes = aggregate(
        "held.n_bytes", lit(0).cast("long"), lambda total, size: total + size
    )
    score = struct(
        (n_bytes / col("length")).alias("share"), "n_pairs", "text_hash"
    ).alias("claim")
    scores = text_stats.select(
        "text_hash", score, explode(array_distinct("held.line_hash")).alias("line_hash")
    )
    originals = materialize(
        scores.groupBy("line_hash").agg(
            F.max("claim").alias("best"), count("*").alias("n")
        )
    )
    paired = join_salted(
        scores,
        originals,
        "line_hash",
        salt_count(originals, "line_hash", "n"),
        ["text_hash"],
    )
    paired = materialize(paired.withColumn("original", col("best.text_hash")))

    # Prune by size: an original with at most half as many bigrams as a text cannot contain most of them.
    candidates = paired.where(
        "text_hash <> original AND 2 * best.n_pairs > claim.n_pairs"
    )
    dups = materialize(
        _filter_duplicate_pairs(
            texts, text_stats, candidates.select("text_hash", "original").distinct()
        )
    )
    flagged = join_large(
        paired, dups.withColumn("is_copy", lit(True)), ["text_hash", "original"], "left"
    )
    in_family = col("is_copy").isNotNull() | (col("text_hash") == col("original"))
    members = flagged.groupBy("text_hash").agg(
        F.max(when(in_family, col("best")).otherwise(col("claim")))["text_hash"].alias(
            "family"
        ),
        collect_list(struct("line_hash", in_family.alias("is_inside"))).alias("held"),
    )
    n_other_families = count_distinct(when(~col("is_inside"), col("family"))).alias(
        "n_others"
    )
    family_counts = (
        members.select("family", inline("held"))
        .groupBy("line_hash")
        .agg(n_other_families)
    )
    shared_hashes = family_counts.where(col("n_others") + 1 >= min_families).select(
        "line_hash"
    )
    n_salts = salt_count(
        materialize(lines.groupBy("line_hash").count()), "line_hash", "count"
    )
    return join_salted(
        lines, shared_hashes, "line_hash", n_salts, ["doc_key", "line_no"]
    )


def _filter_duplicate_pairs(
    texts: DataFrame, text_stats: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return the ``(text_hash, original)`` pairs that are duplicates. Each original is replicated once per salt."""
    pairs = materialize(pairs)
    counts = materialize(pairs.groupBy("original").count())
    n_salts = salt_count(counts, "original", "count")
    routes = pairs.select(
        "text_hash", "original", pmod(F.hash("text_hash"), n_salts).alias("salt")
    )
    routes = routes.union(
        counts.select("original", "original", explode(sequence(lit(0), n_salts - 1)))
    )
    routes = materialize(
        routes.groupBy("text_hash").agg(
            collect_list(struct("original", "salt")).alias("to")
        )
    )

    pair_texts = join_lookup(
        texts, routes.select("text_hash"), "text_hash"
    ).dropDuplicates(["text_hash"])
    routed = join_large(
        join_large(pair_texts, routes, "text_hash"), text_stats, "text_hash"
    )
    routed = routed.select(
        "text_hash", "text", col("held.line_no").alias("widespread"), inline("to")
    )
    is_original = col("text_hash") == col("original")
    partitioned = routed.repartition("original", "salt").sortWithinPartitions(
        "original", is_original.desc()
    )
    return partitioned.mapInArrow(_verify_duplicates, "text_hash long, original long")


def _count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each text's distinct word bigram count and its length in bytes, excluding line feeds."""
    for batch in slice_batches(batches, "text"):
        length = pc.subtract(
            pc.binary_length(batch["text"]), pc.count_substring(batch["text"], "\n")
        )
        n_bigrams, _ = shingle_sets(batch["text"], _SHINGLE_WIDTH)
        yield pa.record_batch(
            {
                "text_hash": batch["text_hash"],
                "n_pairs": n_bigrams,
                "length": length.cast("int64"),
            }
        )


def _verify_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the texts that duplicate their original. Each original must directly precede its candidates."""
    original_bigrams = np.empty(0, np.uint64)
    for batch in slice_batches(batches, "text"):
        rows, is_duplicate = batch.to_pylist(), []
        residuals = pa.array(
            [_remove_lines(row["text"], set(row["widespread"])) for row in rows],
            pa.string(),
        )
        for row, bigrams, residual_bigrams in zip(
            rows, _bigram_sets(batch["text"]), _bigram_sets(residuals)
        ):
            if row["text_hash"] == row["original"]:
                original_bigrams = bigrams
                is_duplicate.append(False)
                continue
            unmatched = bigrams[~_isin_sorted(bigrams, original_bigrams)]
            n_common = len(bigrams) - len(unmatched)
            n_novel = int(_isin_sorted(unmatched, residual_bigrams).sum())
            is_duplicate.append(
                n_common > len(unmatched)
                and n_novel <= MAX_NOVEL_FRACTION * (n_common + n_novel)
            )
        yield batch.select(["text_hash", "original"]).filter(
            pa.array(is_duplicate, pa.bool_())
        )


def _remove_lines(text: str, line_nos: set[int]) -> str:
    return "\n".join(
        line for line_no, line in enumerate(text.split("\n")) if line_no not in line_nos
    )


def _bigram_sets(texts: pa.Array) -> list[np.ndarray]:
    sizes, hashes = shingle_sets(texts, _SHINGLE_WIDTH)
    return np.split(hashes, np.cumsum(sizes)[:-1])


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_values, values, "right") > np.searchsorted(
        sorted_values, values
    )
