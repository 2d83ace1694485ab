"""Best-fit packing of tokenized documents into training sequences, planned from a length histogram."""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    struct,
    when,
)

from sirenlake.llm.arrays import to_binary_array, sizes_to_offsets, runs, slice_batches
from sirenlake.llm.rows import unwrap_row, wrap_row
from sirenlake.llm.skew import with_shuffled_cumsum
from sirenlake.llm.tokenizing import TextEncoder
from sirenlake.session import store_once

SEQUENCE_LENGTH = 2048

_SLICE_BYTES = 2**21


class SlotRun(NamedTuple):
    """A run of ``n_slots`` slots for equal-length chunks across consecutive sequences, ``per_sequence`` in each."""

    length: int
    first_rank: int
    n_slots: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents ``(doc_id, text)`` once and pack them into sequences of at most ``capacity`` tokens.

    Returns the chunks from :func:`chunk_documents` with the ``sequence_id`` and ``offset`` columns added by
    :func:`assign_chunks_to_sequences`.
    """
    return assign_chunks_to_sequences(
        store_once(chunk_documents(docs, tokenizer_path, capacity, end_id), "pieces"),
        capacity,
    )


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and return chunks ``(doc_id, piece, start, length, ids)``.

    Only documents longer than ``capacity`` are split: the first chunk holds the remainder and the rest are full.
    ``ids`` holds ``length`` little-endian unsigned integers, 16-bit if the vocabulary fits and 32-bit otherwise.
    A null or empty text yields only ``end_id``. Duplicate rows and rows with a null ID are treated as regular
    documents, other columns are ignored, and empty input returns no chunks.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism by default because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for batch in slice_batches(
            batches, "text", _SLICE_BYTES, max_rows=_SLICE_BYTES
        ):
            encoder = encoder or TextEncoder(tokenizer_json.value)
            token_ids, doc_offsets = encoder.encode(batch["text"])
            n_tokens = np.diff(doc_offsets) + 1
            doc_index, chunk_index = runs(-(-n_tokens // capacity))
            end = (n_tokens[doc_index] - 1) % capacity + 1 + chunk_index * capacity
            length = np.minimum(end, capacity)
            chunk_tokens = to_binary_array(
                np.insert(token_ids, doc_offsets[1:], end_id), sizes_to_offsets(length)
            )
            columns = [
                batch["doc_id"].take(doc_index),
                chunk_index.astype(np.int32),
                end - length,
                length,
                chunk_tokens,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )
        # Free the encoder's word cache, since the Python worker outlives the task and would retain the memory.
        del encoder
        pa.default_memory_pool().release_unused()

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks ``(doc_id, piece, length)``, packed contiguously from 0.

    Only the length histogram is collected to the driver, so the plan size depends on ``capacity``, not data volume.
    Chunks of equal length are ranked in a deterministic random order and assigned to planned slots by rank.
    Existing columns with the same names are replaced. Raises ``ValueError`` if a length is null or outside 1 to
    ``capacity``.
    """
    length, rank = col("length"), col("rank")
    rows = wrap_row(
        chunks, doc_id=col("doc_id"), piece=col("piece"), length=length.cast("long")
    )
    histogram = dict(
        rows.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    tokens_by_length = {size: size * count for size, count in histogram.items()}
    ranked = with_shuffled_cumsum(
        rows, "length", tokens_by_length, [col("doc_id"), col("piece")], lit(1), "rank"
    )

    slot_runs = np.array(plan_best_fit(histogram, capacity), np.int64).reshape(
        -1, len(SlotRun._fields)
    )
    plan = chunks.sparkSession.createDataFrame(
        pa.table(list(slot_runs.T), names=SlotRun._fields)
    )
    slot = rank - col("first_rank")
    per_sequence = col("per_sequence")
    return unwrap_row(
        ranked.join(broadcast(plan), "length").where(
            (slot >= 0) & (slot < col("n_slots"))
        ),
        sequence_id=col("first_sequence") + call_function("div", slot, per_sequence),
        offset=col("first_offset") + slot % per_sequence * length,
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Run best-fit decreasing bin packing on a histogram, filling sequences with equal free space in bulk."""
    plan: list[SlotRun] = []
    # Ranges of consecutive sequences as (free space, first sequence, count), sorted by ascending free space.
    sequence_ranges = [(capacity, 0, sum(histogram.values()))]
    for length in sorted(histogram, reverse=True):
        n_assigned = 0
        while n_remaining := histogram[length] - n_assigned:
            free_space, first_sequence, count = sequence_ranges.pop(
                bisect_left(sequence_ranges, (length,))
            )
            per_sequence = min(free_space // length, n_remaining)
            n_used = min(count, n_remaining // per_sequence)
            plan.append(
                SlotRun(
                    length,
                    n_assigned,
                    n_used * per_sequence,
                    per_sequence,
                    first_sequence,
                    capacity - free_space,
                )
            )
            n_assigned += n_used * per_sequence
            insort(
                sequence_ranges,
                (free_space - per_sequence * length, first_sequence, n_used),
            )
            if n_used < count:
                insort(
                    sequence_ranges,
                    (free_space, first_sequence + n_used, count - n_used),
                )
    return plan


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate chunks into ``(sequence_id, length, doc_ids, offsets, ids)``; offsets mark document boundaries."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_chunks.alias("pieces")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    doc_ids = col("pieces.doc_id").alias("doc_ids")
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select(
        "sequence_id", "length", doc_ids, offsets, token_ids.alias("ids")
    )
