"""Small NumPy and Arrow helpers for work inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**19
SLICE_ROWS = 1024


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str,
    max_bytes: int = SLICE_BYTES,
    max_rows: int = SLICE_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``max_bytes`` of a text column, or a single longer text."""
    for batch in batches:
        bounds = sizes_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        start = 0
        while start < batch.num_rows:
            fitting = (
                np.searchsorted(bounds, bounds[start] + max_bytes, side="right")
                - 1
                - start
            )
            length = int(np.clip(fitting, 1, max_rows))
            yield batch.slice(start, length)
            start += length


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of the given sizes starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of consecutive runs of the given sizes: its run, and its place in that run."""
    run = np.repeat(np.arange(len(sizes)), sizes)
    return run, np.arange(len(run)) - sizes_to_offsets(sizes)[run]


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The concatenated bytes of non-null strings or binaries, and the offsets that divide them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Cut a contiguous array into binary values; ``offsets`` count its elements."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Non-null lists of numbers as the rows of a matrix, short ones filled up with zeros."""
    sizes = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly over the unsigned range, one to one (the SplitMix64 finaliser)."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Which elements differ from the one before them. The first does."""
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return first


def pairwise_intersection_sizes(
    sizes: np.ndarray, elements: np.ndarray, columns_at_once: int = 4096
) -> np.ndarray:
    """The size of the intersection of every two of a few sets, whose elements are given one set after another."""
    order = np.argsort(elements)
    owner = np.repeat(np.arange(len(sizes)), sizes)[order]
    first = run_start_mask(elements[order])
    shared = ~(first & np.roll(first, -1))
    owner = owner[shared]
    column = np.cumsum(first[shared]) - 1
    counts = np.zeros((len(sizes), len(sizes)), np.int64)
    for left in range(0, column.max(initial=-1) + 1, columns_at_once):
        start, stop = np.searchsorted(column, [left, left + columns_at_once])
        holds = np.zeros((len(sizes), column[stop - 1] - left + 1), np.float32)
        holds[owner[start:stop], column[start:stop] - left] = 1
        counts += (holds @ holds.T).astype(np.int64)
    np.fill_diagonal(counts, sizes)
    return counts
