"""Convert texts to sets of hashed word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sirenlake.llm.arrays import (
    to_bytes_and_offsets,
    sizes_to_offsets,
    runs,
    splitmix64,
    run_start_mask,
)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the size of each text's ``width``-word shingle set, and the sets' sorted 64-bit hashes, concatenated.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``width`` words yields a
    single shingle of all its words. Null texts and texts with no words yield an empty set.
    """
    texts = pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
    data, offsets = to_bytes_and_offsets(pc.binary_join_element_wise(texts, "", " "))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    word_hashes = np.concatenate(
        [_hash_words(data, starts, ends), np.zeros(width, np.uint64)]
    )
    multipliers = splitmix64(np.arange(width)) | np.uint64(1)
    shingles = splitmix64(
        sum(word_hashes[i : i + len(starts)] * multipliers[i] for i in range(width))
    )

    hash_sets = []
    word_offsets = np.searchsorted(starts, offsets).tolist()
    for start, end in zip(word_offsets, word_offsets[1:]):
        if end - start >= width:
            sorted_hashes = np.sort(shingles[start : end - width + 1])
            hash_sets.append(sorted_hashes[run_start_mask(sorted_hashes)])
        elif end > start:
            hash_sets.append(
                splitmix64(
                    (word_hashes[start:end] * multipliers[: end - start]).sum(
                        keepdims=True
                    )
                )
            )
        else:
            hash_sets.append(shingles[:0])
    return np.array([len(hashes) for hashes in hash_sets]), np.concatenate(hash_sets)


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash variable-length words in 8-byte lanes, mixing each lane with its distance from the end of the word."""
    n_lanes = (ends - starts + 7) >> 3
    word_idx, lane_idx = runs(n_lanes)
    lane_starts = starts[word_idx] + 8 * lane_idx
    remaining = (ends[word_idx] - lane_starts).astype(np.uint64)
    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
    lanes = uint64_view[lane_starts] << (
        np.uint64(64) - np.uint64(8) * np.minimum(remaining, np.uint64(8))
    )
    return np.add.reduceat(
        splitmix64(splitmix64(lanes) + remaining), sizes_to_offsets(n_lanes)[:-1]
    )
