"""HyperMinHash sketches (Yu and Weber, 2017), storing each bucket's minimum hash in a 16-bit float register."""

from __future__ import annotations

import math

import numpy as np

from sirenlake.llm.arrays import pairwise_intersection_sizes, splitmix64, run_start_mask

BUCKET_BITS = 8
MANTISSA_BITS = 10
N_BUCKETS = 2**BUCKET_BITS

SKETCH_DTYPE = np.dtype(
    [("registers", "<u2", N_BUCKETS), ("filled", "u1", N_BUCKETS // 8), ("size", "<u4")]
)

_DOUBLE_BITS = 53


def sketch_sets(sizes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Build one ``SKETCH_DTYPE`` record per set of sorted hashes.

    The high bits of a hash select its bucket. For each bucket's minimum hash, the register stores the leading-zero
    count of the remaining bits and the ``MANTISSA_BITS`` bits after the first set bit. Empty buckets are densified
    from other buckets so that LSH banding also works for short texts; ``filled`` marks the buckets that were
    non-empty before densification.
    """
    bucket = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    flat_index = np.repeat(np.arange(len(sizes)) * N_BUCKETS, sizes) + bucket
    is_minimum = run_start_mask(flat_index)
    remaining_bits = (hashes[is_minimum] << np.uint64(BUCKET_BITS)) >> np.uint64(
        64 - _DOUBLE_BITS
    )
    fraction, exponent = np.frexp((remaining_bits | np.uint64(1)).astype(np.float64))
    leading_zeros = _DOUBLE_BITS - exponent
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros((len(sizes), N_BUCKETS), np.uint16)
    registers.flat[flat_index[is_minimum]] = (
        leading_zeros + 1
    ) << MANTISSA_BITS | mantissa

    sketches = np.empty(len(sizes), SKETCH_DTYPE)
    sketches["registers"] = _densify(registers)
    sketches["filled"] = np.packbits(registers > 0, axis=1)
    sketches["size"] = sizes
    return sketches


def estimate_jaccard(sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise Jaccard estimates and the number of buckets used for each. The sets must be non-empty."""
    filled = np.unpackbits(sketches["filled"], axis=1)
    register_keys = (
        np.arange(N_BUCKETS, dtype=np.uint32) << 16 | sketches["registers"]
    )[filled.view(bool)]
    n_equal = pairwise_intersection_sizes(
        filled.sum(axis=1, dtype=np.int64), register_keys
    )
    empty = 1 - filled.astype(np.float32)
    n_used = N_BUCKETS - empty @ empty.T
    return (n_equal - expected_collisions(sketches["size"])) / n_used, n_used


def expected_collisions(sizes: np.ndarray) -> np.ndarray:
    """Return the expected register collisions from hash truncation between disjoint sets, for each pair of sizes."""
    # A bucket's minimum is exponentially distributed. Two minima collide if they have the same leading-zero count
    # and fall into the same equal-width mantissa interval.
    tail_probs = np.exp(-np.outer(sizes / N_BUCKETS, 0.5 ** np.arange(_DOUBLE_BITS)))
    leading_zero_probs = np.diff(tail_probs, axis=1)
    return N_BUCKETS * (leading_zero_probs @ leading_zero_probs.T) / 2**MANTISSA_BITS


def plan_lsh_bands(threshold: float, miss_probability: float) -> tuple[int, int]:
    """Return the count and width of the widest LSH bands that meet ``miss_probability`` for a pair at ``threshold``."""
    for width in range(N_BUCKETS, 0, -1):
        p_band_match = threshold**width
        n_bands = (
            math.log(miss_probability) / math.log1p(-p_band_match)
            if 0 < p_band_match < 1
            else 1
        )
        if p_band_match and n_bands <= N_BUCKETS // width:
            return math.ceil(n_bands), width
    raise ValueError(
        f"{N_BUCKETS} registers are too few for a threshold of {threshold}"
    )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in a pseudorandom probe order shared by all sketches."""
    probe_order = np.argsort(
        splitmix64(np.arange(N_BUCKETS**2)).reshape(N_BUCKETS, N_BUCKETS), axis=1
    ).T
    dense = registers.copy()
    row, bucket = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probe in probe_order:
        if not len(row):
            break
        dense[row, bucket] = fill_values = registers[row, probe[bucket]]
        row = row[fill_values == 0]
        bucket = bucket[fill_values == 0]
    return dense
