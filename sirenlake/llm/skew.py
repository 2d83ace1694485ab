"""Skew-aware joins and cumulative sums that spread hot keys across multiple tasks."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    lit,
    log2,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from sirenlake.llm.arrays import sizes_to_offsets
from sirenlake.operators.joins import join_large

SPLITS_PER_PARTITION = 8
MIN_SPLIT_ROWS = 64

_SHUFFLE_KEY_BITS = 31


def get_num_splits(spark: SparkSession) -> int:
    """Return the number of equal-sized splits needed for hashing to fill the shuffle partitions evenly."""
    return SPLITS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def salt_count(counts: DataFrame, key: str, count_col: str) -> Column:
    """Build an expression for each ``key``'s salt count: a power of two that limits each salt to one split of rows.

    ``count_col`` holds the row count per key. Only keys larger than one split are inlined in the expression, so
    it lists fewer than :func:`get_num_splits` keys.
    """
    total = counts.agg(F.sum(count_col)).first()[0] or 0
    n_splits = col(count_col) / max(
        MIN_SPLIT_ROWS, total / get_num_splits(counts.sparkSession)
    )
    tiers = (
        counts.where(n_splits > 1)
        .groupBy(ceil(log2(n_splits)))
        .agg(collect_list(xxhash64(key)))
    )
    n_salts = lit(1)
    for bits, hashes in tiers.collect():
        in_tier = expr(
            f"xxhash64({key}) IN ({', '.join(f'{value}L' for value in hashes)})"
        )
        n_salts = when(in_tier, 2**bits).otherwise(n_salts)
    return n_salts


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    n_salts: Column,
    salt_by: Sequence[str],
) -> DataFrame:
    """Inner join to a lookup table with unique keys, hashing ``salt_by`` to spread each key over ``n_salts`` salts."""
    salted = df.withColumn("salt", pmod(F.hash(*salt_by), n_salts))
    replicated = lookup_df.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    return join_large(salted, replicated, [on, "salt"]).drop("salt")


def shuffle_sort_key(shuffle_by: Sequence[Column]) -> Column:
    """Return the hash-based sort key that :func:`with_shuffled_cumsum` uses to order rows."""
    return shiftrightunsigned(xxhash64(*shuffle_by), 64 - _SHUFFLE_KEY_BITS)


def with_shuffled_cumsum(
    df: DataFrame,
    key: str,
    key_sizes: Mapping[int, int],
    shuffle_by: Sequence[Column],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the exclusive cumulative sum of ``weight`` within each key, in pseudorandom row order.

    Rows are ordered by a hash of ``shuffle_by``, so the order is deterministic except among rows that tie on
    those columns. ``key_sizes`` maps a bounded set of integer keys to their data sizes. Each key's hash range is
    split into a number of parts proportional to its size, and each part is summed by a single task.
    """
    spark = df.sparkSession
    split_size = max(1, sum(key_sizes.values())) / get_num_splits(spark)
    n_parts = [max(1, math.ceil(size / split_size)) for size in key_sizes.values()]
    part_counts = pa.table(
        {
            key: pa.array(key_sizes.keys(), pa.int64()),
            "n_parts": pa.array(n_parts, pa.int64()),
        }
    )
    sort_key = shuffle_sort_key(shuffle_by)
    split_df = df.join(broadcast(spark.createDataFrame(part_counts)), key)
    split_df = split_df.withColumn(
        "part", shiftright(sort_key * col("n_parts"), _SHUFFLE_KEY_BITS)
    )

    # Safe to collect to the driver: at most one row per key plus one per split.
    totals = split_df.groupBy(key, "part").agg(F.sum(weight).alias("total")).toArrow()
    totals = totals.sort_by([(key, "ascending"), ("part", "ascending")])
    keys = totals[key].to_numpy()
    prefix_sums = sizes_to_offsets(totals["total"].to_numpy())
    part_starts = pa.array(prefix_sums[:-1] - prefix_sums[np.searchsorted(keys, keys)])
    starts_df = spark.createDataFrame(
        totals.select([key, "part"]).append_column("part_start", part_starts)
    )

    window = (
        Window.partitionBy(key, "part")
        .orderBy(sort_key, *shuffle_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    exclusive_sum = col("part_start") + F.sum(weight).over(window) - weight
    return split_df.join(broadcast(starts_df), [key, "part"]).select(
        *df.columns, exclusive_sum.alias(output_col)
    )
