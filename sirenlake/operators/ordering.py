"""Gapless row numbering, prefix sums and top-k without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
)

from sirenlake.operators.joins import fits_broadcast
from sirenlake.session import materialize

BLOCK_BITS = 14
MAX_COLLECTED_BLOCKS = 4096

_KEY_BITS = 64


def with_row_number(
    df: DataFrame, order_by: Sequence[str], name: str, after: int = 0
) -> DataFrame:
    """Add a row number column ``name``, starting at ``after + 1`` and ordered by ``order_by``.

    The numbering is deterministic, regardless of partitioning or recomputation.
    """
    return with_prefix_sum(df, order_by, lit(1), name).withColumn(
        name, col(name) + (after + 1)
    )


def with_prefix_sum(
    df: DataFrame,
    order_by: Sequence[str],
    weight: Column,
    name: str,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add a column ``name`` with the exclusive prefix sum of ``weight``, i.e. its sum over all preceding rows.

    ``order_by`` names non-null integer columns that together form a unique key. Rows that differ only in
    the low ``block_bits`` bits of the last column form a block, so no block exceeds ``2 ** block_bits`` rows
    for any key distribution. One column-pruned pass computes the block totals; a window per block then adds
    the sums within it. With ``block_bits=0`` the first pass does all the work, which suits rows too wide to sort.
    """
    return _with_prefix_sum(df, list(order_by), weight, name, block_bits, _KEY_BITS)


def _with_prefix_sum(
    df: DataFrame,
    order_by: list[str],
    weight: Column,
    name: str,
    block_bits: int,
    key_bits: int,
) -> DataFrame:
    *leading_keys, last_key = order_by
    block_col = f"{name}_block"
    offset_col = f"{name}_start"
    total_col = f"{name}_total"
    if key_bits > block_bits or not leading_keys:
        df = df.withColumn(block_col, shiftright(last_key, block_bits))
        block_keys, block_key_bits = [*leading_keys, block_col], key_bits - block_bits
    else:
        block_keys, block_key_bits = leading_keys, _KEY_BITS

    totals = materialize(df.groupBy(*block_keys).agg(F.sum(weight).alias(total_col)))
    collected = totals.limit(MAX_COLLECTED_BLOCKS + 1).toArrow()
    if collected.num_rows <= MAX_COLLECTED_BLOCKS:
        collected = collected.sort_by([(column, "ascending") for column in block_keys])
        collected = collected.append_column(
            offset_col,
            pc.subtract(pc.cumulative_sum(collected[total_col]), collected[total_col]),
        )
        offsets = broadcast(df.sparkSession.createDataFrame(collected).coalesce(1))
    else:
        offsets = _with_prefix_sum(
            totals, block_keys, col(total_col), offset_col, BLOCK_BITS, block_key_bits
        )
        offsets = offsets.hint("broadcast" if fits_broadcast(totals) else "merge")

    window = (
        Window.partitionBy(*block_keys)
        .orderBy(last_key)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = col(offset_col) + (
        F.sum(weight).over(window) - weight if block_bits else 0
    )
    return (
        df.join(offsets.drop(total_col), block_keys)
        .select(*df.columns, prefix_sum.alias(name))
        .drop(block_col)
    )


def with_range_bucket(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition the rows by ``order_by`` into similarly sized buckets and add the bucket id as ``range_no``.

    The boundaries come from a sample, so they also split a hot key. The result is materialized because
    recomputing it could sample different boundaries.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("range_no", spark_partition_id())
    )


def first_n(df: DataFrame, n: int, order_by: Sequence[str] = ("seq",)) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``. Each task keeps at most ``n`` rows."""
    return df.orderBy(*order_by).limit(n)


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based ``position``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most ``k`` rows per task.
    """
    position = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    ranked = df.withColumn("position", position).where(col("position") <= k)
    return ranked.withColumn("position", col("position").cast("long"))


def max_or_zero(df: DataFrame, column: str) -> int:
    """Return the maximum of an integer column, or 0 if there are no rows."""
    return df.agg(F.max(column)).first()[0] or 0


def append_records(old: DataFrame, new: DataFrame) -> DataFrame:
    """Append ``new`` records to ``old``, preserving order and duplicates. New records get a new ``seq``."""
    renumbered = with_row_number(
        new, ["seq"], "next_seq", after=max_or_zero(old, "seq")
    )
    return old.unionByName(
        renumbered.drop("seq").withColumnRenamed("next_seq", "seq"),
        allowMissingColumns=True,
    )
