"""Joins with explicit strategies that do not rely on the optimizer's size estimates."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    desc,
    isnull,
    octet_length,
    spark_partition_id,
    struct,
)

MAX_BROADCAST_BYTES = 32 * 2**20
MAX_HOT_KEYS = 100
MIN_HOT_ROWS = 1000
MAX_KEY_RANGES = 32

_BYTES_PER_VALUE = 16
_PROBE_FRACTION = 0.01


def join_large(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both grow with the data and have no hot keys.

    Neither side is broadcast, however well its files compress, and a sort-merge join spills to disk rather
    than running out of memory.
    """
    return left.join(right.hint("merge"), on, how)


def join_skewed(
    left: DataFrame, right: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Inner or left :func:`join_large` where ``left`` may have hot keys and ``right`` has one row per key.

    Rows with the hottest keys avoid the shuffle: the at most ``MAX_HOT_KEYS`` matching ``right`` rows are
    broadcast. Hot keys are detected by sampling the join key, which affects the join strategy but never the result.
    """
    sampled_counts = (
        left.select(on).dropna().sample(_PROBE_FRACTION, seed=0).groupBy(on).count()
    )
    hot_keys = (
        sampled_counts.where(col("count") >= MIN_HOT_ROWS * _PROBE_FRACTION)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return join_large(left, right, on, how)
    is_hot = col(on).isin([row[on] for row in hot_keys])
    hot_joined = left.where(is_hot).join(broadcast(right.where(is_hot)), on, how)
    return join_large(left.where(~is_hot | isnull(on)), right, on, how).union(
        hot_joined
    )


def join_lookup(
    rows: DataFrame, table: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key; ``how`` is inner or left.

    The table is broadcast only if its measured size is small enough. Otherwise falls back to :func:`join_skewed`.
    """
    if fits_broadcast(table):
        return rows.join(broadcast(table), on, how)
    return join_skewed(rows, table, on, how)


def build_key_filter(
    keys: DataFrame, are_distinct: bool = False
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps stored rows matching ``keys``, using a null-safe semi join on its columns.

    The values of the first column are covered by at most ``MAX_KEY_RANGES`` range predicates, which enable data
    skipping on files sorted by that column. If the keys fit in a broadcast, non-matching rows are never shuffled.
    Keys are deduplicated first unless ``are_distinct`` is set.
    """
    first_key = col(keys.columns[0])
    ranges = (
        keys.select(first_key)
        .dropna()
        .repartitionByRange(MAX_KEY_RANGES, first_key)
        .groupBy(spark_partition_id())
    )
    predicates = [
        first_key.between(low, high)
        for _, low, high in ranges.agg(F.min(first_key), F.max(first_key)).collect()
    ]
    in_range = reduce(or_, predicates, first_key.isNull())
    key_structs = _as_struct(keys, keys.columns)
    distinct_keys = (key_structs if are_distinct else key_structs.distinct()).hint(
        "broadcast" if fits_broadcast(keys) else "merge"
    )

    def filter_by_keys(df: DataFrame) -> DataFrame:
        return df.where(in_range).join(
            distinct_keys, struct(*keys.columns) == col("row"), "left_semi"
        )

    return filter_by_keys


def anti_join_null_safe(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ``rows`` not in ``existing``, using null-safe equality. Both inputs must be deduplicated."""
    left, right = (_as_struct(df, rows.columns) for df in (rows, existing))
    return join_large(left, right, "row", "left_anti").select("row.*")


def _as_struct(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(struct(*columns).alias("row"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of a table of scalar columns is within ``MAX_BROADCAST_BYTES``."""
    text = concat_ws("", *(name for name, dtype in df.dtypes if dtype == "string"))
    size_bytes = df.agg(
        F.sum(octet_length(text) + _BYTES_PER_VALUE * len(df.columns))
    ).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES
