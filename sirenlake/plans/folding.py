"""Incrementally upsert new rows into a stored table of per-key aggregates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from sirenlake.operators.joins import build_key_filter
from sirenlake.schemas import Table
from sirenlake.sources.store import Transaction


def upsert_aggregates(
    transaction: Transaction,
    table: Table,
    df: DataFrame,
    cumulative_aggs: Mapping[str, Column],
    latest: Sequence[str] = (),
) -> None:
    """Aggregate ``df`` with the stored rows of the same key, reading and writing only the affected keys.

    ``cumulative_aggs`` maps each cumulative column to its aggregate expression. The ``latest`` columns are all
    taken from the row that sorts highest by those columns, so the result does not depend on arrival order.
    ``df`` is evaluated multiple times.
    """
    df = table.conform(df)
    if transaction.has_table(table):
        df = df.unionByName(
            transaction.read(table, build_key_filter(df.select(*table.key)))
        )
    latest_values = F.max(struct(*latest))
    aggregates = {
        **cumulative_aggs,
        **{column: latest_values[column] for column in latest},
    }
    agg_cols = [value.alias(name) for name, value in aggregates.items()]
    transaction.upsert(table, df.groupBy(*table.key).agg(*agg_cols))
