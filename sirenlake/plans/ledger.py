"""Track ingested raw records by ``seq`` so that loads are idempotent regardless of how records are batched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sirenlake.operators.joins import join_large
from sirenlake.schemas import Table
from sirenlake.session import store_once
from sirenlake.sources.store import Transaction


def ledger_of(table: Table) -> Table:
    """Return the ledger table that holds the ``seq`` of every raw record merged into ``table``."""
    return Table(f"{table.name}_ledger", {"seq": "bigint"}, sorted_by=("seq",))


def register_new_records(
    transaction: Transaction, table: Table, raw: DataFrame
) -> DataFrame | None:
    """Return the records in ``raw`` not yet ingested into ``table``, deduplicated by ``seq``, or ``None`` if none.

    The new records are added to the ledger in the same transaction. The ledger read is limited to the ``seq``
    range of ``raw``.
    """
    min_seq, max_seq = raw.agg(F.min("seq"), F.max("seq")).first()
    if min_seq is None:
        return None
    ingested_df = transaction.read(
        ledger_of(table),
        lambda ledger_df: ledger_df.where(col("seq").between(min_seq, max_seq)),
    )
    new_df = store_once(
        join_large(raw, ingested_df, "seq", "left_anti").dropDuplicates(["seq"]),
        "delivery",
    )
    if new_df.isEmpty():
        return None
    transaction.append(ledger_of(table), new_df)
    return new_df
