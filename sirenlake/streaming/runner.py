"""Shared streaming utilities: the file source, trigger options and an exactly-once sink."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sirenlake.schemas import Table
from sirenlake.sources.store import Store, Transaction


@dataclass(frozen=True)
class TriggerOptions:
    """Trigger and rate limit settings for a streaming job.

    Attributes:
        interval: How often to poll for new files, such as ``"1 minute"``. If unset, the job processes
            all available files and stops.
        max_bytes_per_batch: Limits the micro-batch size, so that a backlog is committed incrementally.
    """

    interval: str | None = None
    max_bytes_per_batch: int | None = None

    @property
    def source_options(self) -> dict[str, str]:
        # By default, Spark ignores files that are more than a week older than the newest file.
        options = {"maxFileAge": "36500d"}
        if self.max_bytes_per_batch:
            options["maxBytesPerTrigger"] = str(self.max_bytes_per_batch)
        return options

    @property
    def trigger(self) -> dict[str, str | bool]:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


AVAILABLE_NOW = TriggerOptions()


def read_inbox(
    spark: SparkSession, inbox: str, table: Table, trigger_options: TriggerOptions
) -> DataFrame:
    """Read the Parquet files in ``inbox`` as a stream, using the table's declared schema."""
    return (
        spark.readStream.schema(table.ddl)
        .options(**trigger_options.source_options)
        .parquet(inbox, recursiveFileLookup=True)
    )


def start(
    table: Table,
    stream_df: DataFrame,
    store: Store,
    write_batch: Callable[[Transaction, DataFrame], object],
    trigger_options: TriggerOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that updates ``table`` by calling ``write_batch`` in one transaction per micro-batch.

    The batch ID is committed atomically with the data, so a batch that Spark replays after a restart
    is not written twice.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.transaction() as transaction:
            if transaction.claim(table, "stream", batch_id):
                write_batch(transaction, batch_df)
            else:
                # A replayed batch must still be executed, or the state store would miss its updates.
                batch_df.write.format("noop").mode("append").save()

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .trigger(**trigger_options.trigger)
        .foreachBatch(commit_batch)
    )
    return writer.start(checkpointLocation=f"{store.root}/_streams/{table.name}")
