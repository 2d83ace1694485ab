"""Sessionize NYC calls into bursts: sequences of calls at one alarm box with gaps of at most 30 minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from sirenlake.functions.numbers import int_div
from sirenlake.functions.times import MILLIS_PER_MINUTE, format_timestamp
from sirenlake.operators.validation import filter_timed_calls
from sirenlake.schemas import NYC_RAW, Table
from sirenlake.session import materialize
from sirenlake.sources.store import Store, Transaction
from sirenlake.streaming.runner import AVAILABLE_NOW, TriggerOptions, read_inbox, start

MAX_GAP_MILLIS = 30 * MILLIS_PER_MINUTE

_BOX_COLUMN = "alarm_box_number"

# Single calls are stored too, since a late-arriving call may still extend one into a burst.
BURSTS = Table(
    "alarm_box_bursts",
    {
        _BOX_COLUMN: "string",
        "first_millis": "bigint",
        "last_millis": "bigint",
        "n_records": "bigint",
    },
    key=(_BOX_COLUMN, "first_millis"),
)


def aggregate_call_spans(calls: DataFrame) -> DataFrame:
    """Aggregate calls into one span per alarm box and 30-minute bucket; calls in a bucket always share a burst.

    Partial aggregation runs before the shuffle, so even the busiest box reduces to at most 48 rows per day.
    """
    time_bucket = int_div(col("call_millis"), MAX_GAP_MILLIS).alias("slot")
    spans = calls.groupBy(_BOX_COLUMN, time_bucket).agg(
        F.min("call_millis").alias("first_millis"),
        F.max("call_millis").alias("last_millis"),
        count("*").alias("n_records"),
    )
    return spans.drop("slot")


def merge_calls(transaction: Transaction, calls: DataFrame) -> None:
    """Merge new calls into the stored bursts. Only bursts that they create, extend or merge are written."""
    spans = materialize(aggregate_call_spans(calls))
    time_bounds = spans.groupBy(_BOX_COLUMN).agg(
        (F.min("first_millis") - MAX_GAP_MILLIS).alias("from_millis"),
        (F.max("last_millis") + MAX_GAP_MILLIS).alias("to_millis"),
    )
    candidates = (
        transaction.read(BURSTS)
        .join(time_bounds, _BOX_COLUMN)
        .where(
            (col("last_millis") >= col("from_millis"))
            & (col("first_millis") <= col("to_millis"))
        )
        .select(*BURSTS.columns, lit(False).alias("is_new"))
    )
    sessionized = materialize(
        _with_burst_start(candidates.unionByName(spans.withColumn("is_new", lit(True))))
    )
    changed = (
        sessionized.groupBy(_BOX_COLUMN, col("burst_start").alias("first_millis"))
        .agg(
            F.max("last_millis").alias("last_millis"),
            F.sum("n_records").alias("n_records"),
            F.max("is_new").alias("has_new_calls"),
        )
        .where("has_new_calls")
    )
    superseded = sessionized.where(
        ~col("is_new") & (col("first_millis") != col("burst_start"))
    )
    transaction.upsert(BURSTS, changed, removed=superseded)


def _with_burst_start(spans: DataFrame) -> DataFrame:
    """Add ``burst_start``, the time of the first call in each span's burst. Spans may overlap."""
    window = Window.partitionBy(_BOX_COLUMN).orderBy("first_millis", "is_new")
    prev_max_end = F.max("last_millis").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_burst_start = coalesce(
        col("first_millis") - prev_max_end > MAX_GAP_MILLIS, lit(True)
    )
    with_starts = spans.withColumn(
        "burst_start", when(is_burst_start, col("first_millis"))
    )
    return with_starts.withColumn("burst_start", F.max("burst_start").over(window))


def start_alarm_box_bursts(
    inbox: str, store: Store, pace: TriggerOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that updates the stored bursts. Late calls are never dropped, and may merge two bursts."""
    raw = read_inbox(store.spark, inbox, NYC_RAW, pace).where(
        col(_BOX_COLUMN).isNotNull()
    )
    return start(
        BURSTS,
        filter_timed_calls(raw).select(_BOX_COLUMN, "call_millis"),
        store,
        merge_calls,
        pace,
    )


def read_bursts(store: Store) -> DataFrame:
    """Read the stored bursts that have at least two distinct call times."""
    first = col("first_millis")
    last = col("last_millis")
    bursts = store.read(BURSTS).where(first < last)
    call_times = [
        format_timestamp(first).alias("first_call"),
        format_timestamp(last).alias("last_call"),
    ]
    return bursts.select(_BOX_COLUMN, *call_times, "n_records")
