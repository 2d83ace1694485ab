"""Streaming aggregations that maintain incident counts and mean response times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from sirenlake.cities import NYC
from sirenlake.functions.numbers import MINUTES_TYPE, mean_from_total
from sirenlake.functions.periods import period
from sirenlake.functions.times import minute_of_day, real_date
from sirenlake.operators.period_means import (
    compute_raw_period_means,
    compute_period_means,
    pivot_by_city,
)
from sirenlake.operators.star import get_canonical_area_ids
from sirenlake.operators.validation import (
    is_accepted,
    is_candidate,
    la_responses,
    nyc_fires,
)
from sirenlake.plans.folding import upsert_aggregates
from sirenlake.schemas import LA_RAW, NYC_RAW, Table
from sirenlake.session import run_concurrently, materialize, clone_session
from sirenlake.sources.store import Store, Transaction
from sirenlake.streaming.runner import AVAILABLE_NOW, TriggerOptions, read_inbox, start

LA_PERIOD_MEANS = Table(
    "la_period_means",
    {"period": "string", "num_responses": "bigint", "avg_response_minutes": "double"},
)
CITY_COMPARISON = Table(
    "city_comparison",
    {
        "period": "string",
        "nyc_minutes": "double",
        "la_minutes": "double",
        "diff_minutes": "double",
    },
)
AREA_COUNTS = Table(
    "area_counts",
    {"area": "string", "area_id": "bigint", "num_incidents": "bigint"},
    key=("area",),
)
DATED_WINDOWS = Table(
    "dated_windows",
    {
        "incident_date": "string",
        "period": "string",
        "num_incidents": "bigint",
        "avg_response_minutes": "double",
        "max_response_minutes": "double",
        "total_minutes": "decimal(32,2)",
    },
    key=("incident_date", "period"),
    optional=("avg_response_minutes",),
)
UNDATED_FIRES = Table(
    "undated_fires",
    {"seq": "bigint", NYC.start_field: "string", "response_minutes": MINUTES_TYPE},
)

_STATE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Each task emits at most one partial aggregate per city and period, so one state partition is enough.
_SINGLE_PARTITION_CONF = {_STATE_PARTITIONS_KEY: "1"}


def start_la_period_means(
    inbox: str, store: Store, pace: TriggerOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain LA's mean signed response time per period. The state is one sum and one count per period."""
    means_df = compute_period_means(
        la_responses(
            read_inbox(
                clone_session(store.spark, _SINGLE_PARTITION_CONF), inbox, LA_RAW, pace
            )
        )
    )

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.replace(
            LA_PERIOD_MEANS,
            batch_df.withColumnRenamed("num_incidents", "num_responses"),
        )

    return start(
        LA_PERIOD_MEANS, means_df, store, write_batch, pace, output_mode="complete"
    )


def start_city_comparison(
    nyc_inbox: str, la_inbox: str, store: Store, pace: TriggerOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain the NYC and LA period means pivoted by city, updating when either source has new data."""
    spark = clone_session(store.spark, _SINGLE_PARTITION_CONF)
    nyc_df = read_inbox(spark, nyc_inbox, NYC_RAW, pace)
    la_df = read_inbox(spark, la_inbox, LA_RAW, pace)

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.replace(CITY_COMPARISON, pivot_by_city(batch_df))

    return start(
        CITY_COMPARISON,
        compute_raw_period_means(nyc_df, la_df),
        store,
        write_batch,
        pace,
        output_mode="complete",
    )


def start_area_counts(
    inbox: str, areas_df: DataFrame, store: Store, pace: TriggerOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain the NYC fire count per area name. Names missing from ``areas_df`` get a null ``area_id``."""
    # Each state partition writes files in every batch, so limit the partition count to the number of cores.
    spark = clone_session(
        store.spark,
        {_STATE_PARTITIONS_KEY: str(store.spark.sparkContext.defaultParallelism)},
    )
    counts_df = (
        read_inbox(spark, inbox, NYC_RAW, pace)
        .where(is_candidate(NYC) & col("incident_borough").isNotNull())
        .groupBy(col("incident_borough").alias("area"))
        .agg(count_if(is_accepted(NYC)).alias("num_incidents"))
    )

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.upsert(
            AREA_COUNTS, batch_df.join(get_canonical_area_ids(areas_df), "area", "left")
        )

    return start(AREA_COUNTS, counts_df, store, write_batch, pace, output_mode="update")


def start_dated_windows(
    inbox: str, store: Store, pace: TriggerOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain NYC fire aggregates per date and two-hour window; invalid dates or times go to ``UNDATED_FIRES``.

    The target table serves as the state, so late data can update a window of any age without keeping it in memory.
    """
    has_valid_datetime = (
        real_date(col("incident_date")).isNotNull()
        & minute_of_day(col("time_hhmm")).isNotNull()
    )
    merge_exprs = {
        "num_incidents": F.sum("num_incidents"),
        "total_minutes": F.sum("total_minutes"),
        "max_response_minutes": F.max("max_response_minutes"),
        "avg_response_minutes": mean_from_total(
            F.sum("total_minutes"), F.sum("num_incidents")
        ),
    }

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        windows_df = (
            batch_df.where(has_valid_datetime)
            .groupBy("incident_date", period())
            .agg(
                count("*").alias("num_incidents"),
                F.sum("response_minutes").alias("total_minutes"),
                F.max("response_minutes").alias("max_response_minutes"),
            )
        )
        run_concurrently(
            store.spark,
            lambda: transaction.append(
                UNDATED_FIRES, batch_df.where(~has_valid_datetime)
            ),
            lambda: upsert_aggregates(
                transaction, DATED_WINDOWS, materialize(windows_df), merge_exprs
            ),
        )

    fires_df = nyc_fires(read_inbox(store.spark, inbox, NYC_RAW, pace))
    stream_df = fires_df.select("incident_date", "time_hhmm", *UNDATED_FIRES.columns)
    return start(DATED_WINDOWS, stream_df, store, write_batch, pace)
