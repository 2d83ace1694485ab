"""Location and inter-arrival analyses of NYC calls.

Calls can be heavily skewed towards one alarm box or borough, so no key is sorted in a single task: its
calls are partitioned into time ranges that are processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    isnull,
    lag,
    length,
    lit,
    min_by,
    nullif,
    row_number,
    struct,
    when,
)

from sirenlake.cities import NYC
from sirenlake.functions.evaluation import evaluate_once
from sirenlake.functions.numbers import mean_from_total, to_minutes, int_div
from sirenlake.functions.times import (
    MILLIS_PER_DAY,
    MILLIS_PER_HOUR,
    format_timestamp,
    moment_millis,
)
from sirenlake.operators.joins import join_large, join_lookup
from sirenlake.operators.ordering import top_k_per_group, with_range_bucket
from sirenlake.operators.quantiles import (
    histogram,
    median,
    with_places,
    with_places_in_blocks,
)
from sirenlake.operators.validation import (
    accepted,
    is_accepted,
    nyc_fires,
    filter_timed_calls,
)
from sirenlake.schemas import NYC_RAW
from sirenlake.session import materialize
from sirenlake.sources.inputs import read_input


def alarm_box_hotspots(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` alarm boxes with most structural fires in each borough, with their share and median response."""
    box_keys = ["area", "alarm_box_number"]
    fires = nyc_fires(read_input(spark, data_dir, NYC_RAW)).dropna(subset=box_keys)
    box_stats = materialize(
        with_places(
            histogram(fires, box_keys, "response_minutes"), box_keys, "response_minutes"
        )
        .groupBy(*box_keys)
        .agg(
            F.sum("n").alias("num_incidents"),
            median("response_minutes").alias("median_minutes"),
        )
    )
    area_totals = box_stats.groupBy("area").agg(
        F.sum("num_incidents").alias("area_incidents")
    )
    share = (col("num_incidents") / col("area_incidents")).alias("area_share")
    return (
        top_k_per_group(
            box_stats, ["area"], [desc("num_incidents"), "alarm_box_number"], k
        )
        .join(area_totals, "area")
        .select(
            "area",
            "position",
            "alarm_box_number",
            "num_incidents",
            share,
            "median_minutes",
        )
    )


def alarm_box_repeat_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each structural fire with the previous fire at its alarm box and the gap in seconds.

    Incidents fetched more than once are deduplicated to their latest record.
    """
    latest_records = (
        filter_timed_calls(accepted(read_input(spark, data_dir, NYC_RAW), NYC))
        .dropna(subset=["alarm_box_number", "incident_number"])
        .groupBy("incident_number")
        .agg(F.max(struct("seq", "alarm_box_number", "call_millis")).alias("latest"))
    )
    fires = with_range_bucket(
        latest_records.select("latest.*"), ["alarm_box_number", "call_millis", "seq"]
    )
    call = struct("call_millis", "seq")
    bucket_keys = ["alarm_box_number", "range_no"]
    box_window = Window.partitionBy("alarm_box_number").orderBy("range_no")
    bucket_offsets = (
        fires.groupBy(*bucket_keys)
        .agg(count("*").alias("n"), F.max(call).alias("last"))
        .select(
            *bucket_keys,
            (F.sum("n").over(box_window) - col("n")).alias("fires_before"),
            lag("last").over(box_window).alias("call_before"),
        )
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy("call_millis", "seq")
    return (
        join_large(fires, bucket_offsets, bucket_keys)
        .withColumn("previous", coalesce(lag(call).over(bucket_window), "call_before"))
        .select(
            "seq",
            "alarm_box_number",
            (col("fires_before") + row_number().over(bucket_window)).alias("fire_no"),
            col("previous.seq").alias("previous_seq"),
            ((col("call_millis") - col("previous.call_millis")) / 1000).alias(
                "gap_seconds"
            ),
        )
    )


def call_load_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean response time by load: the borough's calls of any type in the hour before the fire.

    Loads are bucketed by powers of two. Calls are counted per timestamp, and each timestamp is assigned to
    its own hour and the next. The load is then the difference of two running totals, which avoids a self-join.
    """
    response_seconds = when(
        is_accepted(NYC), col(NYC.response_field).try_cast("double")
    )
    timestamp_totals = (
        filter_timed_calls(read_input(spark, data_dir, NYC_RAW))
        .where(col("incident_borough").isNotNull())
        .withColumn("seconds", evaluate_once(response_seconds))
        .groupBy(col("incident_borough").alias("area"), "call_millis")
        .agg(
            count("*").alias("calls"),
            count("seconds").alias("fires"),
            F.sum(to_minutes(col("seconds"))).alias("total_minutes"),
        )
    )

    def count_calls_older_than(millis: int) -> Column:
        hour_window = Window.partitionBy("area", "hour").orderBy("call_millis")
        return coalesce(
            F.sum("calls").over(
                hour_window.rangeBetween(Window.unboundedPreceding, -millis - 1)
            ),
            lit(0),
        )

    call_hour = int_div(col("call_millis"), MILLIS_PER_HOUR)
    load = col("load")
    fire_count = F.sum("fires")
    load_band = when(
        load > 0, F.pow(2, length(F.bin(load)) - 1).cast("long")
    ).otherwise(0)
    return (
        timestamp_totals.withColumn("hour", explode(array(call_hour, call_hour + 1)))
        .withColumn(
            "load", count_calls_older_than(0) - count_calls_older_than(MILLIS_PER_HOUR)
        )
        .where((col("hour") == call_hour) & (col("fires") > 0))
        .groupBy("area", load_band.alias("load_band"))
        .agg(
            fire_count.alias("num_incidents"),
            (F.sum(load.cast("double") * col("fires")) / fire_count).alias("avg_load"),
            mean_from_total(F.sum("total_minutes"), fire_count).alias(
                "avg_response_minutes"
            ),
        )
    )


def waiting_calls_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak count of concurrent calls awaiting their first unit, and its time, per borough and day.

    Incidents fetched more than once are deduplicated to their latest record; each record without an incident
    number counts as a separate call. Waits longer than a day are treated as date errors and excluded. A call
    increments a running total and its first arrival decrements it. The total is evaluated at each call time,
    and at each midnight that falls within a wait.
    """
    incident_number = nullif("incident_number", lit(""))
    record = struct(
        "seq", "incident_borough", "incident_datetime", "first_on_scene_datetime"
    )
    grouped_calls = read_input(spark, data_dir, NYC_RAW).groupBy(
        incident_number, when(incident_number.isNull(), col("seq"))
    )
    called_at = col("call_millis")
    arrived_at = col("arrival_millis")
    next_midnight = (int_div(called_at, MILLIS_PER_DAY) + 1) * MILLIS_PER_DAY
    events = (
        (called_at, 1),
        (when(next_midnight < arrived_at, next_midnight), 0),
        (arrived_at, -1),
    )
    deltas = (
        filter_timed_calls(
            grouped_calls.agg(F.max(record).alias("latest")).select("latest.*")
        )
        .withColumn(
            "arrival_millis",
            evaluate_once(moment_millis(col("first_on_scene_datetime"))),
        )
        .where(
            col("incident_borough").isNotNull()
            & (arrived_at > called_at)
            & (arrived_at - called_at <= MILLIS_PER_DAY)
        )
        .select(
            "*",
            inline(
                array(
                    *(
                        struct(ts.alias("at"), lit(delta).alias("change"))
                        for ts, delta in events
                    )
                )
            ),
        )
        .dropna(subset="at")
        .groupBy(col("incident_borough").alias("area"), "at")
        .agg(F.sum("change").alias("n"), (F.max("change") >= 0).alias("is_read"))
    )
    waiting_count = col("last_place")
    return (
        with_places_in_blocks(materialize(deltas), ["area"], "at")
        .where("is_read")
        .groupBy("area", int_div(col("at"), MILLIS_PER_DAY))
        .agg(
            min_by("at", struct(-waiting_count, "at")).alias("at"),
            F.max(waiting_count).alias("n_waiting"),
        )
        .select("area", format_timestamp(col("at")).alias("peak_time"), "n_waiting")
    )


def missing_area_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an area for each fire without a borough, using the most frequent area of its alarm box.

    These fires are otherwise not counted in any area. ``box_share`` is the suggested area's share of the
    box's records. The suggestion and the share are both null if the box has no record with a borough.
    """
    raw = read_input(spark, data_dir, NYC_RAW)
    top_area_per_box = (
        raw.dropna(subset=["alarm_box_number", "incident_borough"])
        .groupBy("alarm_box_number", "incident_borough")
        .count()
        .groupBy("alarm_box_number")
        .agg(
            min_by("incident_borough", struct(-col("count"), "incident_borough")).alias(
                "suggested_area"
            ),
            (F.max("count") / F.sum("count")).alias("box_share"),
        )
    )
    fires_without_area = (
        accepted(raw, NYC)
        .where(isnull("incident_borough"))
        .select("seq", "alarm_box_number")
    )
    suggestions = join_lookup(
        fires_without_area, materialize(top_area_per_box), "alarm_box_number", "left"
    )
    return suggestions.select("seq", "alarm_box_number", "suggested_area", "box_share")
