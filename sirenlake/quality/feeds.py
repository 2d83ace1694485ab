"""Data quality audits for feed responses and raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    desc,
    first,
    floor,
    inline,
    isnull,
    lit,
    sha2,
    struct,
    try_divide,
    unix_millis,
    when,
)

from sirenlake.cities import CITIES, LA, NYC
from sirenlake.functions.evaluation import evaluate_once
from sirenlake.functions.names import normalize_name
from sirenlake.functions.numbers import mean_minutes, mean_from_total
from sirenlake.functions.periods import period
from sirenlake.functions.times import (
    MILLIS_PER_DAY,
    MILLIS_PER_HOUR,
    format_timestamp,
    moment_millis,
)
from sirenlake.operators import validation
from sirenlake.operators.joins import join_lookup
from sirenlake.operators.period_means import union_cities
from sirenlake.operators.quantiles import histogram, median, with_places_in_blocks
from sirenlake.schemas import LA_RAW, NYC_RAW, raw_table, rejects_table
from sirenlake.session import materialize
from sirenlake.sources import bodies
from sirenlake.sources.feed import (
    HTTP_ERROR,
    NO_ANSWER,
    validate_pages,
    read_recorded_pages,
)
from sirenlake.sources.inputs import read_input
from sirenlake.sources.store import open_store

LATE_AFTER_HOURS = 24
RESPONSE_TOLERANCE_SECONDS = 1
MAX_PLAUSIBLE_MINUTES = 6 * 60


def reject_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine each city's invalid records and return them with their rejection reasons."""
    rejects_by_table = {
        rejects_table(city): validation.get_rejected_records(
            read_input(spark, data_dir, raw_table(city)), city
        )
        for city in CITIES
    }
    store = open_store(spark, out_dir)
    with store.transaction() as transaction:
        transaction.drop(*rejects_by_table)
        transaction.append_all(rejects_by_table)
    snapshot = store.snapshot()
    return union_cities(*map(snapshot.read, rejects_by_table), ["seq", "reason"])


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's raw record count with its filtered, rejected and accepted counts."""
    city_dfs = []
    for city in CITIES:
        batch_counts_df = (
            read_input(spark, data_dir, raw_table(city))
            .groupBy("batch_no")
            .agg(
                count("*").alias("n_raw"),
                count_if(validation.is_candidate(city)).alias("n_candidates"),
                count_if(validation.is_accepted(city)).alias("n_accepted"),
            )
        )
        city_dfs.append(batch_counts_df)
    n_rejected = col("n_candidates") - col("n_accepted")
    return union_cities(*city_dfs, ["*"]).select(
        "city",
        "batch_no",
        "n_raw",
        (col("n_raw") - col("n_candidates")).alias("n_filtered"),
        n_rejected.alias("n_rejected"),
        "n_accepted",
        try_divide(n_rejected, "n_candidates").alias("reject_share"),
    )


def record_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's load outcome: why it was dropped, or its time, period and response minutes."""
    value_cols = ["time_hhmm", period(), col("response_minutes").cast("double")]
    trace_dfs = []
    for city, load_fn in ((NYC, validation.nyc_fires), (LA, validation.la_responses)):
        raw_df = read_input(spark, data_dir, raw_table(city))
        drop_reason = (
            when(validation.is_candidate(city), validation.reject_reason(city))
            .when(city.feed_filter.condition(), "not_flagged_valid")
            .otherwise("outside_feed_filter")
        )
        dropped_df = raw_df.select(
            "seq", evaluate_once(drop_reason).alias("outcome")
        ).dropna(subset="outcome")
        accepted_df = load_fn(raw_df).select(
            "seq", lit("accepted").alias("outcome"), *value_cols
        )
        trace_dfs.append(accepted_df.unionByName(dropped_df, allowMissingColumns=True))
    return union_cities(*trace_dfs, ["*"])


def refetch_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare NYC's period means with and without the exact duplicates caused by overlapping fetches."""
    candidates_df = read_input(spark, data_dir, NYC_RAW).where(
        validation.is_candidate(NYC)
    )
    deduplicated_df = candidates_df.groupBy(*NYC.fields).agg(count("*").alias("copies"))
    n_all = F.sum("copies")
    return (
        validation.nyc_fires(deduplicated_df)
        .groupBy(period())
        .agg(
            n_all.alias("n_all"),
            mean_from_total(
                F.sum(col("response_minutes") * col("copies")), n_all
            ).alias("avg_all_minutes"),
            count("*").alias("n_distinct"),
            mean_minutes().alias("avg_distinct_minutes"),
        )
    )


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and median lag of late NYC records per batch, to help choose the allowed lateness.

    A batch's ``frontier`` is its high-water mark: the latest call time across all earlier batches. A record
    is late if its call time is more than a day behind that mark.
    """
    calls_df = validation.with_call_time(read_input(spark, data_dir, NYC_RAW)).select(
        "batch_no", "call_millis"
    )
    prior_batches_window = Window.orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    batch_stats_df = materialize(
        calls_df.groupBy("batch_no")
        .agg(
            count("*").alias("n_records"),
            count_if(isnull("call_millis")).alias("n_undated"),
            F.max("call_millis").alias("latest"),
        )
        .withColumn("frontier", F.max("latest").over(prior_batches_window))
    )
    late_df = (
        join_lookup(calls_df, batch_stats_df.select("batch_no", "frontier"), "batch_no")
        .withColumn("lag", col("frontier") - col("call_millis"))
        .where(col("lag") > LATE_AFTER_HOURS * MILLIS_PER_HOUR)
    )
    lag_stats_df = (
        with_places_in_blocks(
            materialize(histogram(late_df, ["batch_no"], "lag")), ["batch_no"], "lag"
        )
        .groupBy("batch_no")
        .agg(
            F.sum("n").alias("n_late"),
            (median("lag") / MILLIS_PER_HOUR).alias("median_lag_hours"),
        )
    )
    high_water_mark = format_timestamp(col("frontier")).alias("frontier")
    audit_df = batch_stats_df.join(lag_stats_df, "batch_no", "left").fillna(
        {"n_late": 0}
    )
    return audit_df.select(
        "batch_no",
        "n_records",
        "n_undated",
        high_water_mark,
        "n_late",
        "median_lag_hours",
    )


def reported_vs_computed_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return NYC fires whose reported response time differs from the call-to-first-arrival time by over a second."""
    computed_millis = moment_millis(col("first_on_scene_datetime")) - moment_millis(
        col("incident_datetime")
    )
    elapsed_millis = col("elapsed_millis")
    reported_seconds = col("reported_seconds")
    # Apply the tolerance in integer milliseconds so that a difference of exactly one second is never flagged.
    tolerance_millis = RESPONSE_TOLERANCE_SECONDS * 1000
    return (
        validation.nyc_fires(read_input(spark, data_dir, NYC_RAW))
        .withColumn("elapsed_millis", evaluate_once(computed_millis))
        .where(
            ~reported_seconds.between(
                (elapsed_millis - tolerance_millis) / 1000,
                (elapsed_millis + tolerance_millis) / 1000,
            )
        )
        .select(
            "seq",
            "incident_number",
            reported_seconds,
            (elapsed_millis / 1000).alias("computed_seconds"),
            (elapsed_millis / 1000 - reported_seconds).alias("gap_seconds"),
        )
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages by status, duplicate pages and records for each feed and UTC day."""
    status = col("status")
    validated_dfs = (
        validate_pages(read_recorded_pages(spark, data_dir, city), city)
        for city in CITIES
    )
    fetch_date = date_from_unix_date(
        floor(unix_millis("fetched_at") / MILLIS_PER_DAY).cast("int")
    )
    n_good = count_if(status == bodies.OK)
    return (
        union_cities(*validated_dfs, ["fetched_at", "status", "n_records", "body"])
        .withColumn("digest", when(status == bodies.OK, sha2("body", 256)))
        .groupBy("city", fetch_date.cast("string").alias("fetch_date"))
        .agg(
            count("*").alias("n_pages"),
            n_good.alias("n_good"),
            count_if(status == bodies.EMPTY).alias("n_empty"),
            count_if(status.isin(NO_ANSWER, HTTP_ERROR)).alias("n_failed"),
            count_if(
                status.isin(bodies.MISSING, bodies.UNDECODABLE, bodies.WRONG_LAYOUT)
            ).alias("n_garbled"),
            (n_good - count_distinct("digest")).alias("n_repeated"),
            F.sum(when(status == bodies.OK, col("n_records")).otherwise(0)).alias(
                "n_records"
            ),
        )
    )


def record_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field that differs between an NYC incident's first and latest record, with both values."""
    compared_fields = [field for field in NYC.fields if field != "incident_number"]
    record_version = struct("seq", *compared_fields)
    field_comparisons = [
        struct(
            lit(field).alias("field"),
            col("first")[field].alias("first_value"),
            col("latest")[field].alias("latest_value"),
        )
        for field in compared_fields
    ]
    return (
        read_input(spark, data_dir, NYC_RAW)
        .where(col("incident_number") != "")
        .groupBy("incident_number")
        .agg(
            F.min(record_version).alias("first"), F.max(record_version).alias("latest")
        )
        .where(col("first.seq") < col("latest.seq"))
        .select(
            "incident_number",
            col("latest.seq").alias("seq"),
            inline(array(*field_comparisons)),
        )
        .where(~col("first_value").eqNullSafe(col("latest_value")))
    )


def la_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify LA responses with a negative duration as midnight rollovers or clock errors.

    Adding a day corrects a rollover, but turns one minute of clock skew into a 1,439-minute response.
    """
    elapsed_micros = col("elapsed_micros")
    wrapped_minutes = validation.elapsed_minutes(
        elapsed_micros, wrap_midnight=True
    ).cast("double")
    cause = when(col("wrapped_minutes") <= MAX_PLAUSIBLE_MINUTES, "midnight").otherwise(
        "clock_error"
    )
    return (
        validation.la_responses(read_input(spark, data_dir, LA_RAW))
        .where(elapsed_micros < 0)
        .withColumns(
            {
                "signed_minutes": col("response_minutes").cast("double"),
                "wrapped_minutes": wrapped_minutes,
            }
        )
        .select(
            "seq",
            "incident_number",
            "time_hhmm",
            "signed_minutes",
            "wrapped_minutes",
            cause.alias("cause"),
        )
    )


def area_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return borough name variants, each with its most frequent matching spelling as ``usual_name``.

    Spellings match if they differ only in case, accents, Unicode form or whitespace. The loads treat
    them as distinct areas.
    """
    spelling_counts_df = (
        read_input(spark, data_dir, NYC_RAW)
        .where(col("incident_borough").isNotNull())
        .groupBy(col("incident_borough").alias("area"))
        .agg(count("*").alias("n_records"), F.min("seq").alias("first_seq"))
    )
    frequency_window = Window.partitionBy(normalize_name(col("area"))).orderBy(
        desc("n_records"), "first_seq"
    )
    canonical_name = first("area").over(frequency_window).alias("usual_name")
    name_mapping_df = spelling_counts_df.select(
        "area", canonical_name, "n_records", "first_seq"
    )
    return name_mapping_df.where(col("area") != col("usual_name"))
