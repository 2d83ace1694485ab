"""Mean response time by period of the day, in long format, pivoted by city, or as a chart series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from sirenlake.cities import CITIES, LA, NYC
from sirenlake.functions.evaluation import evaluate_once
from sirenlake.functions.numbers import mean_minutes
from sirenlake.functions.periods import PERIOD_HOURS, period
from sirenlake.functions.times import minute_of_day
from sirenlake.operators.validation import la_responses, nyc_fires


def compute_period_means(
    incidents: DataFrame, by: Sequence[str] = (), hours: int = PERIOD_HOURS
) -> DataFrame:
    """Compute ``num_incidents`` and unrounded ``avg_response_minutes`` per ``by`` and ``period``.

    Incidents with null ``response_minutes`` are ignored, and empty periods are omitted. Supports streaming input.
    """
    return (
        incidents.groupBy(*by, period(hours=hours))
        .agg(
            count("response_minutes").alias("num_incidents"),
            mean_minutes().alias("avg_response_minutes"),
        )
        .where(col("num_incidents") > 0)
    )


def totals(incidents: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Compute additive ``num_incidents`` and exact ``total_minutes``, ignoring null ``response_minutes``."""
    non_null_df = incidents.where(col("response_minutes").isNotNull())
    return non_null_df.groupBy(*by).agg(
        count("*").alias("num_incidents"),
        F.sum("response_minutes").alias("total_minutes"),
    )


def compute_minute_totals(incidents: DataFrame) -> DataFrame:
    """Compute :func:`totals` per ``city`` and ``minute`` of the day, dropping times that are not exactly ``HH:MM``."""
    minute = evaluate_once(minute_of_day(col("time_hhmm")))
    return (
        totals(incidents, ["city", "time_hhmm"])
        .withColumn("minute", minute)
        .dropna(subset="minute")
    )


def union_cities(nyc: DataFrame, la: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Union the given columns of both cities, tagging each row with its source ``city``."""
    return nyc.select(lit(NYC.name).alias("city"), *columns).union(
        la.select(lit(LA.name), *columns)
    )


def compute_raw_period_means(nyc_raw: DataFrame, la_raw: DataFrame) -> DataFrame:
    """Compute period means per ``city`` from raw records, correcting LA response times for midnight rollover."""
    nyc = nyc_fires(nyc_raw)
    la = la_responses(la_raw, wrap_midnight=True)
    incidents = union_cities(nyc, la, ["time_hhmm", "response_minutes"])
    return compute_period_means(incidents, by=["city"])


def pivot_by_city(means: DataFrame) -> DataFrame:
    """Pivot period means per ``city`` into one row per period.

    The columns are ``n_nyc`` and ``n_la`` (0 for a missing city), ``nyc_minutes`` and ``la_minutes``
    (null for a missing city) and ``diff_minutes``, NYC minus LA.
    """
    count_cols, mean_cols = [], []
    for city in CITIES:
        is_city = col("city") == city.name
        code = city.code
        count_cols.append(
            F.max(when(is_city, col("num_incidents")).otherwise(0)).alias(f"n_{code}")
        )
        mean_cols.append(
            F.max(when(is_city, col("avg_response_minutes"))).alias(f"{code}_minutes")
        )
    pivoted = means.groupBy("period").agg(*count_cols, *mean_cols)
    return pivoted.withColumn("diff_minutes", col("nyc_minutes") - col("la_minutes"))


def collect_series(
    points: DataFrame, label_col: str, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Collect points into one row per chart with aligned ``labels`` and ``values`` arrays, ascending by label.

    ``points`` must already be aggregated to one row per chart point.
    """
    sorted_points = sort_array(collect_list(struct(label_col, value_col))).alias(
        "points"
    )
    array_cols = [
        col("points")[label_col].alias("labels"),
        col("points")[value_col].alias("values"),
    ]
    return points.groupBy(*by).agg(sorted_points).select(*by, *array_cols)


def explode_series(
    series: DataFrame, label_col: str, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Explode the arrays from :func:`collect_series` into one row per point, with its 1-based ``position``."""
    points = series.select("*", posexplode("labels").alias("index", label_col))
    position = (col("index") + 1).cast("long").alias("position")
    return points.select(
        *by, position, label_col, get("values", "index").alias(value_col)
    )
