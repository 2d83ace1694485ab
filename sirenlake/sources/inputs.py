"""Readers for the input tables, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from sirenlake.functions.numbers import MINUTES_TYPE
from sirenlake.functions.periods import period
from sirenlake.functions.times import MINUTES_PER_DAY
from sirenlake.operators.period_means import union_cities
from sirenlake.operators.star import StarSchema
from sirenlake.schemas import AREAS, INCIDENT_AREAS, LA_HISTORY, NYC_HISTORY, Table


def input_path(data_dir: str, table: Table) -> str:
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(table.ddl).parquet(input_path(data_dir, table))


def read_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read the NYC star schema: incidents, the incident-area bridge table and areas."""
    return StarSchema(
        *(
            read_input(spark, data_dir, table)
            for table in (NYC_HISTORY, INCIDENT_AREAS, AREAS)
        )
    )


def read_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both cities' stored incidents with non-null response times, adding ``city`` and ``period``.

    LA stores a response that crosses midnight as a negative duration, which is corrected by adding one day.
    """
    minutes = col("response_minutes")
    nyc, la = (
        read_input(spark, data_dir, table).where(minutes.isNotNull())
        for table in (NYC_HISTORY, LA_HISTORY)
    )
    corrected = when(
        minutes < 0, (minutes + MINUTES_PER_DAY).cast(MINUTES_TYPE)
    ).otherwise(minutes)
    incidents = union_cities(
        nyc, la.withColumn("response_minutes", corrected), list(LA_HISTORY.columns)
    )
    return incidents.select("*", period())
