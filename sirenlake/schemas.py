"""Explicit schemas for the input tables and the tables that jobs persist. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from sirenlake.cities import LA, NYC, City
from sirenlake.functions.numbers import MINUTES_TYPE


@dataclass(frozen=True)
class Table:
    """A table definition: its name, schema, primary key and sort order.

    Attributes:
        name: The table's file or directory name.
        columns: Column names and their SQL types, in order.
        key: The non-null primary key columns, for tables that support upserts.
        optional: Columns that a writer may omit; they are stored as null.
        sorted_by: The sort order within each file, defaulting to the primary key. It enables data
            skipping for selective scans.
    """

    name: str
    columns: Mapping[str, str] = field(hash=False)
    key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    def with_columns(self, **columns: str) -> Table:
        return replace(self, columns={**self.columns, **columns})

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the table's columns."""
        missing_optional_cols = set(self.optional) - set(df.columns)
        source_exprs = {
            name: "NULL" if name in missing_optional_cols else name
            for name in self.columns
        }
        cast_exprs = (
            f"CAST({source_exprs[name]} AS {data_type}) AS {name}"
            for name, data_type in self.columns.items()
        )
        return df.selectExpr(*cast_exprs)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema that the optimizer can prune from joins and unions."""
        return (
            replace(self, optional=tuple(self.columns))
            .conform(spark.range(1).select())
            .limit(0)
        )


_INGESTION_COLUMNS = {"seq": "bigint", "batch_no": "bigint"}
_TIMING_COLUMNS = {"time_hhmm": "string", "response_minutes": MINUTES_TYPE}


def raw_table(city: City) -> Table:
    """Return the table definition for the city's raw feed records."""
    return Table(
        f"{city.code}_raw",
        {**_INGESTION_COLUMNS, **dict.fromkeys(city.fields, "string")},
    )


def archive_table(city: City) -> Table:
    """Return the table definition for the city's packed archive, which has one row per file."""
    return Table(f"{city.code}_archive", {"file_id": "bigint", "body": "string"})


def rejects_table(city: City) -> Table:
    """Return the quarantine table definition for records rejected by the city's load."""
    return Table(
        f"{city.code}_rejects",
        {"seq": "bigint", "reason": "string", "record": "string"},
    )


def unreadable_files_table(city: City) -> Table:
    """Return the table definition for archive files that the city's last job could not read."""
    return Table(
        f"{city.code}_unreadable_files", {"file_id": "bigint", "status": "string"}
    )


def failed_pages_table(city: City) -> Table:
    """Return the table definition for the city's feed responses that could not be archived."""
    return Table(
        f"{city.code}_failed_pages",
        {"page_id": "bigint", "status_code": "int", "status": "string"},
    )


# Input tables.
NYC_RAW = raw_table(NYC)
LA_RAW = raw_table(LA)
NYC_ARCHIVE = archive_table(NYC)
LA_ARCHIVE = archive_table(LA)
FEED_PAGES = Table(
    "feed_pages",
    {
        "page_id": "bigint",
        "city": "string",
        "fetched_at": "timestamp",
        "status_code": "int",
        "body": "string",
    },
)
NYC_HISTORY = Table(
    "nyc_history",
    {"incident_id": "bigint", "incident_date": "string", **_TIMING_COLUMNS},
)
LA_HISTORY = Table("la_history", {"incident_id": "bigint", **_TIMING_COLUMNS})
REPORT_FILES = Table("report_files", {"report_id": "bigint", "body": "string"})

# Stored tables. In the incident tables, seq, batch_no and area provide lineage to the source feed record;
# they are null in rows imported from the history tables.
AREAS = Table("areas", {"area_id": "bigint", "area": "string"})
INCIDENT_AREAS = Table("incident_areas", {"incident_id": "bigint", "area_id": "bigint"})
NYC_INCIDENTS = Table(
    "nyc_incidents", {**NYC_HISTORY.columns, "seq": "bigint", "area": "string"}
)
LA_INCIDENTS = Table(
    "la_incidents", {**LA_HISTORY.columns, **_INGESTION_COLUMNS}, optional=("batch_no",)
)
