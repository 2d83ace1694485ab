"""Helpers for passing input columns through an operator without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct


def wrap_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid collisions with intermediate columns, and add ``columns``."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unwrap_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Undo :func:`wrap_row`. Each of ``columns`` replaces the input column with the same name or is appended."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")
