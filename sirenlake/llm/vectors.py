"""Column expressions on embedding vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, forall, lit, transform, when


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and all its components are finite. Never returns null."""
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component ``x`` to the integer ``floor(scale * x)``; null unless the vector :func:`is_finite`."""
    return when(
        is_finite(vector), transform(vector, lambda x: floor(x.cast("double") * scale))
    )
