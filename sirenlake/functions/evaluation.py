"""Helpers to avoid re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that downstream filters reuse its result.

    Predicate pushdown inlines a column's expression into every filter on it, which would re-parse the same
    text for each reference. The optimizer never pushes such a filter through a generator.
    """
    return explode(array(expr))
