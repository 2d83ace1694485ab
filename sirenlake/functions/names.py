"""Name normalization for matching spelling variants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import collate, regexp_replace


def normalize_name(name: Column) -> Column:
    """Return a grouping key that ignores case, accents, Unicode normalization form and whitespace."""
    return collate(regexp_replace(name, r"\p{IsWhite_Space}", ""), "UNICODE_CI_AI")
