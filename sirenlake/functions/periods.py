"""Bucket times into periods of the day, such as ``02:00 - 03:59``, regardless of date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

PERIOD_HOURS = 2
UNKNOWN = "Unknown"


def _period_bounds(hours: int) -> list[tuple[str, str]]:
    if hours < 1 or 24 % hours:
        raise ValueError(f"periods of {hours} hours do not divide the day")
    return [
        (f"{start:02d}:00", f"{start + hours - 1:02d}:59")
        for start in range(0, 24, hours)
    ]


def period_labels(hours: int = PERIOD_HOURS) -> list[str]:
    """Return the period labels for one day, starting at midnight."""
    return [f"{start} - {end}" for start, end in _period_bounds(hours)]


def period(column: str = "time_hhmm", hours: int = PERIOD_HOURS) -> Column:
    """Return the label of the period that contains the time in ``column``, or ``Unknown``.

    Stored times are unvalidated strings and are compared lexicographically: ``00:75`` falls in the first
    two-hour period, while ``9:30``, ``24:00`` and null match no period.
    """
    when_clauses = " ".join(
        f"WHEN `{column}` <= '{end}' AND `{column}` >= '{start}' THEN '{label}'"
        for (start, end), label in zip(_period_bounds(hours), period_labels(hours))
    )
    return expr(f"CASE {when_clauses} ELSE '{UNKNOWN}' END").alias("period")


def shifted_labels(offset_hours: int) -> dict[str, str]:
    """Map each period's label to the one ``offset_hours`` later, wrapping around midnight."""
    offset_periods, remainder = divmod(offset_hours, PERIOD_HOURS)
    if remainder:
        raise ValueError(f"{offset_hours} hours is not a whole number of periods")
    labels = period_labels()
    return {
        label: labels[(index + offset_periods) % len(labels)]
        for index, label in enumerate(labels)
    }
