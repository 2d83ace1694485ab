"""Per-city feed configuration: record fields, feed filter and archive layout."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when


@dataclass(frozen=True)
class Equals:
    """Filter for records whose ``field`` equals ``value``."""

    field: str
    value: str

    def condition(self) -> Column:
        return col(self.field) == self.value

    def parameters(self) -> dict[str, str]:
        """Return the request parameters that apply this filter server-side."""
        return {self.field: self.value}


@dataclass(frozen=True)
class NotNull:
    """Filter for records whose ``field`` is not null; empty strings pass."""

    field: str

    def condition(self) -> Column:
        return col(self.field).isNotNull()

    def parameters(self) -> dict[str, str]:
        """Return the request parameters that apply this filter server-side."""
        return {"$where": f"{self.field} IS NOT NULL"}


FieldFilter = Equals | NotNull


@dataclass(frozen=True)
class City:
    """Configuration for one city's feed.

    Attributes:
        name: The label used in results and report headers.
        fields: The declared record fields. All are read as strings.
        load_fields: The fields parsed during a load; the others remain only in the archive.
        start_field: The field that holds the response start time.
        response_field: The field that holds the response duration or arrival time.
        reports_duration: Whether ``response_field`` holds a duration in seconds rather than an arrival time.
        feed_filter: The filter that the city's jobs apply when requesting records.
        valid_flag: The condition that marks a response time as valid, if the feed has one.
        nested: Whether an archive file is an array of API responses rather than an array of records.
        is_success: Predicate that identifies successful HTTP status codes.
    """

    name: str
    fields: tuple[str, ...]
    load_fields: tuple[str, ...]
    start_field: str
    response_field: str
    reports_duration: bool
    feed_filter: FieldFilter
    valid_flag: Equals | None
    nested: bool
    is_success: Callable[[Column], Column]

    @property
    def code(self) -> str:
        """The lowercase city code used in table, column and directory names."""
        return self.name.lower()


# Field names in the feeds' JSON records.
_NYC_LOAD_FIELDS = (
    "incident_classification_group",
    "valid_incident_rspns_time_indc",
    "first_activation_datetime",
    "incident_response_seconds_qy",
    "incident_borough",
    "incident_number",
)
_NYC_OTHER_FIELDS = (
    "incident_datetime",
    "first_on_scene_datetime",
    "incident_classification",
    "alarm_box_number",
    "alarm_box_location",
)
_LA_LOAD_FIELDS = ("incident_number", "incident_creation_time_gmt", "on_scene_time_gmt")
_LA_OTHER_FIELDS = ("first_in_district", "unit_type")

NYC = City(
    name="NYC",
    fields=_NYC_LOAD_FIELDS + _NYC_OTHER_FIELDS,
    load_fields=_NYC_LOAD_FIELDS,
    start_field="first_activation_datetime",
    response_field="incident_response_seconds_qy",
    reports_duration=True,
    feed_filter=Equals("incident_classification_group", "Structural Fires"),
    valid_flag=Equals("valid_incident_rspns_time_indc", "Y"),
    nested=True,
    is_success=lambda status: status == 200,
)

LA = City(
    name="LA",
    fields=_LA_LOAD_FIELDS + _LA_OTHER_FIELDS,
    load_fields=_LA_LOAD_FIELDS,
    start_field="incident_creation_time_gmt",
    response_field="on_scene_time_gmt",
    reports_duration=False,
    feed_filter=NotNull("on_scene_time_gmt"),
    valid_flag=None,
    nested=False,
    is_success=lambda status: ~status.between(400, 599),
)

CITIES = (NYC, LA)


def by_city(expr_fn: Callable[[City], Column]) -> Column:
    """Select the expression for the city in each row's ``city`` column, or null for an unknown city."""
    return when(col("city") == NYC.name, expr_fn(NYC)).when(
        col("city") == LA.name, expr_fn(LA)
    )
