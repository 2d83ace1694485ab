"""A city's paginated JSON feed, live or recorded.

Both are represented as a DataFrame of pages: ``page_id``, ``status_code`` (null if no response) and ``body``.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from http import HTTPStatus
from http.client import HTTPException
from typing import Protocol
from urllib import request
from urllib.error import HTTPError
from urllib.parse import urlencode

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from sirenlake.cities import City, FieldFilter, by_city
from sirenlake.schemas import FEED_PAGES
from sirenlake.session import ensure_parallelism
from sirenlake.sources import bodies
from sirenlake.sources.inputs import read_input

PAGE_SIZE = 1000

NO_ANSWER = "no_answer"
HTTP_ERROR = "http_error"

FeedResponse = tuple[int | None, str | None]


class FeedError(RuntimeError):
    """Raised when a feed fails to return the data a job requires."""


class PagedFeed(Protocol):
    """A feed that filters its records and then paginates them, with pages numbered from 1."""

    @property
    def identity(self) -> str:
        """An identifier that two feeds share only if they return the same records in the same order."""

    def after(self, n_records: int) -> PagedFeed:
        """Return a feed that skips the first ``n_records`` records and restarts page numbering at 1."""

    def page_count(self) -> int:
        """Return the current number of pages."""

    def fetch(self, page_ids: DataFrame) -> DataFrame:
        """Fetch one page for each ``page_id``."""


def http_get(url: str, timeout_seconds: float = 60) -> FeedResponse:
    """Send a GET request and return its status code and body; both are ``None`` if there is no response."""
    try:
        with request.urlopen(url, timeout=timeout_seconds) as response:
            return response.status, response.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class HttpFeed:
    """An open-data endpoint that supports ``$where``, ``$order``, ``$limit`` and ``$offset``.

    Pages are requested on the executors, using at most ``connections`` connections. Every action on the
    fetched pages repeats the requests, so materialize them before reusing them.
    """

    url: str
    where: FieldFilter
    page_size: int = PAGE_SIZE
    connections: int = 8
    attempts: int = 3
    backoff_seconds: float = 2.0
    transport: Callable[[str], FeedResponse] = http_get
    skipped: int = 0

    @property
    def identity(self) -> str:
        return self._url({})

    def after(self, n_records: int) -> HttpFeed:
        return replace(self, skipped=self.skipped + n_records)

    def page_count(self) -> int:
        status, body = self._get({"$select": "count(*) AS n"})
        if status != HTTPStatus.OK:
            raise FeedError(
                f"{self.url} answered the record count with status {status}"
            )
        return -(
            -max(0, int(json.loads(body)[0]["n"]) - self.skipped) // self.page_size
        )

    def fetch(self, page_ids: DataFrame) -> DataFrame:
        requests = page_ids.select("page_id").repartition(self.connections, "page_id")
        return requests.mapInArrow(
            self._download, "page_id bigint, status_code int, body string"
        )

    def _download(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"page_id": pa.int64(), "status_code": pa.int32(), "body": pa.string()}
        )
        for batch in batches:
            for page_id in batch["page_id"].to_pylist():
                offset = self.skipped + (page_id - 1) * self.page_size
                status, body = self._get(
                    {"$order": ":id", "$limit": self.page_size, "$offset": offset}
                )
                yield pa.record_batch([[page_id], [status], [body]], schema=schema)

    def _url(self, parameters: dict[str, str | int]) -> str:
        return f"{self.url}?{urlencode({**self.where.parameters(), **parameters})}"

    def _get(self, parameters: dict[str, str | int]) -> FeedResponse:
        for attempt in range(self.attempts):
            time.sleep(attempt * self.backoff_seconds)
            status, body = self.transport(self._url(parameters))
            if not _is_transient(status):
                break
        return status, body


def _is_transient(status: int | None) -> bool:
    return (
        status is None
        or status == HTTPStatus.TOO_MANY_REQUESTS
        or status >= HTTPStatus.INTERNAL_SERVER_ERROR
    )


def page_range(spark: SparkSession, first: int, last: int) -> DataFrame:
    """Return the ``page_id`` values from ``first`` to ``last``, inclusive."""
    return spark.range(first, last + 1).toDF("page_id")


def read_recorded_pages(spark: SparkSession, data_dir: str, city: City) -> DataFrame:
    """Read the city's recorded responses from ``feed_pages``."""
    return ensure_parallelism(
        read_input(spark, data_dir, FEED_PAGES)
        .where(col("city") == city.name)
        .drop("city")
    )


def validate_pages(
    pages: DataFrame,
    city: City | None,
    fields: Sequence[str] = ("incident_number",),
    as_written: bool = True,
) -> DataFrame:
    """Decode pages and set ``status`` to the request error, if any, or else the body's decode status.

    If ``city`` is ``None``, each page is validated against the rules of the city in its ``city`` column.
    ``as_written`` is passed to :func:`sirenlake.sources.bodies.decode`.
    """
    code = col("status_code")
    succeeded = (
        city.is_success(code)
        if city
        else by_city(lambda page_city: page_city.is_success(code))
    )
    status = (
        when(code.isNull(), NO_ANSWER)
        .when(~succeeded, HTTP_ERROR)
        .otherwise(col("status"))
    )
    decoded = bodies.decode(
        pages, bodies.record_schema(fields), nested=False, as_written=as_written
    )
    return decoded.withColumn("status", status)


def get_failed_pages(validated_pages: DataFrame) -> DataFrame:
    """Return the pages that failed validation, with the failure reason in ``status``."""
    return validated_pages.where(~bodies.is_readable()).select(
        "page_id", "status_code", "status"
    )
