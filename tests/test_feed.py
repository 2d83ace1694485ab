"""Tests for the paginated feed, using a fake transport instead of the network."""

import json
from dataclasses import replace
from io import BytesIO
from pathlib import Path
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark.sql import DataFrameWriter

from sirenlake.cities import LA, NYC
from sirenlake.plans.fetch import backfill, read_backfilled_records
from sirenlake.sources import feed
from sirenlake.sources.archive import Archive
from tests.comparison import count_spark_jobs, get_physical_plan, rows
from tests.made_up import make_nyc_record, write_files

URL = "https://feed.invalid/records.json"


def make_fake_feed(
    records: list[dict], log_dir: Path, down_at_offset: int | None = None
) -> feed.HttpFeed:
    """Build a feed that serves two records per page and logs each requested offset as a file in ``log_dir``."""
    log_dir.mkdir()

    def transport(url):
        query = dict(parse_qsl(urlsplit(url).query))
        matches = [
            row
            for row in records
            if all(row[key] == value for key, value in query.items() if key[0] != "$")
        ]
        if "$select" in query:
            return 200, json.dumps([{"n": str(len(matches))}])
        offset = int(query["$offset"])
        (log_dir / str(offset)).touch()
        return (
            (503, None)
            if offset == down_at_offset
            else (200, json.dumps(matches[offset:][: int(query["$limit"])]))
        )

    return feed.HttpFeed(
        URL,
        NYC.feed_filter,
        page_size=2,
        connections=2,
        backoff_seconds=0,
        transport=transport,
    )


def test_backfill_raises_on_failed_page_and_resumes_from_it(spark, tmp_path):
    fires = [make_nyc_record(incident_number=str(number)) for number in range(39)]
    records = [make_nyc_record(incident_classification_group="Medical Calls"), *fires]
    archive = Archive(spark, NYC, str(tmp_path / "archive"))
    with pytest.raises(feed.FeedError, match=r"first page 10 \(http_error\)"):
        backfill(
            make_fake_feed(records, tmp_path / "first", down_at_offset=18), archive
        )

    backfill(make_fake_feed(records, tmp_path / "second"), archive)
    backfill(make_fake_feed(records, tmp_path / "third"), archive)
    assert [
        len(list((tmp_path / run).iterdir())) for run in ("first", "second", "third")
    ] == [20, 11, 0]
    archived_df = read_backfilled_records(archive, ["incident_number"])
    assert rows(archived_df) == [(n // 2 + 1, n % 2 + 1, str(n)) for n in range(39)]


def test_backfill_keeps_completed_steps_and_stops_at_failed_step(spark, tmp_path):
    fires = [make_nyc_record()] * 40
    archive = Archive(spark, NYC, str(tmp_path / "archive"))
    with pytest.raises(feed.FeedError):
        backfill(
            make_fake_feed(fires, tmp_path / "first", down_at_offset=18),
            archive,
            pages_per_step=4,
        )
    assert (
        len(list((tmp_path / "first").iterdir())),
        read_backfilled_records(archive).count(),
    ) == (12, 18)
    backfill(make_fake_feed(fires, tmp_path / "second"), archive, pages_per_step=8)
    assert read_backfilled_records(archive).count() == 40


@pytest.mark.parametrize("city", [NYC, LA], ids=lambda city: city.name)
def test_rerunning_completed_backfill_fetches_only_new_records(spark, tmp_path, city):
    fires = [make_nyc_record(incident_number=str(number)) for number in range(8)]
    archive = Archive(spark, city, str(tmp_path / "archive"))
    backfill(make_fake_feed(fires[:3], tmp_path / "first"), archive)
    backfill(make_fake_feed(fires, tmp_path / "second"), archive)
    assert sorted(path.name for path in (tmp_path / "second").iterdir()) == [
        "3",
        "5",
        "7",
    ]
    assert rows(archive.read()[0], "seq", "incident_number") == [
        (number, str(number)) for number in range(8)
    ]


def test_backfill_avoids_redundant_shuffles_and_jobs(spark, tmp_path, monkeypatch):
    def spy_text(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_text(writer, *args, **kwargs)

    plans, original_text = [], DataFrameWriter.text
    monkeypatch.setattr(DataFrameWriter, "text", spy_text)
    archive = Archive(spark, NYC, str(tmp_path / "archive"))
    fires = [make_nyc_record(note="x" * 2**20)] * 10
    n_jobs = count_spark_jobs(
        spark, lambda: backfill(make_fake_feed(fires, tmp_path / "log"), archive)
    )
    assert archive.last_file_id() == 3
    assert len(plans) == 1 and "hashpartitioning" not in plans[0]
    assert (
        n_jobs <= 14
        and count_spark_jobs(spark, lambda: read_backfilled_records(archive).collect())
        <= 9
    )


@pytest.mark.parametrize("city", [NYC, LA], ids=lambda city: city.name)
def test_backfill_keeps_duplicate_and_blank_records_and_counts_all_failed_pages(
    spark, tmp_path, city
):
    def transport(url):
        offset = dict(parse_qsl(urlsplit(url).query)).get("$offset")
        return (200, '[{"n": 14}]') if offset is None else responses[int(offset) // 2]

    # The malformed responses are synthetic test data.
    duplicate_body = '[{"incident_number": 2.50}, {"incident_number": 2.50}]'
    blank_body = '[{"incident_number": null}, {}]'
    responses = [
        (200, duplicate_body),
        (200, blank_body),
        (200, "[]"),
        (200, "[1.0]"),
        (200, blank_body),
        (None, None),
        (200, None),
    ]
    source = feed.HttpFeed(
        URL,
        city.feed_filter,
        page_size=2,
        connections=2,
        backoff_seconds=0,
        transport=transport,
    )
    archive = Archive(spark, city, str(tmp_path / "archive"))
    with pytest.raises(
        feed.FeedError, match=r"3 page\(s\) failed, first page 4 \(wrong_layout\)"
    ):
        backfill(source, archive)
    responses[2] = (503, None)
    with pytest.raises(
        feed.FeedError, match=r"4 page\(s\) failed, first page 1 \(http_error\)"
    ):
        backfill(source, archive)
    assert archive.last_note()["records"] == 4
    assert rows(archive.read()[0], "seq", "incident_number") == [
        (0, "2.50"),
        (1, "2.50"),
        (2, None),
        (3, None),
    ]


def test_backfill_rejects_archive_with_unrelated_files(spark, tmp_path):
    archive = Archive(
        spark, NYC, write_files(tmp_path / "archive", {"1.json": [[make_nyc_record()]]})
    )
    with pytest.raises(FileExistsError):
        backfill(make_fake_feed([make_nyc_record()], tmp_path / "log"), archive)


def test_backfill_cannot_resume_from_different_feed(spark, tmp_path):
    archive = Archive(spark, NYC, str(tmp_path / "archive"))
    original_feed = make_fake_feed([make_nyc_record()], tmp_path / "log")
    backfill(original_feed, archive)
    with pytest.raises(feed.FeedError, match="is a backfill of"):
        backfill(replace(original_feed, where=LA.feed_filter), archive)


def test_transient_failures_are_retried_and_filter_is_sent():
    responses = [(None, None), (429, None), (200, '[{"n": "2001"}]')]
    sent_filters = []

    def transport(url):
        sent_filters.append(dict(parse_qsl(urlsplit(url).query))["$where"])
        return responses.pop(0)

    assert (
        feed.HttpFeed(
            URL, LA.feed_filter, backoff_seconds=0, transport=transport
        ).page_count()
        == 3
    )
    assert sent_filters == ["on_scene_time_gmt IS NOT NULL"] * 3


def test_permanent_failure_is_not_retried():
    responses = [(404, None)]
    with pytest.raises(feed.FeedError, match="404"):
        feed.HttpFeed(
            URL, LA.feed_filter, transport=lambda url: responses.pop()
        ).page_count()


class FakeResponse(BytesIO):
    status = 203


@pytest.mark.parametrize(
    ("outcome", "answer"),
    [
        (FakeResponse('["é"]'.encode()), (203, '["é"]')),
        (HTTPError(URL, 503, "busy", None, None), (503, None)),
        (URLError("unreachable"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_maps_responses_and_errors_to_status_and_body(
    monkeypatch, outcome, answer
):
    def fake_urlopen(url, timeout):
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(feed.request, "urlopen", fake_urlopen)
    assert feed.http_get(URL) == answer
