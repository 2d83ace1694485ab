import json
from functools import partial, update_wrapper

import pyarrow.parquet as pq
import pytest

from sirenlake import cli
from sirenlake.cli import main
from sirenlake.schemas import LA_INCIDENTS, LA_RAW, NYC_INCIDENTS, NYC_RAW
from sirenlake.sources.feed import HttpFeed
from sirenlake.streaming.summaries import LA_PERIOD_MEANS
from tests.comparison import rows
from tests.made_up import (
    write_to_inbox,
    make_la_record,
    make_nyc_record,
    make_raw_rows,
    write_files,
    write_tables,
)


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        main(list(map(str, args)))
        return capsys.readouterr().out

    return run_cli


def test_run_with_custom_category_prints_report_and_charts(run, store, tmp_path):
    records = [
        make_nyc_record(),
        make_nyc_record(
            area="SOUTH", seconds="90", incident_classification_group="Medical Calls"
        ),
    ]
    page = {
        "page_id": 1,
        "city": "NYC",
        "status_code": 200,
        "body": json.dumps(records),
    }
    data_dir = write_tables(tmp_path / "tables", feed_pages=[page])
    report = run(
        "run",
        "--city",
        "nyc",
        "--category",
        "Medical Calls",
        "--data-dir",
        data_dir,
        "--out",
        store.root,
    )
    assert "SOUTH: 1\n" in report and "NORTH" not in report
    assert run("report", "--out", store.root) == report
    assert list(map(json.loads, run("charts", "--out", store.root).splitlines())) == [
        {"chart": "fires_per_area", "labels": ["SOUTH"], "values": [1.0]},
        {"chart": "nyc_response_minutes", "labels": ["00:00 - 01:59"], "values": [1.5]},
    ]


def test_salvaged_records_can_be_compacted_packed_and_loaded(run, store, tmp_path):
    # The file is intentionally truncated.
    corrupt_dir = write_files(
        tmp_path / "damaged", {"1.json": json.dumps([make_la_record()] * 3)[:-9]}
    )
    assert (
        run("salvage", "la", "--archive", corrupt_dir, "--to", tmp_path / "saved")
        == "recovered 2 records\n"
    )
    run(
        "compact",
        "la",
        "--archive",
        tmp_path / "saved",
        "--to",
        tmp_path / "even",
        "--records-per-file",
        1,
    )
    run("pack", "la", "--archive", tmp_path / "even", "--to", tmp_path / "la.parquet")
    assert "08:00 - 09:59: 5.50 minutes" in run(
        "append-la", "--archive", tmp_path / "la.parquet", "--out", store.root
    )


def test_run_reports_failed_page_and_reject_counts(spark, store, tmp_path, capsys):
    responses = [(503, None), (200, json.dumps([make_la_record(created="noon")] * 2))]
    pages = [
        {"page_id": code, "city": "LA", "status_code": code, "body": body}
        for code, body in responses
    ]
    main(
        [
            "run",
            "--city",
            "la",
            "--data-dir",
            write_tables(tmp_path, feed_pages=pages),
            "--out",
            store.root,
        ]
    )
    assert capsys.readouterr().err.splitlines() == [
        "set aside 1 in la_failed_pages",
        "set aside 2 in la_rejects",
    ]


def test_delivery_merge_is_idempotent(run, store, tmp_path):
    nyc_inbox = write_to_inbox(
        tmp_path / "nyc", NYC_RAW, make_raw_rows([make_nyc_record()])
    )
    la_inbox = write_to_inbox(
        tmp_path / "la", LA_RAW, make_raw_rows([make_la_record()])
    )
    for _ in range(2):
        run("merge-nyc", "incidents", "--delivery", nyc_inbox, "--out", store.root)
        run("merge-la", "--delivery", la_inbox, "--out", store.root)
    assert store.read(NYC_INCIDENTS).count() == store.read(LA_INCIDENTS).count() == 1

    write_to_inbox(
        tmp_path / "nyc", NYC_RAW, make_raw_rows([make_nyc_record(), make_nyc_record()])
    )
    inbox_copy = write_to_inbox(
        tmp_path / "copy",
        NYC_RAW,
        make_raw_rows([make_nyc_record(), make_nyc_record()]),
    )
    for delivery in (nyc_inbox, inbox_copy):
        run("merge-nyc", "incidents", "--delivery", delivery, "--out", store.root)
        assert rows(store.read(NYC_INCIDENTS), "incident_id", "seq") == [(1, 0), (2, 1)]


def test_run_fetches_all_pages_by_default(run, store, monkeypatch):
    def transport(url):
        return 200, json.dumps([{"n": "3"}] if "count" in url else [record])

    record = make_la_record()
    monkeypatch.setattr(
        cli,
        "HttpFeed",
        update_wrapper(partial(HttpFeed, page_size=1, transport=transport), HttpFeed),
    )
    run(
        "run",
        "--city",
        "la",
        "--la-url",
        "https://feed.invalid/la.json",
        "--out",
        store.root,
    )
    assert store.read(LA_INCIDENTS).count() == 3


def test_single_file_can_be_split_loaded_repaired_and_charted(run, store, tmp_path):
    write_files(
        tmp_path,
        {
            "all.json": [
                [make_nyc_record(area="North")],
                [make_nyc_record(), make_nyc_record()],
            ]
        },
    )
    run(
        "split", "nyc", "--archive", tmp_path / "all.json", "--to", tmp_path / "archive"
    )
    run("refresh-nyc", "--archive", tmp_path / "archive", "--out", store.root)
    run("saved-charts", store.root, "--save", tmp_path / "points")
    assert sorted(pq.read_table(tmp_path / "points")["label"].to_pylist()) == [
        "00:00 - 01:59",
        "NORTH",
        "North",
    ]
    run("repair-nyc", "--out", store.root)
    assert '"labels": ["North"], "values": [3.0]' in run("charts", "--out", store.root)


def test_stream_processes_available_data_and_stops(run, store, tmp_path):
    run(
        "stream",
        "la-means",
        "--inbox",
        write_to_inbox(tmp_path / "la", LA_RAW, make_raw_rows([make_la_record()])),
        "--out",
        store.root,
    )
    assert rows(store.read(LA_PERIOD_MEANS)) == [("08:00 - 09:59", 1, 5.5)]
    assert list(json.loads(run("status", "--out", store.root))["tables"]) == [
        "la_period_means"
    ]
    assert "08:00 - 09:59" in run("table", "la_period_means", "--out", store.root)


def test_queries_are_listed_shown_and_saved(run, tmp_path):
    query_args = (
        "query",
        "avg_response_by_period",
        "--data-dir",
        write_tables(tmp_path, nyc_raw=make_raw_rows([make_nyc_record()])),
    )
    assert "avg_response_by_period " in run("list")
    assert "00:00 - 01:59" in run(*query_args)
    run(*query_args, "--save", tmp_path / "result")
    assert pq.read_table(tmp_path / "result")["avg_response_minutes"].to_pylist() == [
        3.45
    ]


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["refresh-nyc", "--archive", "no-such-folder"], "does not exist"),
        (["run"], "no feed for nyc"),
        (["table", "areas"], "holds no table"),
        (["report"], "holds no report"),
        (["stream", "comparison", "--inbox", "nyc"], "needs --la-inbox"),
    ],
)
def test_invalid_usage_exits_with_error_message(run, store, arguments, message):
    with pytest.raises(SystemExit, match=message):
        run(*arguments, "--out", store.root)
