"""Tests for audits and analytics on small synthetic inputs with hand-computed expected results."""

import json

from sirenlake.analytics.calls import waiting_calls_peak
from sirenlake.cities import LA, NYC
from sirenlake.quality.feeds import record_corrections, reject_rows
from sirenlake.quality.storage import la_reappended_rows
from sirenlake.schemas import failed_pages_table, rejects_table
from sirenlake.sources.scans import feed_scan
from tests.comparison import rows
from tests.made_up import (
    make_la_record,
    make_nyc_record,
    make_raw_rows,
    make_incident,
    write_tables,
)


def make_call_record(
    incident_number: str | None, called_at: str, arrived_at: str, area: str = "NORTH"
) -> dict:
    timestamps = {
        "incident_datetime": f"2024-01-{called_at}:00.000",
        "first_on_scene_datetime": f"2024-01-{arrived_at}:00.000",
    }
    return make_nyc_record(area=area, incident_number=incident_number) | timestamps


def test_waiting_calls_deduplicates_refetched_calls_keeping_latest_record(
    spark, tmp_path
):
    records = [
        make_call_record("A", "01T10:00", "01T10:09", "SOUTH"),
        *[make_call_record("A", "01T10:00", "01T10:05")] * 2,
    ]
    records += [
        make_call_record(None, "01T11:00", "01T11:05", "EAST"),
        make_call_record("", "01T11:01", "01T11:05", "EAST"),
    ] * 2
    assert rows(
        waiting_calls_peak(
            spark, write_tables(tmp_path, nyc_raw=make_raw_rows(records))
        )
    ) == [
        ("EAST", "2024-01-01T11:01:00.000", 4),
        ("NORTH", "2024-01-01T10:00:00.000", 1),
    ]


def test_waiting_calls_carry_over_midnight_and_exclude_multi_day_waits(spark, tmp_path):
    records = [
        make_call_record(str(minute), f"01T23:5{minute}", "02T00:05")
        for minute in range(3)
    ]
    records += [
        make_call_record("morning", "02T09:00", "02T09:04"),
        make_call_record("wrong date", "01T08:00", "09T08:04"),
    ]
    records += [make_call_record("on the stroke", "02T23:59", "03T00:00")]
    assert rows(
        waiting_calls_peak(
            spark, write_tables(tmp_path, nyc_raw=make_raw_rows(records))
        )
    ) == [
        ("NORTH", "2024-01-01T23:52:00.000", 3),
        ("NORTH", "2024-01-02T00:00:00.000", 3),
    ]


def test_record_corrections_detects_changes_in_every_non_key_field(spark, tmp_path):
    fields = sorted(set(NYC.fields) - {"incident_number"})
    originals = [
        {**dict.fromkeys(fields, "old"), "incident_number": field} for field in fields
    ]
    updates = [{**record, record["incident_number"]: None} for record in originals]
    corrections_df = record_corrections(
        spark, write_tables(tmp_path, nyc_raw=make_raw_rows(originals + updates))
    )
    assert len(fields) == 10
    assert rows(corrections_df) == [
        (field, seq, field, "old", None) for seq, field in enumerate(fields, 10)
    ]


def test_reappended_rows_are_detected_across_id_gaps(spark, tmp_path):
    minutes_by_id = {
        2: "1",
        5: "2",
        90: "3",
        91: "4",
        200: "9",
        2**40: "2",
        2**41: "3",
        2**42: "4",
        2**43: "1",
        2**44: "2",
    }
    tables = write_tables(
        tmp_path, la_history=[make_incident(*pair) for pair in minutes_by_id.items()]
    )
    assert rows(la_reappended_rows(spark, tables)) == [
        (2**40, 5),
        (2**41, 90),
        (2**42, 91),
    ]


def test_feed_scan_records_failed_pages(spark, store, tmp_path):
    responses = [
        ("NYC", 203, "[]"),
        ("NYC", None, None),
        ("NYC", 200, "[]"),
        ("LA", 203, "[{"),
        ("LA", 200, "{}"),
    ]
    pages = [
        dict(zip(("page_id", "city", "status_code", "body"), (page_id, *response)))
        for page_id, response in enumerate(responses)
    ]
    feed_scan(spark, write_tables(tmp_path / "tables", feed_pages=pages), store.root)
    assert rows(store.read(failed_pages_table(NYC))) == [
        (0, 203, "http_error"),
        (1, None, "no_answer"),
    ]
    assert rows(store.read(failed_pages_table(LA))) == [
        (3, 203, "undecodable"),
        (4, 200, "wrong_layout"),
    ]


def test_quarantine_stores_raw_fields_of_rejected_rows(spark, store, tmp_path):
    invalid_nyc = make_nyc_record(seconds="n/a", alarm_box_location='"A" & B\n')
    invalid_la = make_la_record("25:00:00.0", unit_type="E")
    tables = write_tables(
        tmp_path / "tables",
        nyc_raw=make_raw_rows([make_nyc_record(), invalid_nyc]),
        la_raw=make_raw_rows([invalid_la]),
    )
    reject_rows(spark, tables, store.root)
    for city, expected in (
        (NYC, (1, "bad_number", invalid_nyc)),
        (LA, (0, "bad_time", invalid_la)),
    ):
        ((seq, reason, record),) = rows(store.read(rejects_table(city)))
        assert (seq, reason, json.loads(record)) == (
            *expected[:2],
            {"batch_no": 1, **expected[2]},
        )
