"""Tests for the streaming jobs, restarting them after each input batch."""

import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from sirenlake.schemas import AREAS, LA_RAW, NYC_RAW
from sirenlake.sources.store import Transaction
from sirenlake.streaming import bursts, corrections, ingest, summaries
from sirenlake.streaming.runner import TriggerOptions
from tests.comparison import rows
from tests.made_up import (
    write_to_inbox,
    make_la_record,
    make_nyc_record,
    make_df,
    make_raw_rows,
    write_files,
)


@pytest.mark.parametrize(
    "after_commit",
    [False, True],
    ids=["stop before the commit", "stop after the commit"],
)
def test_interrupted_batch_is_counted_exactly_once(
    store, tmp_path, monkeypatch, after_commit
):
    original_commit = Transaction.commit

    def failing_commit(transaction):
        if after_commit:
            original_commit(transaction)
        raise RuntimeError("stopped on purpose")

    def run_batch(minutes):
        inbox = write_to_inbox(
            tmp_path / "inbox",
            LA_RAW,
            make_raw_rows([make_la_record("8:0:0.0", f"8:{minutes}:0.0")]),
        )
        summaries.start_la_period_means(inbox, store).awaitTermination()

    run_batch(1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Transaction, "commit", failing_commit)
        run_batch(2)
    run_batch(9)
    assert rows(store.read(summaries.LA_PERIOD_MEANS)) == [("08:00 - 09:59", 3, 4.0)]


def test_deduplicates_within_batch_and_across_restarts(store, tmp_path):
    first = make_la_record(unit_type=None)
    second = make_la_record(unit_type="")
    third = make_la_record(None, None)
    for records in ([first, first], [second, first], [third, second, first]):
        ingest.start_distinct_records(
            write_to_inbox(tmp_path / "inbox", LA_RAW, make_raw_rows(records)), store
        ).awaitTermination()
    assert rows(
        store.read(ingest.DISTINCT_RECORDS), "on_scene_time_gmt", "unit_type"
    ) == [
        (None, None),
        ("08:20:40.500", None),
        ("08:20:40.500", ""),
    ]


def test_period_means_update_while_stream_is_running(store, tmp_path):
    inbox = write_to_inbox(
        tmp_path / "inbox",
        LA_RAW,
        make_raw_rows([make_la_record("8:0:0.0", "8:4:0.0"), make_la_record(None)]),
    )
    query = summaries.start_la_period_means(
        inbox, store, TriggerOptions(interval="100 milliseconds")
    )
    try:
        query.processAllAvailable()
        assert rows(store.read(summaries.LA_PERIOD_MEANS)) == [
            ("08:00 - 09:59", 1, 4.0)
        ]
        write_to_inbox(
            tmp_path / "staging",
            LA_RAW,
            make_raw_rows([make_la_record("9:0:0.0", "9:7:0.0")]),
        )
        (tmp_path / "staging" / "0.parquet").rename(tmp_path / "inbox" / "1.parquet")
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(store.read(summaries.LA_PERIOD_MEANS)) == [("08:00 - 09:59", 2, 5.5)]


def test_file_with_old_modification_time_is_processed(store, tmp_path):
    for batch_index in range(2):
        inbox = write_to_inbox(
            tmp_path / "inbox", LA_RAW, make_raw_rows([make_la_record()])
        )
        if batch_index:
            last_year = (datetime.now() - timedelta(days=365)).timestamp()
            os.utime(tmp_path / "inbox" / "1.parquet", (last_year, last_year))
        summaries.start_la_period_means(inbox, store).awaitTermination()
    assert rows(store.read(summaries.LA_PERIOD_MEANS), "num_responses") == [(2,)]


def test_city_comparison_updates_when_one_source_is_idle(store, tmp_path):
    def run_comparison():
        summaries.start_city_comparison(
            str(tmp_path / "nyc"), str(tmp_path / "la"), store
        ).awaitTermination()
        return rows(store.read(summaries.CITY_COMPARISON))

    (tmp_path / "la").mkdir()
    write_to_inbox(
        tmp_path / "nyc",
        NYC_RAW,
        make_raw_rows([make_nyc_record("2024-01-01T23:00:00.000", "180")]),
    )
    assert run_comparison() == [("22:00 - 23:59", 3.0, None, None)]
    write_to_inbox(
        tmp_path / "la",
        LA_RAW,
        make_raw_rows([make_la_record("23:58:00.000", "00:03:00.000")]),
    )
    assert run_comparison() == [("22:00 - 23:59", 3.0, 5.0, -2.0)]


def test_area_counts_include_unmatched_areas_and_process_backlog_in_batches(
    spark, store, tmp_path
):
    areas_df = make_df(
        spark, AREAS, [{"area_id": 9, "area": "NORTH"}, {"area_id": 2, "area": "NORTH"}]
    )
    write_to_inbox(
        tmp_path / "inbox",
        NYC_RAW,
        make_raw_rows(
            [
                make_nyc_record(),
                make_nyc_record(seconds="n/a", area="north"),
                make_nyc_record(area=None),
            ]
        ),
    )
    inbox = write_to_inbox(
        tmp_path / "inbox", NYC_RAW, make_raw_rows([make_nyc_record()])
    )
    summaries.start_area_counts(
        inbox, areas_df, store, TriggerOptions(max_bytes_per_batch=1)
    ).awaitTermination()
    assert rows(store.read(summaries.AREA_COUNTS)) == [
        ("NORTH", 2, 2),
        ("north", None, 0),
    ]
    assert store.snapshot().version == 2


def test_fire_arriving_years_late_updates_its_window(store, tmp_path):
    batches = [
        [
            make_nyc_record("2020-03-08T02:30:00.000", "60"),
            make_nyc_record("2024-01-01T00:00:00.000", "60"),
        ],
        [
            make_nyc_record("2020-03-08T03:59:59.000", "180"),
            make_nyc_record("2020-02-30T01:00:00.000"),
            make_nyc_record("2020-03-08T02:75:00.000"),
        ],
    ]
    for records in batches:
        summaries.start_dated_windows(
            write_to_inbox(tmp_path / "inbox", NYC_RAW, make_raw_rows(records)), store
        ).awaitTermination()
    assert rows(store.read(summaries.DATED_WINDOWS).drop("total_minutes")) == [
        ("2020-03-08", "02:00 - 03:59", 2, 2.0, 3.0),
        ("2024-01-01", "00:00 - 01:59", 1, 1.0, 1.0),
    ]
    assert rows(store.read(summaries.UNDATED_FIRES), "seq") == [(1,), (2,)]


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0)])
def test_corrections_insert_update_regroup_and_retract_fires(store, tmp_path, order):
    original_records = {
        "changed": make_nyc_record(seconds="60"),
        "moved": make_nyc_record(area="WEST"),
        "gone": make_nyc_record(),
        "added": make_nyc_record(at=None),
    }
    original_records[""] = make_nyc_record()
    corrected_records = {
        "changed": make_nyc_record(seconds="120"),
        "moved": make_nyc_record("2024-01-04T09:00:00.000", "30", area=None),
        "gone": make_nyc_record(valid_incident_rspns_time_indc=None),
        "added": make_nyc_record(seconds="240"),
        None: make_nyc_record(),
    }
    for batch_index in order:
        records = [
            {**record, "incident_number": number}
            for number, record in (original_records, corrected_records)[
                batch_index
            ].items()
        ]
        inbox = write_to_inbox(
            tmp_path / "inbox",
            NYC_RAW,
            make_raw_rows(records, first_seq=10 * batch_index),
        )
        corrections.start_corrected_summary(inbox, store).awaitTermination()
    summary_df = store.read(corrections.CORRECTED_SUMMARY).drop("total_minutes")
    assert rows(summary_df) == [
        (None, "08:00 - 09:59", 1, 0.5),
        ("NORTH", "00:00 - 01:59", 2, 3.0),
    ]
    assert rows(store.read(corrections.UNCOUNTED_RECORDS), "seq") == [(4,), (14,)]


def test_corrections_read_each_batch_once(store, tmp_path):
    records = [
        make_nyc_record(incident_number="1"),
        make_nyc_record(at=None, incident_number="2"),
        make_nyc_record(incident_number=None),
    ]
    for first_seq in (0, 10):
        inbox = write_to_inbox(
            tmp_path / "inbox", NYC_RAW, make_raw_rows(records, first_seq=first_seq)
        )
        query = corrections.start_corrected_summary(inbox, store)
        query.awaitTermination()
        assert sum(progress.numInputRows for progress in query.recentProgress) == len(
            records
        )


def test_corrections_handle_duplicate_blank_and_malformed_records(
    spark, store, tmp_path
):
    # The malformed values are synthetic test data.
    missing_key_rows = make_raw_rows(
        [
            make_nyc_record(incident_number=None),
            make_nyc_record(incident_number=""),
            dict.fromkeys(make_nyc_record()),
        ]
    )
    tied_records = [
        make_nyc_record(seconds="60", incident_number="tied"),
        make_nyc_record(seconds="120", incident_number="tied"),
    ]
    tied_records += [make_nyc_record(at=None, incident_number="tied")]
    malformed_records = [
        make_nyc_record(seconds=value, incident_number=value)
        for value in ("nan", "inf", "1e300", " ")
    ]
    records = 2 * missing_key_rows + [
        row for record in tied_records for row in make_raw_rows([record], first_seq=5)
    ]
    records += make_raw_rows(
        [
            *malformed_records,
            make_nyc_record("T", "30", area=None, incident_number="timeless"),
        ],
        first_seq=10,
    )
    for batch in ([], records, records):
        corrections.start_corrected_summary(
            write_to_inbox(tmp_path / "inbox", NYC_RAW, batch), store
        ).awaitTermination()
    summary_df = store.read(corrections.CORRECTED_SUMMARY).drop("total_minutes")
    assert rows(summary_df) == [
        (None, "Unknown", 1, 0.5),
        ("NORTH", "00:00 - 01:59", 1, 2.0),
    ]
    assert rows(store.read(corrections.UNCOUNTED_RECORDS)) == rows(
        make_df(spark, NYC_RAW, missing_key_rows)
    )
    invalid_df = store.read(corrections.CURRENT_FIRES).where("period IS NULL")
    assert rows(invalid_df, "seq", "area", "response_minutes") == [
        (seq, None, None) for seq in range(10, 14)
    ]


def test_archive_files_are_ingested_once_in_any_order(store, tmp_path):
    # Files 8 and 2 are intentionally corrupt.
    first_batch = {
        "7.json": [[make_nyc_record(at=None)], [make_nyc_record(seconds=90)]],
        "8.json": "",
    }
    batches = [first_batch, {"1.json": [[make_nyc_record()]], "2.json": "{}"}, {}]
    for files in batches:
        ingest.start_archive_ingest(
            write_files(tmp_path / "archive", files), store
        ).awaitTermination()
    assert rows(store.read(ingest.INGESTED_FIRES), "file_id", "record_no") == [
        (1, 1),
        (7, 2),
    ]
    assert rows(store.read(ingest.INGEST_REJECTS).drop("record")) == [
        (7, 1, "missing_field")
    ]
    assert rows(store.read(ingest.UNREADABLE_FILES)) == [
        (2, "wrong_layout"),
        (8, "undecodable"),
    ]


def test_bursts_are_independent_of_arrival_order(store, tmp_path):
    def format_timestamp(event_time: datetime) -> str:
        return event_time.isoformat(timespec="milliseconds")

    rng = random.Random(3)
    midnight = datetime(2024, 3, 10)
    calls = [
        (
            rng.choice("AB"),
            midnight
            + timedelta(
                minutes=15 * rng.randrange(-60, 60), milliseconds=rng.randrange(2)
            ),
        )
        for _ in range(200)
    ]
    for start in range(0, len(calls), 50):
        records = [
            make_nyc_record(format_timestamp(event_time), alarm_box_number=box)
            for box, event_time in calls[start : start + 50]
        ]
        bursts.start_alarm_box_bursts(
            write_to_inbox(tmp_path / "inbox", NYC_RAW, make_raw_rows(records)), store
        ).awaitTermination()

    sessions = []
    for box, event_time in sorted(calls):
        if (
            sessions
            and sessions[-1][0] == box
            and event_time - sessions[-1][1][-1] <= timedelta(minutes=30)
        ):
            sessions[-1][1].append(event_time)
        else:
            sessions.append((box, [event_time]))
    expected = [
        (box, format_timestamp(times[0]), format_timestamp(times[-1]), len(times))
        for box, times in sessions
        if times[0] != times[-1]
    ]
    assert rows(bursts.read_bursts(store)) == expected
