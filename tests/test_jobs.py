"""Tests for batch jobs across multiple runs: reruns, interruptions and replayed deliveries."""

import json
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark import TaskContext

from sirenlake.cities import LA, NYC
from sirenlake.plans import la, merges, nyc, repair
from sirenlake.plans.options import LoadOptions
from sirenlake.schemas import (
    AREAS,
    FEED_PAGES,
    INCIDENT_AREAS,
    LA_INCIDENTS,
    LA_RAW,
    NYC_INCIDENTS,
    NYC_RAW,
    rejects_table,
    unreadable_files_table,
)
from sirenlake.sources import files
from sirenlake.sources.archive import Archive
from sirenlake.sources.store import Store, Transaction
from tests.comparison import rows
from tests.made_up import (
    make_la_record,
    make_nyc_record,
    make_df,
    make_raw_rows,
    make_incident,
    write_files,
    write_tables,
)

NYC_RESPONSES = [
    [
        make_nyc_record("2021-01-04T00:01:30.000", "207", "SOUTH"),
        make_nyc_record(area="UNFLAGGED", valid_incident_rspns_time_indc="N"),
        make_nyc_record("2021-01-04T01:59:59.000", 100, "NORTH"),
    ],
    [],
    [
        make_nyc_record(at=None, area="EAST / WEST"),
        make_nyc_record("2021-01-05T12:00:00.000", "360", area=None),
        make_nyc_record("2021-01-04T02:00:00.000", "301", "SOUTH"),
    ],
]
NYC_REPORT = """\
Average number of fires per neighborhood:
EAST / WEST: 0
NORTH: 1
SOUTH: 2

Average response time per 2-hour period in NYC:
00:00 - 01:59: 2.56 minutes
02:00 - 03:59: 5.02 minutes
12:00 - 13:59: 6.00 minutes
"""
LA_RECORDS = [
    make_la_record(created="08:15:10"),
    make_la_record(),
    make_la_record("23:58:00.000", "00:03:00.000"),
]
LA_SECTION = """
Average response time per 2-hour period in LA:
08:00 - 09:59: 5.50 minutes
22:00 - 23:59: -1435.00 minutes
"""


def collect_star_rows(store: Store) -> list[list[tuple]]:
    return [rows(store.read(table)) for table in (NYC_INCIDENTS, AREAS, INCIDENT_AREAS)]


@pytest.fixture
def nyc_archive(tmp_path):
    # The second file is intentionally truncated.
    return write_files(
        tmp_path / "nyc",
        {"1.json": NYC_RESPONSES[:2], "2.json": "[[{", "10.json": NYC_RESPONSES[2:]},
    )


@pytest.fixture
def la_archive(tmp_path):
    return write_files(tmp_path / "la", {"1.json": LA_RECORDS})


def test_la_can_load_new_files_only(spark, store, la_archive):
    options = LoadOptions(wrap_midnight=True, only_new_files=True)
    la.append_la(spark, la_archive, store.root, options)
    write_files(Path(la_archive), {"2.json": [make_la_record("1:0:0.0", "1:1:0.0")]})
    la.append_la(spark, la_archive, store.root, options)
    assert rows(store.read(LA_INCIDENTS), "incident_id", "response_minutes") == [
        (1, 5.5),
        (2, 5),
        (3, 1),
    ]


def test_la_files_load_exactly_once_despite_failed_commit_move_and_late_arrival(
    spark, store, tmp_path, monkeypatch
):
    # Files 6 and 9 are intentionally malformed.
    archive_dir = write_files(
        tmp_path / "la",
        {"5.json": [make_la_record(), make_la_record("noon")], "6.json": ""},
    )
    la.append_new_files(spark, archive_dir, store.root)
    moved_dir = Path(archive_dir).rename(tmp_path / "moved")
    write_files(
        moved_dir,
        {
            "2.json": [make_la_record("1:0:0.0", "1:1:0.0")],
            "7.json": [make_la_record()],
            "9.json": "{}",
        },
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Transaction, "commit", lambda self: 1 / 0)
        la.append_new_files(spark, str(moved_dir), store.root)
    for _ in range(2):
        incidents_df = la.append_new_files(spark, str(moved_dir), store.root)
        assert rows(incidents_df) == [
            (1, "08:15", 5.5),
            (2, "01:00", 1.0),
            (3, "08:15", 5.5),
        ]
    assert rows(store.read(la.LOADED_FILES), "file_id") == [
        (2,),
        (5,),
        (6,),
        (7,),
        (9,),
    ]
    assert rows(store.read(unreadable_files_table(LA))) == [
        (6, "undecodable"),
        (9, "wrong_layout"),
    ]
    assert (store.read(rejects_table(LA)).count(), store.snapshot().version) == (1, 2)


def test_incremental_load_lists_only_new_directories(
    spark, store, tmp_path, monkeypatch
):
    archive = Archive(spark, LA, str(tmp_path / "la"))
    listed_files = set()
    original_listed_paths = files.listed_paths
    monkeypatch.setattr(
        files,
        "listed_paths",
        lambda scan: listed_files.update(scan.inputFiles())
        or original_listed_paths(scan),
    )
    for file_id in (1, 2):
        archive.add_files(
            spark.createDataFrame(
                [(file_id, json.dumps([make_la_record()]))], "file_id long, body string"
            )
        )
        write_files(tmp_path / "la", {f"file {file_id}0.json": [make_la_record()]})
        listed_files.clear()
        assert (
            la.append_new_files(spark, archive.folder, store.root).count()
            == 2 * file_id
        )
    assert sorted(Path(path).parent.name for path in listed_files) == [
        "files-000000000002-to-000000000002-by-1",
        "la",
        "la",
    ]


def test_la_batches_load_exactly_once_without_id_gaps_after_interruption(spark, store):
    batches = [2, 1, 3, 1, 2]
    raw_df = make_df(
        spark,
        LA_RAW,
        make_raw_rows(
            [
                *(make_la_record(batch_no=n) for n in batches),
                make_la_record(None, batch_no=4),
            ]
        ),
    )
    with store.transaction() as transaction:
        la.append_new_batches(transaction, raw_df.where("batch_no = 1"))
    with pytest.raises(KeyboardInterrupt), store.transaction() as transaction:
        la.append_new_batches(transaction, raw_df)
        raise KeyboardInterrupt
    assert store.read(LA_INCIDENTS).count() == 2

    for _ in range(2):
        with store.transaction() as transaction:
            la.append_new_batches(transaction, raw_df)
    assert rows(store.read(LA_INCIDENTS), "incident_id", "seq") == [
        (1, 1),
        (2, 3),
        (3, 0),
        (4, 4),
        (5, 2),
    ]
    assert rows(la.compute_batch_totals(store.snapshot())) == [
        (1, 2, 1, 2, 11.0),
        (2, 2, 3, 4, 11.0),
        (3, 1, 5, 5, 5.5),
    ]
    assert (store.read(rejects_table(LA)).count(), store.snapshot().version) == (1, 2)


def test_task_retries_do_not_change_loaded_tables(spark, store, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    records = make_raw_rows(
        [make_nyc_record(seconds=str(n), area=f"AREA {n % 3}") for n in range(40)]
    )
    raw_df = make_df(spark, NYC_RAW, records).coalesce(2)
    baseline_store = Store(spark, str(tmp_path / "unbroken"))
    nyc.append_delivery(baseline_store, raw_df)
    nyc.append_delivery(store, raw_df.mapInArrow(fail_on_first_attempt, raw_df.schema))
    assert collect_star_rows(store) == collect_star_rows(baseline_store)


def test_star_schema_append_skips_dangling_ids_and_is_idempotent(
    spark, store, tmp_path
):
    data_dir = write_tables(
        tmp_path / "tables",
        nyc_raw=make_raw_rows(
            [
                make_nyc_record(area="NEW"),
                make_nyc_record(area="OLD"),
                make_nyc_record(area=None),
            ]
        ),
        areas=[{"area_id": 7, "area": "OLD"}, {"area_id": 3, "area": "OLD"}],
        incident_areas=[{"incident_id": 50, "area_id": 3}],
    )
    for _ in range(2):
        appended_df = nyc.nyc_star_append(spark, data_dir, store.root)
        assert rows(appended_df, "incident_id", "area_id") == [
            (51, 8),
            (52, 3),
            (53, None),
        ]


def test_area_dimension_upsert_is_idempotent(spark, store, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables",
        nyc_raw=make_raw_rows(
            [
                make_nyc_record(area="B"),
                make_nyc_record(area="A"),
                make_nyc_record(area="B"),
            ]
        ),
    )
    for is_new in (True, False):
        assert rows(nyc.dimension_upsert(spark, data_dir, store.root)) == [
            (1, "B", 0, is_new),
            (2, "A", 1, is_new),
        ]


@pytest.mark.parametrize("order", [("old", "new"), ("new", "old")])
def test_merge_keeps_latest_version_regardless_of_order_or_replays(spark, store, order):
    deliveries = {
        "old": make_raw_rows(
            [
                make_nyc_record(seconds="1", incident_number="A"),
                make_nyc_record(incident_number="B"),
                make_nyc_record(incident_number=""),
            ]
        ),
        "new": make_raw_rows(
            [
                make_nyc_record(seconds=None, incident_number="A"),
                make_nyc_record(incident_number="C"),
                make_nyc_record(),
            ],
            first_seq=10,
        ),
    }
    for name in order * 2:
        merges.merge_versions(store, make_df(spark, NYC_RAW, deliveries[name]))
    current_df = store.read(merges.CURRENT_RECORDS)
    assert rows(
        current_df,
        "incident_number",
        "seq",
        "first_seq",
        "n_records",
        NYC.response_field,
    ) == [
        ("A", 10, 0, 2, None),
        ("B", 1, 1, 1, "207"),
        ("C", 11, 11, 1, "207"),
    ]
    assert rows(store.read(merges.UNNUMBERED_RECORDS), "seq") == [(2,), (12,)]


def test_late_arriving_fires_update_their_daily_summary_exactly_once(spark, store):
    first_df = make_df(
        spark,
        NYC_RAW,
        make_raw_rows([make_nyc_record("MonT", "60"), make_nyc_record("SunT", "60")]),
    )
    second_df = make_df(
        spark,
        NYC_RAW,
        make_raw_rows(
            [
                make_nyc_record("MonT", "180", batch_no=2),
                make_nyc_record("WedT", "30", batch_no=2),
            ],
            2,
        ),
    )
    for raw_df in (first_df, second_df, second_df):
        merges.merge_daily_summary(store, raw_df)
    summary_df = store.read(merges.DAILY_SUMMARY)
    assert rows(summary_df) == [
        ("Mon", 2, 4, 2, 1),
        ("Sun", 1, 1, 1, 1),
        ("Wed", 1, Decimal("0.5"), 2, 1),
    ]


@pytest.mark.parametrize(
    ("query", "columns", "expected"),
    [
        (
            merges.daily_summary_upsert,
            ["incident_date", "num_incidents", "n_added"],
            [("Mon", 4, 2), ("Wed", 1, 0)],
        ),
        (
            merges.incident_version_merge,
            ["incident_number", "seq", "n_records"],
            [("A", 4, 4), ("B", 1, 1)],
        ),
        (
            nyc.nyc_star_append,
            ["incident_id", "seq"],
            [(1, 0), (2, 1), (3, 2), (4, 3), (5, 4)],
        ),
    ],
)
def test_merges_identify_records_by_content_not_source_path(
    spark, store, tmp_path, query, columns, expected
):
    arrivals = [
        ("MonT", "A", 1),
        ("WedT", "B", 1),
        ("MonT", "A", 2),
        ("MonT", "A", 3),
        ("MonT", "A", 3),
    ]
    raw_rows = make_raw_rows(
        [
            make_nyc_record(day, incident_number=number, batch_no=batch)
            for day, number, batch in arrivals
        ]
    )
    # The source table grows in place, once by a partial batch, and is then replayed from a different path.
    for dir_name, n_records in [
        ("tables", 3),
        ("tables", 4),
        ("tables", 5),
        ("copy", 5),
    ]:
        version = store.snapshot().version
        result_df = query(
            spark,
            write_tables(tmp_path / dir_name, nyc_raw=raw_rows[:n_records]),
            store.root,
        )
    assert rows(result_df, *columns) == expected
    assert store.snapshot().version == version


def test_repair_merges_spelling_variants_and_quarantines_dangling_links(
    spark, store, tmp_path
):
    area_names = {7: "PEÑA", 3: "pe na", 4: None, 5: None, 9: "UNUSED"}
    links = [(1, 7), (1, 3), (1, 3), (1, 4), (2, 5), (2, 8), (6, 3), (6, 3)]
    data_dir = write_tables(
        tmp_path / "tables",
        nyc_history=[make_incident(incident_id, "1") for incident_id in (1, 2, 3)],
        areas=[
            {"area_id": area_id, "area": name} for area_id, name in area_names.items()
        ],
        incident_areas=[
            {"incident_id": incident_id, "area_id": area_id}
            for incident_id, area_id in links
        ],
    )
    for n_links in (3, 1):
        repaired_df = repair.star_repair(spark, data_dir, store.root)
        assert rows(repaired_df) == [
            (1, 3, "pe na", n_links),
            (1, 4, None, 1),
            (2, 5, None, 1),
        ]
        assert rows(store.read(AREAS)) == [
            (3, "pe na"),
            (4, None),
            (5, None),
            (9, "UNUSED"),
        ]
        assert rows(store.read(repair.MERGED_AREAS)) == [(7, "PEÑA", 3)]
        assert rows(store.read(repair.DANGLING_LINKS)) == [
            (2, 8, 1, "no_area"),
            (6, 3, 2, "no_incident"),
        ]
