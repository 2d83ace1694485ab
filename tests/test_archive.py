"""Tests for reading, appending to, compacting and salvaging archives. All corrupt files are synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col, spark_partition_id

from sirenlake.cities import LA, NYC
from sirenlake.plans import upkeep
from sirenlake.plans.fetch import archive_pages, la_fetch_to_archive
from sirenlake.quality.storage import archive_field_profile
from sirenlake.schemas import FEED_PAGES, failed_pages_table
from sirenlake.sources import large_file, scans
from sirenlake.sources.archive import Archive
from sirenlake.sources.large_file import CorruptArchiveError, split_archive_file
from tests.comparison import count_spark_jobs, get_physical_plan, rows, run_sql
from tests.made_up import make_df, write_files, write_tables


def record(number: int) -> dict:
    return {
        "incident_number": str(number),
        "map": {"cell": [1, 2.5, None]},
        "note": 'a "}], \\ é\n',
        "size": number,
    }


def read_appended_files(folder: str) -> list:
    """Parse the JSON files appended to an archive, without using Spark."""
    return [
        json.loads(path.read_text())
        for path in sorted(Path(folder).glob("files-*/part-*"))
    ]


def test_read_orders_files_numerically_and_isolates_corrupt_files(spark, tmp_path):
    contents = {
        "the feed.json": [[record(0)]],
        "9.json": [[record(1)], [], [record(2), {"incident_number": 3}]],
        "v2-part-10.json": [[{}]],
        "11.json": "",
        "12.json": '[[{"incident_number": "lost"}, {"inc',
        "13.json": [record(4)],
        "14.json": [[]],
    }
    records_df, statuses_df = Archive(
        spark, NYC, write_files(tmp_path / "2024 files", contents)
    ).read(["incident_number"])
    assert rows(records_df) == [
        (0, 0, 1, 1, "0"),
        (1, 9, 1, 1, "1"),
        (2, 9, 3, 2, "2"),
        (3, 9, 3, 3, "3"),
        (4, 10, 1, 1, None),
    ]
    expected_statuses = {
        0: "ok",
        9: "ok",
        10: "ok",
        11: "undecodable",
        12: "undecodable",
        13: "wrong_layout",
        14: "empty",
    }
    assert rows(statuses_df) == list(expected_statuses.items())
    assert {path.name for path in (tmp_path / "2024 files").iterdir()} == set(contents)


def test_read_keeps_small_archive_spread_across_partitions(spark, tmp_path):
    records_df, _ = Archive(
        spark, LA, write_files(tmp_path, {f"{n}.json": [record(n)] for n in range(8)})
    ).read()
    n_partitions = records_df.select(spark_partition_id()).distinct().count()
    assert n_partitions >= min(8, spark.sparkContext.defaultParallelism) / 2


def test_reads_single_file_as_archive(spark, tmp_path):
    write_files(tmp_path, {"records.json": [record(1), record(2)]})
    records_df, _ = Archive(spark, LA, str(tmp_path / "records.json")).read()
    assert rows(records_df, "seq", "incident_number") == [(0, "1"), (1, "2")]


def test_read_rejects_duplicate_file_ids(spark, tmp_path):
    archive = Archive(
        spark,
        LA,
        write_files(
            tmp_path, {"monday.json": [record(1)], "tuesday.json": [record(2)]}
        ),
    )
    with pytest.raises(ValueError, match="file id 0"):
        archive.read()


@pytest.mark.parametrize("folder", ["absent", "."])
def test_missing_or_empty_folder_reads_as_empty(spark, tmp_path, folder):
    records_df, statuses_df = Archive(
        spark, LA, str(tmp_path / folder), packed=str(tmp_path / "absent.parquet")
    ).read()
    assert records_df.columns == [
        "seq",
        "file_id",
        "response_no",
        "record_no",
        *LA.fields,
    ]
    assert records_df.count() == statuses_df.count() == 0


@pytest.mark.parametrize(
    ("city", "added", "failed"),
    [
        (
            NYC,
            [[record(1), record(1)], []],
            [
                (3, "http_error"),
                (4, "no_answer"),
                (5, "undecodable"),
                (6, "http_error"),
            ],
        ),
        (
            LA,
            [record(1), record(1), record(6)],
            [(3, "http_error"), (4, "no_answer"), (5, "undecodable")],
        ),
    ],
)
def test_valid_pages_are_appended_unchanged_after_existing_files(
    spark, store, tmp_path, city, added, failed
):
    archive = Archive(
        spark, city, write_files(tmp_path / "archive", {"7.json": "<html>"})
    )
    responses = [
        (200, [record(1)] * 2),
        (200, []),
        (500, [record(3)]),
        (None, None),
        (200, "[{"),
        (203, [record(6)]),
    ]
    pages = [
        {
            "page_id": page_id,
            "status_code": code,
            "body": json.dumps(body) if isinstance(body, list) else body,
        }
        for page_id, (code, body) in enumerate(responses, 1)
    ]
    with store.transaction() as transaction:
        archive_pages(transaction, make_df(spark, FEED_PAGES, pages[::-1]), archive)
    assert read_appended_files(archive.folder) == [added]
    assert rows(archive.file_ids()) == [(7,), (8,)]
    assert rows(store.read(failed_pages_table(city)), "page_id", "status") == failed
    assert (tmp_path / "archive" / "7.json").read_text() == "<html>"


def test_responses_are_split_into_files_of_bounded_size(spark, tmp_path):
    responses = [[record(number)] for number in range(30)]
    response_rows = [
        (position, 1, json.dumps(response))
        for position, response in enumerate(responses)
    ]
    df = spark.createDataFrame(response_rows, "place long, n_records long, body string")
    Archive(spark, NYC, str(tmp_path)).append_responses(df, "place", file_bytes=300)
    files = read_appended_files(tmp_path)
    assert max(map(len, files)) <= 3
    assert [response for file in files for response in file] == responses


def test_conflicting_write_fails_without_visible_output(spark, tmp_path):
    archive = Archive(spark, LA, str(tmp_path))
    archive.add_files(spark.createDataFrame([(1, "[]")], "file_id long, body string"))
    with pytest.raises(FileExistsError):
        archive.add_files(
            spark.createDataFrame(
                [(1, "[{}]"), (2, "[{}]")], "file_id long, body string"
            )
        )
    assert rows(archive.files()) == [(1, "[]\n")]


def test_add_files_creates_one_folder_and_preserves_file_ids(spark, tmp_path):
    archive = Archive(spark, LA, write_files(tmp_path, {"4.json": []}))
    new_files_df = spark.range(5, 105, 1, 7).select(
        col("id").alias("file_id"), col("id").cast("string").alias("body")
    )
    archive.add_files(new_files_df)
    assert [path.is_dir() for path in tmp_path.rglob("*")].count(True) == 1
    assert rows(archive.files()) == [
        (4, "[]"),
        *((file_id, f"{file_id}\n") for file_id in range(5, 105)),
    ]
    assert archive.last_file_id() == 104
    with pytest.raises(ValueError, match="do not count from 200 to 202"):
        archive.add_files(
            spark.createDataFrame(
                [(200, "[]"), (202, "[]")], "file_id long, body string"
            )
        )


def test_compaction_preserves_all_fields_and_record_order(spark, tmp_path):
    contents = {
        "2.json": [record(1)],
        "3.json": "[{",
        "5.json": [],
        "30.json": list(map(record, (2, 3, 4, 4))),
    }
    source = Archive(spark, LA, write_files(tmp_path / "old", contents))
    target = Archive(spark, LA, str(tmp_path / "new"))
    assert rows(upkeep.compact(source, target, records_per_file=2)) == [
        (1, 2, 30),
        (2, 30, 30),
        (3, 30, 30),
    ]
    assert read_appended_files(target.folder) == [
        [record(1), record(2)],
        [record(3), record(4)],
        [record(4)],
    ]
    assert rows(spark.read.parquet(f"{target.folder}/{upkeep.UNREADABLE_FILES}")) == [
        (3, "undecodable")
    ]
    with pytest.raises(FileExistsError):
        upkeep.compact(source, target)


def test_compaction_keeps_responses_intact_and_assigns_contiguous_file_ids(
    spark, tmp_path
):
    one_record = [record(1)]
    five_records = list(map(record, range(5)))
    contents = {
        "1.json": [one_record, []],
        "2.json": [five_records, [], one_record, one_record, []],
    }
    source = Archive(spark, NYC, write_files(tmp_path / "old", contents))
    target = Archive(spark, NYC, str(tmp_path / "new"))
    upkeep.compact(source, target, records_per_file=2)
    assert read_appended_files(target.folder) == [
        [one_record, [], five_records],
        [[], one_record, one_record],
        [[]],
    ]
    assert rows(target.file_ids()) == [(1,), (2,), (3,)]


NUMBER_LITERALS = [
    "2.50",
    "1e2",
    "12345678.5",
    "1e999",
    "0.12345678901234567890123",
    "-0",
    "7",
    '{"a":[1.0,"2.0",3E+1]}',
]


@pytest.fixture(scope="module")
def number_tables(tmp_path_factory):
    def make_body(city):
        template = '{{"note": "a \\": 1.10", "incident_number": {0}, "{1}" : {0}, "unknown": [{0}]}}'
        return (
            "["
            + ", ".join(
                template.format(number, city.response_field)
                for number in NUMBER_LITERALS
            )
            + "]"
        )

    return write_tables(
        tmp_path_factory.mktemp("numbers"),
        la_archive=[{"file_id": 1, "body": make_body(LA)}],
        nyc_archive=[{"file_id": 1, "body": f"[{make_body(NYC)}]"}],
        feed_pages=[
            {"page_id": 1, "city": "LA", "status_code": 200, "body": make_body(LA)}
        ],
    )


@pytest.mark.parametrize(
    ("query", "order", "column", "times"),
    [
        (scans.feed_scan, "record_no", "response_text", 1),
        (scans.json_array_scan, "seq", LA.response_field, 1),
        (scans.json_nested_scan, "seq", NYC.response_field, 1),
        (la_fetch_to_archive, "record_no", "incident_number", 2),
    ],
)
def test_number_literals_are_read_verbatim(
    spark, number_tables, query, order, column, times
):
    assert [
        value for _, value in rows(query(spark, number_tables), order, column)
    ] == NUMBER_LITERALS * times


@pytest.mark.parametrize(
    "query", [upkeep.archive_compaction, upkeep.nyc_archive_compaction]
)
def test_compaction_copies_number_literals_verbatim(
    spark, number_tables, tmp_path, query
):
    summary_df = query(spark, number_tables, str(tmp_path))
    assert rows(summary_df, "first_incident", "last_incident") == [
        ("2.50", NUMBER_LITERALS[-1])
    ]
    (output_file,) = tmp_path.glob("files-*/part-*")
    assert all(
        f'"unknown": [{number}]}}' in output_file.read_text()
        for number in NUMBER_LITERALS
    )


@pytest.mark.parametrize(("city", "indent"), [(NYC, None), (LA, 4)])
def test_large_file_is_split_in_parallel_into_files_of_bounded_size(
    spark, configure, tmp_path, city, indent
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    records = [
        {**record(number), "trap": '"}],[{\\' * (number % 4)} for number in range(90)
    ]
    items = (
        [records[start : start + start % 4] for start in range(80)]
        if city.nested
        else records
    )
    source = tmp_path / "all.json"
    source.write_text(text := json.dumps(items, indent=indent, ensure_ascii=False))
    target = Archive(spark, city, str(tmp_path / "new"))
    split_archive_file(str(source), target, file_bytes=600)
    assert [
        item for file in read_appended_files(target.folder) for item in file
    ] == items
    assert (
        max(path.stat().st_size for path in tmp_path.glob("new/files-*/part-*")) < 1500
    )
    assert source.read_text() == text


@pytest.mark.parametrize(
    "text",
    ["", "[{}, {}", "[{}, {},]", "[{}, {}]}", "[{}, {}], [{}]", "[{}, [{}], {}]"],
)
def test_corrupt_large_file_raises_and_writes_nothing(spark, tmp_path, text):
    target = Archive(spark, LA, str(tmp_path / "new"))
    with pytest.raises(CorruptArchiveError):
        split_archive_file(
            f"{write_files(tmp_path, {'all.json': text})}/all.json",
            target,
            file_bytes=1,
        )
    assert not (tmp_path / "new").exists()


def test_split_scans_text_once_and_avoids_recomputation(spark, tmp_path, monkeypatch):
    plans = []
    original_store_once = large_file.store_once
    monkeypatch.setattr(
        large_file,
        "store_once",
        lambda df, label: plans.append(get_physical_plan(df))
        or original_store_once(df, label),
    )
    source = f"{write_files(tmp_path, {'all.json': [record(1), record(2)]})}/all.json"
    target = Archive(spark, LA, str(tmp_path / "new"))
    n_jobs = count_spark_jobs(
        spark, lambda: split_archive_file(source, target, file_bytes=1)
    )
    assert read_appended_files(target.folder) == [[record(1)], [record(2)]]
    assert ["Arrow" in plan for plan in plans] == [True, False] and n_jobs <= 22


def test_import_keeps_empty_and_duplicate_records_and_counts_empty_responses(
    spark, tmp_path
):
    duplicates = '{"incident_number": 2.50}, {"incident_number": 2.50}'
    contents = {
        "nyc.json": f'[[], [{duplicates}], [], [{{}}, {{"incident_number": null}}]]',
        "la.json": "[{}, {}]",
    }
    folder = write_files(tmp_path, contents)
    imported_df = upkeep.import_archive_files(
        spark, f"{folder}/nyc.json", f"{folder}/la.json", f"{folder}/new"
    )
    assert rows(imported_df, "city", "record_no", "response_no", "incident_number") == [
        ("LA", 1, None, None),
        ("LA", 2, None, None),
        ("NYC", 1, 2, "2.50"),
        ("NYC", 2, 2, "2.50"),
        ("NYC", 3, 4, None),
        ("NYC", 4, 4, None),
    ]


@pytest.mark.parametrize("text", ["[{}, {}], [{}, {}]", ",[{}, {}]", "[{}, {}],"])
def test_comma_outside_array_raises_even_if_chunk_has_valid_commas(
    spark, tmp_path, text
):
    target = Archive(spark, LA, str(tmp_path / "new"))
    with pytest.raises(CorruptArchiveError):
        split_archive_file(
            f"{write_files(tmp_path, {'all.json': text})}/all.json", target
        )
    assert not (tmp_path / "new").exists()


def test_missing_large_file_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        split_archive_file(
            str(tmp_path / "all.json"), Archive(spark, LA, str(tmp_path / "new"))
        )


def test_compaction_never_reads_oversized_file_as_single_row(
    spark, tmp_path, monkeypatch
):
    records = list(map(record, range(5)))
    source = Archive(
        spark, LA, f"{write_files(tmp_path, {'all.json': records})}/all.json"
    )
    whole_file_reads = []
    original_files = Archive.files
    monkeypatch.setattr(upkeep, "FILE_BYTES", 100)
    monkeypatch.setattr(
        Archive,
        "files",
        lambda archive: whole_file_reads.append(archive) or original_files(archive),
    )
    upkeep.compact(
        source, Archive(spark, LA, str(tmp_path / "new")), records_per_file=3
    )
    assert read_appended_files(tmp_path / "new") == [records[:3], records[3:]]
    assert source not in whole_file_reads


def test_salvage_writes_complete_records_from_truncated_files_only(spark, tmp_path):
    valid_body = json.dumps([[record(1)], [], [record(2), record(3)]], indent=4)
    contents = {
        "1.json": valid_body,
        "2.json": valid_body[: valid_body.rindex('"size"')],
        "3.json": valid_body + "]",
        "4.json": valid_body[:30],
    }
    target = Archive(spark, NYC, str(tmp_path / "new"))
    recovered_df = upkeep.salvage(
        Archive(spark, NYC, write_files(tmp_path / "old", contents)), target
    )
    assert rows(recovered_df, "file_id", "record_no", "incident_number") == [
        (2, 1, "1"),
        (2, 2, "2"),
    ]
    assert read_appended_files(target.folder) == [[[record(1), record(2)]]]


def brute_force_salvage(body: str, nested: bool) -> list[dict]:
    """Return the records in the longest prefix of a corrupt body that parses once closing brackets are added."""
    for end in range(len(body), 0, -1):
        if body[end - 1] == "}":
            try:
                parsed = json.loads(body[:end] + ("]]" if nested else "]"))
            except ValueError:
                continue
            return sum(parsed, []) if nested else parsed
    return []


def test_archive_salvage_matches_brute_force(spark, sample_tables):
    expected = []
    for city in (LA, NYC):
        corrupt_files = run_sql(
            sample_tables,
            f"FROM {city.name}_archive WHERE NOT json_valid(body) ORDER BY file_id",
        )
        for file in corrupt_files.to_pylist():
            for record_no, recovered in enumerate(
                brute_force_salvage(file["body"], city.nested), 1
            ):
                values = recovered.get("incident_number"), recovered.get(
                    city.start_field
                )
                expected.append((city.name, file["file_id"], record_no, *values))
    assert expected
    assert rows(upkeep.archive_salvage(spark, sample_tables)) == expected


def test_field_profile_distinguishes_json_types_and_keeps_last_duplicate_key(
    spark, tmp_path
):
    body = r"""[
        {"a": 7, "b": "\\", "a": "7"}, {"a": "true", "b": 1e400}, {"a": false, "b": {"c": 1, "c": 2}}, {"a": null}, {}
    ]"""
    tables = write_tables(tmp_path, la_archive=[{"file_id": 4, "body": body}])
    assert rows(archive_field_profile(spark, tables)) == [
        ("LA", "a", 2, 0, 1, 1, 1, 4),
        ("LA", "b", 1, 1, 0, 1, 2, 4),
    ]
