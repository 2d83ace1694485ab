"""Synthetic records, files and reports for the tests, including malformed ones."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sirenlake import schemas
from sirenlake.schemas import Table

INPUT_TABLES = (
    schemas.NYC_RAW,
    schemas.LA_RAW,
    schemas.FEED_PAGES,
    schemas.NYC_ARCHIVE,
    schemas.LA_ARCHIVE,
    schemas.NYC_HISTORY,
    schemas.LA_HISTORY,
    schemas.AREAS,
    schemas.INCIDENT_AREAS,
    schemas.REPORT_FILES,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "decimal(12,2)": pa.decimal128(12, 2),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_nyc_record(
    at: str | None = "2024-01-04T00:01:30.000",
    seconds: object = "207",
    area: str | None = "NORTH",
    **overrides,
) -> dict:
    """Build a raw NYC record that is valid by default."""
    return {
        "incident_classification_group": "Structural Fires",
        "valid_incident_rspns_time_indc": "Y",
        "first_activation_datetime": at,
        "incident_response_seconds_qy": seconds,
        "incident_borough": area,
        "incident_datetime": at,
        **overrides,
    }


def make_la_record(
    created: str | None = "08:15:10.500",
    arrived: str | None = "08:20:40.500",
    **overrides,
) -> dict:
    """Build a raw LA record that is valid by default."""
    return {
        "incident_creation_time_gmt": created,
        "on_scene_time_gmt": arrived,
        **overrides,
    }


def make_incident(
    incident_id: int,
    minutes: str | None,
    time: str | None = "10:00",
    day: str | None = "2023-01-01",
) -> dict:
    """Build a stored incident row for either city."""
    return {
        "incident_id": incident_id,
        "incident_date": day,
        "time_hhmm": time,
        "response_minutes": minutes and Decimal(minutes),
    }


def make_raw_rows(records: list[dict], first_seq: int = 0) -> list[dict]:
    """Convert records to raw rows, defaulting to batch 1 and an incrementing ``seq``."""
    return [
        {"seq": seq, "batch_no": 1, **record}
        for seq, record in enumerate(records, first_seq)
    ]


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}),
    )


def make_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def write_files(folder: Path, contents: dict[str, object]) -> str:
    """Write archive files: strings verbatim, other values as indented JSON."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (folder / name).write_text(
            content if isinstance(content, str) else json.dumps(content, indent=4)
        )
    return str(folder)


def write_to_inbox(inbox: Path, table: Table, rows: list[dict]) -> str:
    """Write a new Parquet file to a stream's input directory."""
    inbox.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows), inbox / f"{len(list(inbox.iterdir()))}.parquet"
    )
    return str(inbox)


AREAS = ["NORTH", "SOUTH", "EAST / WEST"]
EDGE_CASE_AREAS = [
    None,
    "",
    "north",
    "NORTH ",
    "PEÑA",
    "PEÑA",
    "A: B",
    "two\nlines\r",
    "back\\n",
    "ALL",
    "None",
    "🚒",
    "Ａ",
]
EDGE_CASE_SECONDS = ["0", "-30", "7.5", "160.5", "1.5", " 245 ", "+3.", ".5e2"]
EDGE_CASE_SECONDS += [None, "", "nan", "inf", "12d", "1,204", "1e11", "٣"]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "TBD",
    "NOT SET",
    "2024-03-10T",
    "2024-03-10T9:30:00.000",
    "2024-03-10T00:75:00.000",
    "2024-03-10T24:00:00.000",
    "2024-03-10T23:59:60.000",
    "2024-02-30T10:00:00.000",
    "2024-03-10 10:00:00.000",
    "2024-03-10T10:00:00",
    "2024-03-10T10:00:00.000\n",
    "2024-03-10T10T00",
    "1900-01-01T00:00:00.000",
    "1500-02-28T12:00:00.001",
]
EDGE_CASE_CLOCK_TIMES = [
    None,
    "",
    "1:2:3.4",
    "23:59:59.999999",
    "00:00:00.0",
    "12:00:00",
    " 12:00:00.0",
    "12:00:00.0\n",
    "24:00:00.000",
    "12:00:60.000",
    "12:00:00.1234567",
]
EDGE_CASE_TIMES = [None, "", "00:75", "24:00", "9:30:", "01:59:30", "0:", "1"]
EDGE_CASE_MINUTES = [None, "0.00", "4.00", "4.00", "-1435.00", "30.00", "900.10"]
EDGE_CASE_DATES = [
    None,
    "",
    "NO",
    "2023-02-30",
    "2023-1-9",
    "2023-01-05 ",
    "2022-01-20",
    "1900-01-01",
]
EDGE_CASE_BODIES = [None, "", " ", "[]", " [\n] ", "[[]]", "[{}]", "[[{}]]"]
EDGE_CASE_BODIES += ["{}", "null", "7", "[null]", "[[null]]", "[1]", '["{}"]']
EDGE_CASE_BODIES += [
    "[{}, [{}]]",
    "[] []",
    "[],[]",
    "[{}]]",
    "[[{}]] junk",
    "[{'a': 1}]",
    '[{"a": "\\x"}]',
    "<html></html>",
]
EDGE_CASE_LINES = [
    "",
    "remark",
    "A: many",
    "A:3",
    ": 4",
    "  B:  +5\t",
    "A: B: 6",
    "C: -7",
    f"D: {2**63}",
    "E: 1.5",
]
EDGE_CASE_LINES += [
    "Unknown: -3.10 minutes",
    "02:00 - 03:59: 3.1 minutes",
    " 99:00 - 03:59: 12.00 minutes ",
]
REPORT_HEADERS = [
    "Average number of fires per neighborhood:",
    "Average response time per 2-hour period in NYC:",
    "Average response time per 2-hour period in LA:",
    " Average response time per 2-hour period in SF:",
]


def awkward_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate small input tables with shuffled rows, IDs spanning the 64-bit range and a wide mix of dirty values."""
    rng = random.Random(seed)

    def maybe_edge_case(default: object, edge_cases: list) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.2 else default

    def random_ids(n: int) -> list[int]:
        return rng.sample(
            sorted(
                {
                    *range(-5, n // 2),
                    *(rng.randrange(-(2**62), 2**62) for _ in range(n)),
                }
            ),
            n,
        )

    def format_timestamp(seconds: float) -> str:
        # Start just before New York's spring-forward DST transition, which skips an hour.
        return (datetime(2024, 3, 9, 12) + timedelta(seconds=seconds)).isoformat(
            timespec="milliseconds"
        )

    def random_nyc_record() -> dict:
        call_offset = rng.randrange(250) * 900 + rng.choice([0, 0, 0.001])
        seconds = rng.randrange(60, 600)
        return make_nyc_record(
            maybe_edge_case(format_timestamp(call_offset + 20), EDGE_CASE_TIMESTAMPS),
            maybe_edge_case(str(seconds), EDGE_CASE_SECONDS),
            maybe_edge_case(rng.choice(AREAS), EDGE_CASE_AREAS),
            incident_classification_group=maybe_edge_case(
                "Structural Fires", [None, "structural fires", "Medical Calls"]
            ),
            valid_incident_rspns_time_indc=maybe_edge_case("Y", [None, "N", "y", "Y "]),
            incident_number=maybe_edge_case(f"N{rng.randrange(500)}", [None, "", "N1"]),
            incident_datetime=maybe_edge_case(
                format_timestamp(call_offset), EDGE_CASE_TIMESTAMPS
            ),
            first_on_scene_datetime=maybe_edge_case(
                format_timestamp(
                    call_offset + seconds + rng.choice([0, 1, -1, 1.001, 40])
                ),
                EDGE_CASE_TIMESTAMPS,
            ),
            incident_classification=rng.choice(["Kitchen", "Cellar", None]),
            alarm_box_number=maybe_edge_case(
                f"{rng.choice([7, rng.randrange(16)]):03d}", [None, "", "7"]
            ),
            alarm_box_location=maybe_edge_case(
                "Corner", [None, 'a "quoted" }], \\ note\n']
            ),
        )

    def random_la_record() -> dict:
        created_offset = rng.choice([rng.randrange(86400), 43100])
        return make_la_record(
            maybe_edge_case(
                format_timestamp(created_offset)[11:], EDGE_CASE_CLOCK_TIMES
            ),
            maybe_edge_case(
                format_timestamp(created_offset + rng.randrange(-20, 2000) * 0.3)[11:],
                EDGE_CASE_CLOCK_TIMES,
            ),
            incident_number=maybe_edge_case(f"L{rng.randrange(200)}", [None, ""]),
            first_in_district=maybe_edge_case(str(rng.randrange(8)), [None, ""]),
            unit_type=rng.choice(["PUMPER", "LADDER", "", None]),
        )

    def random_raw_rows(record_factory, n: int) -> list[dict]:
        records = [record_factory() for _ in range(n)]
        records += records[: n // 10]
        batch_numbers = [-1, 1, 2, 7, 2**40]
        return [
            {"seq": seq, "batch_no": rng.choice(batch_numbers), **row}
            for seq, row in zip(random_ids(len(records)), records)
        ]

    def random_response(record_factory) -> list[dict]:
        extra_fields = [
            {"incident_response_seconds_qy": 90},
            {"cell": {"a": [1, "}"]}},
            {"": True},
            {"Unit_Type": 1.5},
        ]
        records = (
            {**record_factory(), **maybe_edge_case({}, extra_fields)}
            for _ in range(rng.randrange(6))
        )
        return [
            dict(
                item
                for item in row.items()
                if item[1] is not None or rng.random() < 0.5
            )
            for row in records
        ]

    def random_bodies(content_factory) -> list[str | None]:
        texts = [
            json.dumps(
                content_factory(), indent=rng.choice([None, 4]), ensure_ascii=i < 15
            )
            for i in range(30)
        ]
        return [
            *texts,
            *(text[: rng.randrange(len(text))] for text in texts[:12]),
            *EDGE_CASE_BODIES,
        ]

    def random_files(content_factory) -> list[dict]:
        texts = random_bodies(content_factory)
        return [
            {"file_id": file_id, "body": body}
            for file_id, body in zip(random_ids(len(texts)), texts)
        ]

    def random_history(n: int) -> list[dict]:
        return [
            make_incident(
                incident_id,
                maybe_edge_case(
                    f"{rng.lognormvariate(1.5, 0.3):.2f}", EDGE_CASE_MINUTES
                ),
                maybe_edge_case(
                    f"{rng.choice([0, 1, 2, 9, 14, 23]):02d}:{rng.randrange(60):02d}",
                    EDGE_CASE_TIMES,
                ),
                maybe_edge_case(
                    str(
                        date(2023, 1, 1)
                        + timedelta(rng.choice([rng.randrange(100)] * 9 + [70]))
                    ),
                    EDGE_CASE_DATES,
                ),
            )
            for incident_id in random_ids(n)
        ]

    def random_report() -> str:
        lines = (
            rng.choice(
                [
                    *REPORT_HEADERS,
                    *REPORT_HEADERS[:1] * 3,
                    *EDGE_CASE_LINES,
                    "NORTH: 12",
                ]
            )
            for _ in range(rng.randrange(40))
        )
        return rng.choice(["\n", "\r\n", "\r"]).join(lines)

    pages = [
        ("NYC", body)
        for body in random_bodies(lambda: random_response(random_nyc_record))
    ]
    pages += [
        ("LA", body)
        for body in random_bodies(lambda: random_response(random_la_record))
    ] + [("nyc", "[{}]")]
    nyc_history = random_history(900)
    area_ids = random_ids(14)
    incident_ids = [row["incident_id"] for row in nyc_history]
    return {
        "nyc_raw": random_raw_rows(random_nyc_record, 900),
        "la_raw": random_raw_rows(random_la_record, 500),
        "nyc_archive": random_files(
            lambda: [
                random_response(random_nyc_record) for _ in range(rng.randrange(1, 4))
            ]
        ),
        "la_archive": random_files(lambda: random_response(random_la_record)),
        "feed_pages": [
            {
                "page_id": page_id,
                "city": city,
                "fetched_at": datetime(2025, 1, 1, tzinfo=timezone.utc)
                + timedelta(hours=rng.randrange(60)),
                "status_code": maybe_edge_case(200, [None, 203, 399, 400, 599, 600]),
                "body": body,
            }
            for page_id, (city, body) in zip(random_ids(len(pages)), pages)
        ],
        "nyc_history": nyc_history,
        "la_history": random_history(600),
        "areas": [
            {"area_id": area_id, "area": name}
            for area_id, name in zip(
                area_ids, [*AREAS, "NORTH", None, None, "", *EDGE_CASE_AREAS[7:]]
            )
        ],
        "incident_areas": [
            {
                "incident_id": maybe_edge_case(
                    rng.choice(incident_ids), [2**62 + 9, incident_ids[0]]
                ),
                "area_id": maybe_edge_case(
                    rng.choice(area_ids[:4]), area_ids[4:11] + area_ids[13:]
                ),
            }
            for _ in range(1000)
        ],
        "report_files": [
            {
                "report_id": report_id,
                "body": maybe_edge_case(random_report(), [None, ""]),
            }
            for report_id in random_ids(60)
        ],
    }
