"""Tests for column expressions, using Python's arithmetic and parsers as the reference."""

import json
import math
import random
from datetime import datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from sirenlake.functions import numbers, periods, times
from sirenlake.functions.truncated_json import extract_complete_records


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def apply(spark, configure, request):
    """Return a helper that evaluates a column expression on each value in a list."""
    configure({"spark.sql.ansi.enabled": request.param})

    def evaluate(column_fn, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return evaluate


def test_rounding_matches_python_float_rounding(apply):
    rng = random.Random(0)
    midpoints = [
        (2 * n + 1) / 200
        for n in [*range(-2000, 2000), *(rng.randrange(10**11) for _ in range(2000))]
    ]
    values = midpoints + [
        math.nextafter(midpoint, direction)
        for midpoint in midpoints
        for direction in (-math.inf, math.inf)
    ]
    assert list(map(float, apply(numbers.round_hundredths, values, "double"))) == [
        round(value, 2) for value in values
    ]


def test_is_duration_accepts_only_finite_decimals(apply):
    valid = [
        "0",
        "-30",
        "+3.",
        ".5",
        " 245\t",
        "2.4e2",
        "1E-400",
        "0207",
        "99999999999",
    ]
    invalid = [
        "",
        " ",
        ".",
        "nan",
        "inf",
        "-Infinity",
        "12d",
        "1f",
        "0x1p3",
        "1,204",
        "1_0",
        "1e",
        "1e11",
        "1e400",
        "٣",
    ]
    assert apply(numbers.is_duration, valid + invalid) == [True] * len(valid) + [
        False
    ] * len(invalid)


def test_activation_timestamp_is_sliced_without_parsing(apply):
    texts = [
        "2024-01-04T00:01:59.900",
        "TBD",
        "NOT SET",
        "2024T",
        "xT10T00",
        "éT🚒🚒:🚒🚒🚒",
    ]
    assert apply(times.date_part, texts) == ["2024-01-04", "", "NO", "2024", "x", "é"]
    assert apply(times.time_part, texts) == [
        "00:01",
        "BD",
        " SE",
        "",
        "10",
        "🚒🚒:🚒🚒",
    ]


def test_time_of_day_validation_and_parsing(apply):
    valid = {
        "00:00:00.0": 0,
        "1:2:3.4": 3_723_400_000,
        "23:59:59.999999": 86_399_999_999,
        "0:0:0.000001": 1,
    }
    invalid = [
        "",
        "12:00:00",
        "12:00:00.",
        "24:00:00.0",
        "1:60:0.0",
        "1:0:60.0",
        "1:0:0.1234567",
        " 1:0:0.0",
        "1:0:0.0\n",
    ]
    assert apply(times.is_clock, [*valid, *invalid]) == [True] * len(valid) + [
        False
    ] * len(invalid)
    assert apply(times.clock_micros, valid) == list(valid.values())


def test_timestamps_round_trip_for_any_year(apply):
    texts = [
        "0001-01-01T00:00:00.000",
        "1582-10-10T01:02:03.004",
        "2024-03-10T02:30:00.500",
        "9999-12-31T23:59:59.999",
    ]
    expected = [
        (datetime.fromisoformat(text) - datetime.min) // timedelta(milliseconds=1)
        for text in texts
    ]
    assert apply(times.moment_millis, texts) == expected
    assert (
        apply(lambda text: times.format_timestamp(times.moment_millis(text)), texts)
        == texts
    )


def test_invalid_timestamps_and_dates_parse_to_null(apply):
    timestamps = [
        "2023-02-29T00:00:00.000",
        "2024-01-01T24:00:00.000",
        "2024-01-01T00:00:60.000",
    ]
    timestamps += ["2024-01-01T00:00:00", None]
    assert set(apply(times.moment_millis, timestamps)) == {None}
    assert set(
        apply(
            times.real_date,
            ["2023-02-29", "2023-1-9", "2023-01-09 ", "0000-01-01", "2023", None],
        )
    ) == {None}


def test_period_bucketing_uses_string_comparison(apply):
    expected = {
        **dict.fromkeys(["00:00", "01:59", "00:75"], "00:00 - 01:59"),
        "02:00": "02:00 - 03:59",
        "23:59": "22:00 - 23:59",
        **dict.fromkeys(["24:00", "9:30", "01:59:30", "", None], "Unknown"),
    }
    assert apply(lambda _: periods.period("value"), expected) == list(expected.values())


def test_period_labels_reject_invalid_length_or_offset():
    with pytest.raises(ValueError):
        periods.period_labels(5)
    with pytest.raises(ValueError):
        periods.shifted_labels(-7)


_TEXT_STRATEGY = st.text('a"\\{}[],: \né🚒', max_size=4)
_JSON_VALUE_STRATEGY = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-99, 99)
    | st.sampled_from([1.5, -2e-30, 1e22])
    | _TEXT_STRATEGY,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(_TEXT_STRATEGY, children, max_size=2),
    max_leaves=4,
)


@given(
    st.lists(
        st.lists(
            st.dictionaries(_TEXT_STRATEGY, _JSON_VALUE_STRATEGY, max_size=2),
            max_size=2,
        ),
        max_size=3,
    )
)
def test_truncation_at_any_offset_recovers_exactly_the_complete_records(responses):
    text, record_ends = "[ ", []
    for response_index, response in enumerate(responses):
        text += ",\n[" if response_index else "["
        for record_index, record in enumerate(map(json.dumps, response)):
            text += f", {record}" if record_index else record
            record_ends.append((len(text), record))
        text += "]"
    text += "]"
    for offset in range(len(text)):
        assert extract_complete_records(text[:offset], depth=2) == [
            record for end, record in record_ends if end <= offset
        ]
    assert extract_complete_records(text, depth=2) == []


# Synthetic malformed inputs, none of which is a prefix of a valid JSON array of records.
@pytest.mark.parametrize(
    "text",
    [
        "[{} {",
        "[{},, {",
        "[{}, 1",
        "[{}, [",
        '[{}, {"a" 1',
        '[{}, {"a": NaN, ',
        '[{}, {"a": tx',
        "[{}] [",
        '{"a": [{}',
    ],
)
def test_malformed_json_is_not_treated_as_truncated(text):
    assert extract_complete_records(text, depth=1) == []
