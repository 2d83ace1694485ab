"""Tests for approximate aggregates, samples and confidence intervals against exact results."""

import math

import numpy as np
import pytest

from sirenlake.analytics import (
    comparison,
    distributions,
    estimates,
    robust,
    time_of_day,
    trends,
)
from sirenlake.sql import prepend_views
from tests import made_up
from tests.comparison import rows, run_sql
from tests.made_up import make_nyc_record, make_raw_rows, make_incident, write_tables


@pytest.fixture(params=["large_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def query_values_by_pair(data_dir: str, sql: str) -> dict:
    """Run a SQL query and return its third column, keyed by the first two."""
    result_rows = (
        tuple(row.values()) for row in run_sql(data_dir, prepend_views(sql)).to_pylist()
    )
    return {(first, second): value for first, second, value in result_rows}


def is_within_rank_bounds(
    value: float, sorted_values: list[float], min_rank: float, max_rank: float
) -> bool:
    low, high = np.clip(
        [math.floor(min_rank), math.ceil(max_rank)], 1, len(sorted_values)
    )
    return sorted_values[low - 1] <= value <= sorted_values[high - 1]


def test_approx_percentiles_are_within_one_percent_rank_error(spark, tables):
    exact = query_values_by_pair(
        tables,
        """SELECT area, month, list(minutes::DOUBLE ORDER BY minutes)
        FROM (SELECT *, unnest([left(incident_date, 7), 'ALL']) AS month FROM area_fires)
        WHERE day IS NOT NULL AND minutes IS NOT NULL GROUP BY ALL""",
    )
    for area, month, n, p50, p90 in estimates.approx_response_percentiles(
        spark, tables
    ).collect():
        minutes = exact.pop((area, month))
        assert n == len(minutes) and p50 <= p90
        assert is_within_rank_bounds(
            p50, minutes, 0.49 * n, 0.51 * n
        ) and is_within_rank_bounds(p90, minutes, 0.89 * n, 0.91 * n)
    assert not exact


def test_approx_distinct_counts_are_within_five_percent(spark, tables):
    exact = query_values_by_pair(
        tables,
        """SELECT 'NYC', batch_no, list(incident_number) FROM nyc_raw GROUP BY ALL
        UNION ALL SELECT 'LA', batch_no, list(incident_number) FROM la_raw GROUP BY ALL""",
    )
    seen = {"NYC": set(), "LA": set()}
    for city, batch_no, n_records, batch_distinct, cumulative_distinct in rows(
        estimates.approx_distinct_incidents(spark, tables)
    ):
        incident_numbers = exact.pop((city, batch_no))
        seen[city] |= set(incident_numbers) - {None}
        assert n_records == len(incident_numbers)
        assert (batch_distinct, cumulative_distinct) == pytest.approx(
            (len(set(incident_numbers) - {None}), len(seen[city])), rel=0.05
        )
    assert not exact


def test_approx_distinct_counts_include_empty_string_but_not_null(spark, tmp_path):
    records = [
        make_nyc_record(),
        make_nyc_record(incident_number="", batch_no=2),
        make_nyc_record(batch_no=3),
    ]
    data_dir = write_tables(tmp_path, nyc_raw=make_raw_rows(records))
    estimates_df = estimates.approx_distinct_incidents(spark, data_dir)
    assert rows(estimates_df.drop("city", "n_records")) == [
        (1, 0, 0),
        (2, 1, 1),
        (3, 0, 1),
    ]


def test_stratified_sample_is_complete_weighted_and_spread_across_ids(spark, tables):
    strata = query_values_by_pair(
        tables,
        "SELECT city, period, map(list(incident_id), list(minutes::DOUBLE)) FROM response_times GROUP BY ALL",
    )
    sample = (
        distributions.period_stratified_sample(spark, tables)
        .toPandas()
        .sort_values("sample_no")
    )
    for stratum, stratum_sample in sample.groupby(["city", "period"]):
        minutes_by_id = dict(strata.pop(stratum))
        ids, sample_size = list(stratum_sample["incident_id"]), min(
            100, len(minutes_by_id)
        )
        assert list(stratum_sample["sample_no"]) == list(
            range(1, sample_size + 1)
        ) and ids == sorted(set(ids))
        assert list(stratum_sample["response_minutes"]) == [
            minutes_by_id[incident_id] for incident_id in ids
        ]
        assert set(stratum_sample["weight"]) == {len(minutes_by_id) / sample_size}
        assert (
            sample_size < 100
            or 25
            <= (stratum_sample["incident_id"] <= np.median(list(minutes_by_id))).sum()
            <= 75
        )
    assert not strata


@pytest.mark.parametrize(
    "query",
    [distributions.period_stratified_sample, distributions.bootstrap_p90_intervals],
)
def test_sampling_is_independent_of_row_order(spark, tmp_path, query):
    history = made_up.awkward_tables()["nyc_history"]
    original_dir, reversed_dir = (
        write_tables(tmp_path / str(step), nyc_history=history[::step])
        for step in (1, -1)
    )
    assert rows(query(spark, original_dir)) == rows(query(spark, reversed_dir))


def test_bootstrap_intervals_match_row_level_resampling(spark, tables):
    strata = query_values_by_pair(
        tables,
        """SELECT city, period, list(minutes::DOUBLE ORDER BY minutes) FROM response_times
        GROUP BY ALL HAVING count(*) >= 30""",
    )
    rng = np.random.default_rng(0)
    for city, period, n, p90, low, high in distributions.bootstrap_p90_intervals(
        spark, tables
    ).collect():
        minutes = strata.pop((city, period))
        p90_index = -(-9 * n // 10) - 1
        resampled_p90s = np.partition(rng.choice(minutes, (1000, n)), p90_index)[
            :, p90_index
        ]
        bounds = np.quantile(
            resampled_p90s, [0.005, 0.06, 0.94, 0.995], method="inverted_cdf"
        )
        assert (n, p90) == (len(minutes), minutes[p90_index])
        assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]
    assert not strata


def test_constant_values_produce_no_rounding_artifacts(spark, tmp_path):
    history = [
        make_incident(n, "0.10", f"0{n % 7}:00", f"2023-0{n % 3 + 1}-{n % 28 + 1:02d}")
        for n in range(200)
    ]
    data_dir = write_tables(
        tmp_path,
        nyc_history=history,
        la_history=history[:37],
        areas=[{"area_id": 1, "area": "NORTH"}],
        incident_areas=[{"incident_id": n, "area_id": 1} for n in range(200)],
    )
    effect_df = time_of_day.time_of_day_effect(spark, data_dir).drop(
        "city", "num_incidents"
    )
    assert set(rows(effect_df)) == {(4, None, None, "00:00 - 01:59", "00:00 - 01:59")}
    assert set(
        rows(
            comparison.city_gap_significance(spark, data_dir),
            "diff_minutes",
            "significant",
        )
    ) == {(0.0, False)}
    assert set(rows(robust.clipped_period_means(spark, data_dir), "n_dropped")) == {
        (0,)
    }
    assert rows(trends.area_response_shift(spark, data_dir), "shift_date") == [
        ("2023-02-01",)
    ]


@pytest.mark.parametrize(("n_usual", "n_dropped"), [(9, 0), (10, 1)])
def test_clipping_keeps_value_at_exactly_three_standard_deviations(
    spark, tmp_path, n_usual, n_dropped
):
    history = [make_incident(n, "4.10") for n in range(n_usual)] + [
        make_incident(99, "77.77")
    ]
    clipped_df = robust.clipped_period_means(
        spark, write_tables(tmp_path, nyc_history=history)
    )
    assert rows(clipped_df, "n_dropped") == [(n_dropped,)]
