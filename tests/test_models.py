"""Tests for model accuracy on held-out data and for data leakage."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from sirenlake.models.daily_cycle import daily_cycle_fit
from sirenlake.models.district_clusters import district_profile_clusters
from sirenlake.models.fire_forecast import (
    area_fire_forecast,
    calendar_weights,
    forecast_area_incidents,
)
from sirenlake.models.response_time import response_time_model
from sirenlake.models.slow_response import slow_response_classifier
from sirenlake.sql import prepend_views
from tests import made_up
from tests.comparison import assert_same_rows, rows, run_sql
from tests.made_up import (
    make_la_record,
    make_nyc_record,
    make_raw_rows,
    make_incident,
    write_tables,
)


def table(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, prepend_views(sql)).to_pandas()


def split(examples: pd.DataFrame, column: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    time_steps = sorted(set(examples[column]))
    is_held_out = examples[column] >= time_steps[-math.ceil(len(time_steps) / 5)]
    return examples[~is_held_out], examples[is_held_out].sort_values("seq")


def test_response_time_model_beats_training_median_baseline(spark, sample_tables):
    fires = table(
        sample_tables,
        """SELECT seq, incident_date, minutes::DOUBLE AS minutes FROM nyc_fires
        WHERE try_cast(incident_date AS DATE)::VARCHAR = incident_date""",
    )
    training, held_out = split(fires, "incident_date")
    result = response_time_model(spark, sample_tables).toPandas().sort_values("seq")
    assert (
        result[["seq", "response_minutes"]].values.tolist()
        == held_out[["seq", "minutes"]].values.tolist()
    )
    mae = (result["predicted_minutes"] - result["response_minutes"]).abs().mean()
    assert (
        mae <= 0.9 * (held_out["minutes"] - training["minutes"].median()).abs().mean()
    )


def test_slow_response_classifier_meets_auc_and_calibration_targets(
    spark, sample_tables
):
    responses = table(
        sample_tables,
        "SELECT seq, batch_no, wrapped_minutes::DOUBLE AS minutes FROM la_responses",
    )
    training, held_out = split(responses, "batch_no")
    threshold = sorted(training["minutes"])[-(-9 * len(training) // 10) - 1]
    result = (
        slow_response_classifier(spark, sample_tables).toPandas().sort_values("seq")
    )
    is_slow = result["is_slow"]
    probability = result["slow_probability"]
    assert (list(result["seq"]), list(is_slow)) == (
        list(held_out["seq"]),
        list(held_out["minutes"] > threshold),
    )
    roc_auc = (probability.rank()[is_slow].mean() - (is_slow.sum() + 1) / 2) / (
        ~is_slow
    ).sum()
    assert roc_auc >= 0.75
    assert probability.mean() == pytest.approx(is_slow.mean(), abs=0.03)


@pytest.mark.parametrize(
    ("model", "source", "outcome", "prediction"),
    [
        (
            response_time_model,
            "nyc_raw",
            {"incident_response_seconds_qy": "9000"},
            "predicted_minutes",
        ),
        (
            slow_response_classifier,
            "la_raw",
            {"on_scene_time_gmt": "3:3:3.3"},
            "slow_probability",
        ),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, awkward_tables, tmp_path, model, source, outcome, prediction
):
    baseline = model(spark, awkward_tables).select("seq", prediction).toArrow()
    assert baseline.num_rows and all(
        0 <= value < math.inf for value in baseline[prediction].to_pylist()
    )
    held_out_seqs = set(baseline["seq"].to_pylist())
    modified_rows = [
        {**row, **outcome} if row["seq"] in held_out_seqs else row
        for row in made_up.awkward_tables()[source]
    ]
    assert_same_rows(
        model(spark, write_tables(tmp_path, **{source: modified_rows})).select(
            "seq", prediction
        ),
        baseline,
    )


def test_models_handle_single_training_row_and_unseen_values(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        nyc_raw=make_raw_rows(
            [
                make_nyc_record("0001-01-01T", "120", None),
                make_nyc_record("0024-01-02T10:00", "60", alarm_box_number="1"),
            ]
        ),
        la_raw=make_raw_rows(
            [
                make_la_record(),
                make_la_record(arrived="09:00:00.0", batch_no=2, unit_type="NEW"),
            ]
        ),
    )
    assert rows(response_time_model(spark, data_dir)) == [(1, 1.0, pytest.approx(2.0))]
    ((seq, is_slow, probability),) = rows(slow_response_classifier(spark, data_dir))
    assert (seq, is_slow) == (1, True) and 0 <= probability < 0.5


def test_models_return_no_predictions_without_enough_history(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        nyc_raw=make_raw_rows([make_nyc_record()]),
        la_raw=make_raw_rows([make_la_record()]),
        nyc_history=[make_incident(1, "4.00")],
        areas=[{"area_id": 1, "area": "NORTH"}],
    )
    for model in (
        response_time_model,
        slow_response_classifier,
        area_fire_forecast,
        daily_cycle_fit,
    ):
        assert model(spark, data_dir).collect() == []


def test_forecast_beats_per_area_historical_mean_baseline(spark, large_tables):
    daily_counts = table(
        large_tables, "SELECT area, day::VARCHAR AS day, fires FROM area_days"
    )
    is_held_out = daily_counts["day"] >= sorted(set(daily_counts["day"]))[-28]
    result = area_fire_forecast(spark, large_tables).toPandas()
    assert sorted(result.iloc[:, :3].values.tolist()) == sorted(
        daily_counts[is_held_out].values.tolist()
    )
    historical_mean = result["area"].map(
        daily_counts[~is_held_out].groupby("area")["fires"].mean()
    )
    errors = [
        (result["num_incidents"] - predicted).abs().sum()
        for predicted in (result["forecast_incidents"], historical_mean)
    ]
    assert errors[0] < 0.9 * errors[1]


def test_calendar_weights_recover_yearly_and_weekly_seasonality_despite_outliers():
    days = [date(2022, 1, 1) + timedelta(n) for n in range(500)]
    true_rates = 1000 * np.exp(
        [
            0.3 * math.sin(2 * math.pi * n / 365.25) + 0.2 * (n % 7 < 2)
            for n in range(500)
        ]
    )
    fires_by_day = {
        day: int(count) * (5 if n % 28 == 3 else 1)
        for n, (day, count) in enumerate(zip(days[:400], true_rates))
    }
    scale = true_rates[400:] / calendar_weights(fires_by_day, days[400:])
    assert scale.max() / scale.min() < 1.05


def test_forecast_model_trains_on_full_four_year_history(spark):
    days = [date(2019, 1, 1) + timedelta(n) for n in range(4 * 365 + 28)]
    true_rates = 200 * np.exp(
        [
            0.3 * math.cos(2 * math.pi * n / 365.25) + 0.2 * (n % 7 < 2)
            for n in range(len(days))
        ]
    )
    fires = np.random.default_rng(0).poisson(true_rates)
    areas_df = spark.createDataFrame([("BUSY",), ("QUIET",)], "area string")

    def run_forecast(counts: np.ndarray, train_slice: slice) -> list[float]:
        history = [
            ("BUSY", day, int(count))
            for day, count in zip(days[train_slice], counts[train_slice])
        ]
        history = spark.createDataFrame(
            history, "area string, day date, num_incidents long"
        )
        return [
            row[2]
            for row in rows(
                forecast_area_incidents(
                    areas_df, history, days[train_slice], days[-28:]
                )
            )
        ]

    full_history_forecast = run_forecast(fires, slice(-28))
    assert full_history_forecast == pytest.approx(
        [*true_rates[-28:], *[0] * 28], rel=0.03
    )
    busier_first_year = np.where(np.arange(len(days)) < 100, 2 * fires, fires)
    assert run_forecast(busier_first_year, slice(-28)) != pytest.approx(
        full_history_forecast, rel=1e-4
    )
    assert run_forecast(fires, slice(-31, -28))[:28] == pytest.approx(
        list(true_rates[-28:]), rel=0.3
    )


def test_held_out_fires_do_not_leak_into_forecast(spark, awkward_tables, tmp_path):
    baseline = area_fire_forecast(spark, awkward_tables).drop("num_incidents").toArrow()
    assert baseline.num_rows and all(
        0 <= value < math.inf for value in baseline["forecast_incidents"].to_pylist()
    )
    tables = made_up.awkward_tables()
    held_out_dates = set(baseline["incident_date"].to_pylist())
    held_out_ids = {
        row["incident_id"]
        for row in tables["nyc_history"]
        if row["incident_date"] in held_out_dates
    }
    tables["incident_areas"] += [
        link for link in tables["incident_areas"] if link["incident_id"] in held_out_ids
    ] * 5
    assert_same_rows(
        area_fire_forecast(spark, write_tables(tmp_path, **tables)).drop(
            "num_incidents"
        ),
        baseline,
    )


def test_daily_cycle_matches_row_level_least_squares_fit(spark, awkward_tables):
    def build_design_matrix(hours):
        x = 2 * np.pi * np.asarray(hours) / 24
        return np.column_stack(
            [np.ones(len(x)), np.sin(x), np.cos(x), np.sin(2 * x), np.cos(2 * x)]
        )

    incidents = table(
        awkward_tables,
        r"""SELECT city, epoch(try_cast(time_hhmm AS TIME)) / 3600 AS hour, minutes::DOUBLE AS minutes
        FROM response_times
        WHERE regexp_full_match(time_hhmm, '([01]\d|2[0-3]):[0-5]\d')""",
    )
    expected = []
    for city, group in incidents.groupby("city"):
        fitted = (
            build_design_matrix(range(24))
            @ np.linalg.lstsq(
                build_design_matrix(group["hour"]), group["minutes"], rcond=None
            )[0]
        )
        expected += [
            (city, hour, pytest.approx(value), len(group))
            for hour, value in enumerate(fitted)
        ]
    assert rows(daily_cycle_fit(spark, awkward_tables)) == expected


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_each_district_is_assigned_to_nearest_centroid(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    responses = table(data_dir, "SELECT first_in_district, period FROM la_responses")
    counts = pd.crosstab(responses["first_in_district"], responses["period"])
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result = (
        district_profile_clusters(spark, data_dir)
        .toPandas()
        .set_index("first_in_district")
        .sort_index()
    )
    assert result["num_responses"].to_dict() == counts.sum(axis=1).to_dict()
    assert list(result["cluster_no"].unique()) == [1, 2, 3, 4]

    centroids = profiles.groupby(result["cluster_no"]).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert list(distances.argmin(axis=1) + 1) == list(result["cluster_no"])
    assert list(result["distance"]) == pytest.approx(list(distances.min(axis=1)))
    assert (result["distance"] ** 2).sum() <= 0.75 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize(
    ("hours", "clusters"),
    [
        ([1, 1, 1], [1, 1, 1]),
        ([9, 1, 9, 1, 1], [1, 2, 1, 2, 2]),
        ([1, 1, 3, 5, 1, 7], [1, 1, 2, 3, 1, 4]),
    ],
)
def test_identical_profiles_share_a_cluster_and_no_cluster_is_empty(
    spark, tmp_path, hours, clusters
):
    records = [
        make_la_record(f"{hour}:0:0.0", first_in_district=f"D{n}")
        for n, hour in enumerate(hours)
    ]
    result = rows(
        district_profile_clusters(
            spark, write_tables(tmp_path, la_raw=make_raw_rows(records))
        )
    )
    assert [row[2:] for row in result] == [(cluster, 0.0) for cluster in clusters]
