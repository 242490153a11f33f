"""Tests that evaluate models against simple baselines on holdout data and check for leakage."""

import random
from collections import defaultdict
from dataclasses import replace
from datetime import timedelta
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.functions.clock import timestamp_ntz_literal
from fleetlens.models.faulty_trackers import (
    FAULT_FEATURES,
    TelemetryBaseline,
    compute_fault_features,
)
from fleetlens.models.station_demand import forecast_station_demand
from fleetlens.models.station_dryness import (
    StationStockoutModel,
    build_stockout_features,
)
from fleetlens.models.station_profiles import cluster_profiles
from fleetlens.models.trip_destination import TripDestinationModel
from fleetlens.plans.catalog import build_expected_sql
from fleetlens.plans.predictions import jobs
from fleetlens.plans.run import Run
from fleetlens.settings import DEFAULTS
from tests.builders import NOON, frame, input_frame, report
from tests.compare import (
    assert_results_equal,
    collect_records,
    collect_sorted_rows,
    run_duckdb,
)

HOLDOUT = DEFAULTS.holdout_from
HOUR = timedelta(hours=1)


@pytest.fixture(scope="module")
def week_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def snapped_trips(week_dir) -> list[dict]:
    return collect_records(
        run_duckdb(build_expected_sql("snap_trip_endpoints"), week_dir)
    )


@pytest.fixture(scope="module")
def station_mart(week_dir) -> list[dict]:
    rows = collect_records(
        run_duckdb(build_expected_sql("mart_station_utilization_hourly"), week_dir)
    )
    return [
        row for row in rows if row["station_id"] is not None and row["hour"] is not None
    ]


@pytest.fixture
def settings(tmp_path):
    return replace(DEFAULTS, output_root=str(tmp_path))


def test_destinations_fall_back_to_popular_stations(spark, tmp_path):
    ddl = "start_station_id string, end_station_id string, departed_at timestamp_ntz"
    history = frame(
        spark, ddl, [("a", "b", HOLDOUT), ("b", "a", HOLDOUT), ("c", "b", HOLDOUT)]
    )
    TripDestinationModel.fit(history).save(str(tmp_path))
    departures = frame(spark, ddl, [("a", None, HOLDOUT), ("new", None, HOLDOUT)])
    predictions = TripDestinationModel.load(spark, str(tmp_path)).predict(departures)
    assert collect_sorted_rows(
        predictions, "start_station_id", "guess_1", "guess_2", "guess_3"
    ) == [
        ("a", "b", None, None),
        ("new", "b", "a", None),
    ]


def test_stockout_model_beats_persistence_baseline(spark, week_dir, station_mart):
    stockouts = {
        (row["station_id"], row["hour"]): row["empty_share"] > 0 for row in station_mart
    }
    labels = {
        (s, h): stockouts[s, h + HOUR]
        for s, h in stockouts
        if h >= HOLDOUT and (s, h + HOUR) in stockouts
    }
    predictions = collect_sorted_rows(jobs.station_dry_next_hour_model(spark, week_dir))
    assert [row[:3] for row in predictions] == sorted(
        (*key, label) for key, label in labels.items()
    )
    assert all(0 <= row[3] <= 1 for row in predictions)
    baseline_brier = mean(stockouts[key] != label for key, label in labels.items())
    assert (
        mean((probability - label) ** 2 for _, _, label, probability in predictions)
        < baseline_brier
    )


def test_stockout_predictions_do_not_leak_future_data(spark, messy_dir, settings):
    jobs.station_dry_next_hour_model(spark, messy_dir, settings)
    model = StationStockoutModel.load(
        spark, f"{settings.output_root}/models/station_dryness"
    )
    mart = Run(spark, messy_dir).utilization
    up_to_cutoff = F.col("hour") <= timestamp_ntz_literal(HOLDOUT)
    with_future = model.predict(build_stockout_features(mart)).filter(up_to_cutoff)
    without_future = model.predict(build_stockout_features(mart.filter(up_to_cutoff)))
    columns = ["station_id", "hour", "probability"]
    assert_results_equal(with_future.select(columns), without_future.select(columns))


@pytest.mark.parametrize("outcome", [False, True])
def test_stockout_model_fits_single_class_training_data(spark, messy_dir, outcome):
    examples = build_stockout_features(Run(spark, messy_dir).utilization).filter(
        f"dry_next_hour = {outcome}"
    )
    predictions = StationStockoutModel.fit(examples).predict(examples)
    assert set(collect_sorted_rows(predictions, "probability")) == {(float(outcome),)}


def test_demand_forecast_ignores_departures_outside_training_window(spark):
    def forecast(departures: list[tuple]):
        df = frame(
            spark, "start_station_id string, departed_at timestamp_ntz", departures
        )
        return forecast_station_demand(df, DEFAULTS.history_from, HOLDOUT).drop(
            "departures"
        )

    history = [("ab"[lag % 2], HOLDOUT - lag * 5 * HOUR) for lag in range(1, 24)]
    outside_window = [
        ("a", HOLDOUT),
        ("new", HOLDOUT + HOUR),
        ("old", DEFAULTS.history_from - HOUR),
    ]
    assert_results_equal(forecast(history + outside_window * 9), forecast(history))


def test_cluster_inertia_is_close_to_best_kmeans_restart(spark, week_dir, station_mart):
    hourly = defaultdict(lambda: defaultdict(list))
    for row in station_mart:
        if row["avg_bikes_available"] is not None:
            hourly[row["station_id"]][row["hour"].hour].append(
                row["avg_bikes_available"]
            )
    means = {
        s: [mean(by_hour[h]) for h in range(24)]
        for s, by_hour in hourly.items()
        if len(by_hour) == 24
    }
    stations = sorted(station for station in means if max(means[station]) > 0)
    profiles = np.array(
        [np.divide(means[station], max(means[station])) for station in stations]
    )

    def compute_centroid_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [profiles[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return np.linalg.norm(profiles[:, None] - centroids, axis=2)

    def compute_kmeans_inertia(seed: int) -> float:
        initial_centroids = np.random.default_rng(seed).choice(
            profiles, 4, replace=False
        )
        labels = np.linalg.norm(profiles[:, None] - initial_centroids, axis=2).argmin(
            axis=1
        )
        for _ in range(20):
            labels = compute_centroid_distances(labels).argmin(axis=1)
        return (compute_centroid_distances(labels).min(axis=1) ** 2).sum()

    ids, peaks, labels, sizes, distances = zip(
        *collect_sorted_rows(jobs.station_profile_clusters(spark, week_dir))
    )
    assert list(ids) == stations
    assert peaks == pytest.approx([max(means[station]) for station in stations])
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3]
    assert list(sizes) == [labels.count(label) for label in labels]
    assert distances == pytest.approx(
        compute_centroid_distances(np.array(labels))[range(len(ids)), labels]
    )
    assert np.square(distances).sum() <= 1.1 * min(
        map(compute_kmeans_inertia, range(200))
    )


@pytest.mark.parametrize("shapes", [[0], [0, 0, 0], [0, 1, 1]])
def test_fewer_than_k_distinct_profiles_form_one_cluster_each(spark, shapes):
    ddl = "station_id string, peak_avg_bikes double, profile array<double>"
    rows = [(f"s{n}", 2.0, [float(shape)] * 24) for n, shape in enumerate(shapes)]
    stations, clusters = cluster_profiles(frame(spark, ddl, rows), restarts=1)
    assert collect_sorted_rows(stations, "cluster", "distance") == [
        (shape, 0.0) for shape in shapes
    ]
    assert collect_sorted_rows(clusters) == [
        (s, shapes.count(s), [s] * 24) for s in sorted(set(shapes))
    ]


def test_injected_tracker_faults_rank_first_with_matching_symptom(spark):
    rng = random.Random(6)

    def build_reports(vehicle: str, minute: int) -> list[dict]:
        second = 60 * minute
        north_m = 200 * min(minute % 50, 10) + 2_000 * (minute // 50) + rng.gauss(0, 2)
        reports_by_fault = {
            "flood": [report(second, north_m)] * 12,
            "freeze": [report(second, 0)],
            "drift": [report(second, 25 * minute)],
            "jump": [report(second, north_m + 9_000 * (minute % 7 == 0))],
            "clock": [report(second, north_m, last_reported=NOON + second - 10**7)],
        }
        healthy_reports = [report(second, north_m)]
        return [
            {**row, "bike_id": vehicle}
            for row in reports_by_fault.get(vehicle, healthy_reports)
        ]

    fleet = [*FAULT_FEATURES, *(f"sound-{n}" for n in range(30))]
    rows = [
        row
        for vehicle in fleet
        for minute in range(200)
        for row in build_reports(vehicle, minute)
    ]
    rows += [
        report(0, None, bike_id="seen once", last_reported=None),
        report(0, 0, bike_id=None),
    ]
    features = compute_fault_features(input_frame(spark, "vehicle_reports", rows))
    ranked = collect_records(
        TelemetryBaseline.fit(features).rank(features).orderBy("position")
    )
    assert [row["position"] for row in ranked] == list(range(1, 37))
    assert [row["is_suspect"] for row in ranked] == [True] * 5 + [False] * 31
    assert all(row["main_symptom"] == row["vehicle_id"] for row in ranked[:5])
