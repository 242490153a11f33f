"""Check that incremental tables match a full rebuild despite failed, retried or late loads."""

import random
from itertools import pairwise

import pytest
from fleetlens.incremental.loads import split_by_fetch_time
from fleetlens.incremental.marts import StationUtilization
from fleetlens.incremental.trips import VehicleTrips
from fleetlens.operators.snapshots import vehicle_snapshots
from fleetlens.operators.trips import fct_vehicle_trips
from fleetlens.sources import ledger
from fleetlens.sources.inputs import read_input
from fleetlens.sources.ledger import LedgerTable
from tests.builders import NOON, frame, input_frame, report
from tests.compare import assert_results_equal, collect_sorted_rows
from tests.stops import stopped_at_commit

MIDNIGHT = 12 * 3_600
DAY = 86_400


def parts(spark, **values: int):
    return frame(spark, "part string, n int", values.items())


def test_ledger_commits_are_atomic_and_idempotent(spark, tmp_path):
    table = LedgerTable(spark, str(tmp_path))
    table.commit("first/*", parts(spark, a=1, b=2, c=3))
    initial_df = table.read()
    with stopped_at_commit(0):
        table.commit("second", parts(spark, a=4, b=5), replacing=["b", "c"])
    assert collect_sorted_rows(table.read()) == [(1,), (2,), (3,)]

    for _ in range(2):
        table.commit("second", parts(spark, a=4, b=5), replacing=["b", "c"])
    assert table.loads() == ["first/*", "second"]
    assert collect_sorted_rows(table.read()) == [(1,), (4,), (5,)]
    assert collect_sorted_rows(table.read(["b", "c"])) == [(5,)]
    assert collect_sorted_rows(initial_df) == [(1,), (2,), (3,)]
    assert sorted(path[-1] for path in table.superseded_folders()) == [
        "a",
        "b",
        "b",
        "c",
    ]


def test_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ledger, "_MAX_FOLDERS_PER_PART", 2)
    table = LedgerTable(spark, str(tmp_path))
    for n in range(5):
        table.commit(str(n), parts(spark, a=n))
        assert len(table.read().inputFiles()) <= 2
    assert collect_sorted_rows(table.read()) == [(n,) for n in range(5)]


def test_only_superseded_folders_from_current_run_expire(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ledger, "_GRACE_LOADS", 2)
    monkeypatch.setattr(ledger, "_LOADS_PER_FULL_ENTRY", 3)
    LedgerTable(spark, str(tmp_path)).commit("earlier run", parts(spark, a=0, b=0))
    table = LedgerTable(spark, str(tmp_path))
    for n in range(1, 8):
        table.commit(str(n), parts(spark, a=n), replacing=["a"])
    assert [path.split("/")[-2][0] for path in table.superseded_folders()] == [
        "0",
        "5",
        "6",
    ]
    reopened = LedgerTable(spark, str(tmp_path))
    assert collect_sorted_rows(reopened.read()) == [(0,), (7,)]
    assert reopened.parts_changed_by("earlier run") == [
        "a",
        "b",
    ] and not reopened.has_load("8")


def test_split_by_fetch_time_preserves_row_count(spark, messy_dir):
    reports = read_input(spark, messy_dir, "vehicle_reports")
    counts = {
        load_id: load.count() for load_id, load in split_by_fetch_time(reports, 5)
    }
    assert len(counts) == 5
    assert sum(counts.values()) == reports.count()


def test_late_report_rewrites_only_its_hourly_partition(spark, tmp_path):
    def make_station_reports(*hours: int):
        rows = [
            {"station_id": "s", "last_reported": NOON + 3_600 * hour} for hour in hours
        ]
        return input_frame(spark, "station_reports", rows)

    mart = StationUtilization(spark, str(tmp_path))
    mart.apply_load("first", make_station_reports(0, 1, 2))
    initial_files = set(mart.read().inputFiles())
    mart.apply_load("late", make_station_reports(1))
    [replaced_file] = initial_files - set(mart.read().inputFiles())
    assert "2025-10-22T13" in replaced_file
    assert [
        polls for _, polls in collect_sorted_rows(mart.read(), "hour", "polls")
    ] == [1, 2, 1]


def test_trip_load_scan_does_not_grow_with_history(spark, tmp_path, monkeypatch):
    def make_vehicle_reports(days: range):
        waypoints = [(0, 0), (60, 0), (120, 300), (180, 300), (240, 0), (300, 0)]
        rows = [
            report(day * DAY + offset_s, north_m)
            for day in days
            for offset_s, north_m in waypoints
        ]
        return input_frame(spark, "vehicle_reports", rows)

    original_read, folders_read = LedgerTable.read, {}

    def read_and_record_folders(table, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        table_files = (path for path in df.inputFiles() if table.path in path)
        folders_read[history_days] |= {
            (table.path, path.split("/")[-2]) for path in table_files
        }
        return df

    for history_days in (3, 30):
        table = VehicleTrips(spark, str(tmp_path / str(history_days)))
        table.apply_load("history", make_vehicle_reports(range(-history_days, 0)))
        folders_read[history_days] = set()
        with monkeypatch.context() as patch:
            patch.setattr(LedgerTable, "read", read_and_record_folders)
            table.apply_load("today", make_vehicle_reports(range(1)))
        assert table.read().count() == 2 * (history_days + 1)
        assert table.ledger.parts_changed_by("today") == ["2025-10-22"]
    assert len(folders_read[30]) == len(folders_read[3]) > 0


def test_late_reports_extend_split_and_cancel_trips(spark, tmp_path):
    other_vehicle_reports = [
        report(0, 0, bike_id="other"),
        report(60, 70, bike_id="other"),
    ]
    loads = {
        "ride": (
            [
                report(MIDNIGHT - 120, 0),
                report(MIDNIGHT + 60, 400),
                *other_vehicle_reports,
            ],
            [400],
        ),
        "extend": ([report(MIDNIGHT + 180, 900)], [900]),
        "split": ([report(MIDNIGHT - 1, 401)], [401, 500]),
        "cancel two days later": ([report(MIDNIGHT + 2 * DAY, 1_000)], [401]),
    }
    table = VehicleTrips(spark, str(tmp_path))
    for load_id, (reports, expected_distances_m) in loads.items():
        table.apply_load(load_id, input_frame(spark, "vehicle_reports", reports))
        stored_trips = collect_sorted_rows(table.read(), "departed_at", "distance_m")
        assert [round(distance_m) for _, distance_m in stored_trips] == [
            70,
            *expected_distances_m,
        ], load_id


def test_sparse_out_of_order_reports_match_full_rebuild(spark, tmp_path):
    """Use a few distant reports per day so that trips span whole days and reporting gaps."""
    rng, rows = random.Random(7), []
    for vehicle in [*"abcdefghijkl", None]:
        north_m = 0
        for offset_s in sorted(
            rng.sample(range(0, 12 * DAY, 600), rng.choice([6, 15, 40]))
        ):
            north_m += rng.choice([0, 60_000, 60_000])
            rows.append(
                report(
                    offset_s, north_m, bike_id=vehicle, is_disabled=rng.random() < 0.15
                )
            )
    rng.shuffle(rows)
    table = VehicleTrips(spark, str(tmp_path))
    load_boundaries = [0, len(rows) - 40, -25, -10, len(rows)]
    for start, stop in pairwise(load_boundaries):
        table.apply_load(
            str(stop), input_frame(spark, "vehicle_reports", rows[start:stop])
        )
        cumulative_snapshots = vehicle_snapshots(
            input_frame(spark, "vehicle_reports", rows[:stop])
        )
        assert_results_equal(table.read(), fct_vehicle_trips(cumulative_snapshots))
