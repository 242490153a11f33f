"""Test ride reconstruction rules on vehicle tracks with hand-calculated results."""

from datetime import datetime

import pytest

from fleetlens.operators import trip_details, trips
from fleetlens.operators.snapshots import vehicle_snapshots
from fleetlens.plans.run import Run
from fleetlens.settings import TripRules
from tests.builders import NOON, input_frame, report
from tests.compare import assert_results_equal, collect_records, collect_sorted_rows

SPRING_DST_TRANSITION = 1_711_846_800 - NOON


def make_minutely_reports(*north_offsets_m: float | None) -> list[dict]:
    return [
        report(60 * minute, north_m) for minute, north_m in enumerate(north_offsets_m)
    ]


def build_snapshots(
    spark, tracks: dict[str, list[dict]], time_zone: str = "Europe/Warsaw"
):
    rows = [
        {**row, "bike_id": vehicle_id}
        for vehicle_id, track in tracks.items()
        for row in track
    ]
    return vehicle_snapshots(input_frame(spark, "vehicle_reports", rows), time_zone)


# Case name -> (vehicle reports, expected (duration_min, distance_m) for each ride).
CASES = {
    "ride between two rests": (
        make_minutely_reports(0, 0, 0, 100, 200, 300, 400, 400, 400),
        [(4, 400)],
    ),
    "parked": (make_minutely_reports(0, 0, 0), []),
    "jitter": (make_minutely_reports(3, -3, 3, -3), []),
    "short shift": (make_minutely_reports(0, 40, 40), []),
    "moved while disabled": ([report(0, 0), report(60, 500, is_disabled=True)], []),
    "pause splits a ride": (
        make_minutely_reports(0, 100, 100, 200),
        [(1, 100), (1, 100)],
    ),
    "spans a reserved report": (
        [report(0, 0), report(60, 100, is_reserved=True), report(120, 200)],
        [(2, 200)],
    ),
    "null flag counts as set": ([report(0, 0), report(60, 100, is_disabled=None)], []),
    "there and back": (make_minutely_reports(0, 300, 0), []),
    "one second across a minute": ([report(59, 0), report(60, 100)], [(1, 100)]),
    "within one minute": ([report(0, 0), report(59, 100)], []),
    "no top speed": (make_minutely_reports(0, 5_000), [(1, 5_000)]),
    "too slow": ([report(0, 0), report(600, 60)], []),
    "lost position at the end": (make_minutely_reports(0, 100, None), [(2, 100)]),
    "lost position splits": (
        make_minutely_reports(0, 100, None, 300, 450),
        [(2, 100), (1, 150)],
    ),
    "repeated reports": (make_minutely_reports(0, 100, 200) * 3, [(2, 200)]),
    "undated report": (
        [*make_minutely_reports(0, 100), report(0, 900, last_reported=None)],
        [(1, 100)],
    ),
    "across many hours": (
        [report(3_000 * n, 2_000 * n) for n in range(9)],
        [(400, 16_000)],
    ),
    "spring clock change": (
        [report(SPRING_DST_TRANSITION - 60, 0), report(SPRING_DST_TRANSITION, 2_000)],
        [(61, 2_000)],
    ),
}


@pytest.fixture(scope="module")
def case_snapshots(spark):
    return build_snapshots(spark, {name: track for name, (track, _) in CASES.items()})


@pytest.fixture(scope="module")
def case_rides(case_snapshots):
    return collect_records(
        trips.fct_vehicle_trips(case_snapshots).orderBy("departed_at")
    )


@pytest.mark.parametrize("name", CASES)
def test_track_produces_expected_rides(case_rides, name):
    vehicle_rides = [ride for ride in case_rides if ride["vehicle_id"] == name]
    assert [
        (ride["duration_min"], round(ride["distance_m"])) for ride in vehicle_rides
    ] == CASES[name][1]


def test_ride_spans_last_stationary_report_to_last_moving_report(case_rides):
    [ride] = [
        ride for ride in case_rides if ride["vehicle_id"] == "ride between two rests"
    ]
    assert ride["departed_at"] == datetime(2025, 10, 22, 12, 2)
    assert ride["arrived_at"] == datetime(2025, 10, 22, 12, 6)


def test_rejected_segments_include_rejection_reason(case_snapshots):
    rejected_df = trips.classify_movement_segments(case_snapshots).filter(
        "verdict != 'trip'"
    )
    assert dict(collect_sorted_rows(rejected_df, "vehicle_id", "verdict")) == {
        "short shift": "too_short",
        "there and back": "too_short",
        "within one minute": "zero_minutes",
        "too slow": "too_slow",
    }


def test_thresholds_are_configurable(case_snapshots):
    lenient_rules = TripRules(jitter_m=1, min_trip_m=5, min_speed_kmh=0.1)
    rides = collect_records(trips.fct_vehicle_trips(case_snapshots, lenient_rules))
    assert {"jitter", "short shift", "too slow"} <= {
        ride["vehicle_id"] for ride in rides
    }


def test_utc_duration_is_unaffected_by_dst(spark):
    snapshots_df = build_snapshots(spark, {"v": CASES["spring clock change"][0]}, "UTC")
    assert collect_sorted_rows(
        trips.fct_vehicle_trips(snapshots_df), "duration_min"
    ) == [(1,)]


def test_splitting_oversized_slices_preserves_rides(spark, messy_dir):
    snapshots_df = Run(spark, messy_dir).vehicle_snapshots
    assert_results_equal(
        trips.fct_vehicle_trips(snapshots_df.repartition(5), max_slice_rows=20),
        trips.fct_vehicle_trips(snapshots_df),
    )


def test_path_includes_detour_across_hour_boundary(spark):
    track = [
        report(3_500, 0, current_fuel_percent=0.9),
        report(3_590, 500),
        report(3_650, 900, is_reserved=True),
        report(3_700, 300, current_fuel_percent=0.8),
        report(3_700, 300, current_fuel_percent=80.0),
    ]
    [ride] = collect_records(
        trip_details.compute_trip_path_and_battery(build_snapshots(spark, {"v": track}))
    )
    metrics = [
        ride[column] for column in ("points", "path_m", "detour_ratio", "battery_used")
    ]
    assert metrics == pytest.approx([3, 700, 7 / 3, 0.1])


def test_disabled_report_flags_relocation_only_mid_ride(spark, messy_dir):
    def make_track(disabled_at: int) -> list[dict]:
        return [
            report(3_540, 0),
            report(disabled_at, 100, is_disabled=True),
            report(3_660, 200),
        ]

    tracks = {
        "at start": make_track(3_540),
        "under way": make_track(3_600),
        "at end": make_track(3_660),
    }
    tiers = Run(spark, messy_dir).tiers
    relocations_df = trip_details.find_suspected_relocations(
        build_snapshots(spark, tracks), tiers
    )
    assert collect_sorted_rows(relocations_df, "vehicle_id", "moved_disabled") == [
        ("under way", True)
    ]
