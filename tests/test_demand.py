"""Tests for peak concurrency, lost demand and speeding, using hand-computed expected values."""

from datetime import datetime, timedelta

import pytest

from fleetlens.operators.demand import (
    compute_hourly_peak_concurrency,
    estimate_lost_demand,
)
from fleetlens.operators.snapshots import vehicle_snapshots
from fleetlens.operators.zones import count_speeding_violations
from fleetlens.settings import SpeedRules
from tests.builders import NOON, frame, input_frame, listing, report
from tests.compare import collect_sorted_rows


def after_noon(minutes: int) -> datetime:
    return datetime(2025, 10, 22, 12) + timedelta(minutes=minutes)


def test_peak_concurrency_counts_trip_in_every_hour_it_spans(spark):
    minutes = [(50, 190), (55, 60), (185, 200), (190, 195), (400, 410)]
    intervals = [(after_noon(start), after_noon(end)) for start, end in minutes]
    trips = frame(
        spark, "departed_at timestamp_ntz, arrived_at timestamp_ntz", intervals
    )
    hourly = [
        (hour.hour, *metrics)
        for hour, *metrics in collect_sorted_rows(
            compute_hourly_peak_concurrency(trips)
        )
    ]
    assert hourly == [(12, 2, 2), (13, 0, 1), (14, 0, 1), (15, 2, 2), (18, 1, 1)]


def test_departures_from_empty_station_reduce_lost_demand(spark):
    # Both stations are stocked for six hours and then empty for three.
    reports = [
        {
            "station_id": station_id,
            "last_reported": NOON + 3_600 * hour,
            "num_bikes_available": bikes,
        }
        for station_id in ("a", "b")
        for hour, bikes in enumerate([1] * 6 + [0] * 3)
    ]
    minutes = {"a": [*range(0, 360, 30), 360, 539, 540], "b": [10, 400, 410]}
    rows = [
        (station_id, after_noon(minute))
        for station_id, times in minutes.items()
        for minute in times
    ]
    departures = frame(
        spark, "start_station_id string, departed_at timestamp_ntz", rows
    )
    lost_demand_df = estimate_lost_demand(
        departures, input_frame(spark, "station_reports", reports)
    )
    assert collect_sorted_rows(lost_demand_df) == [
        ("a", 6 * 3_600, 3 * 3_600, 12, 2, pytest.approx(3 * 2 - 2)),
        ("b", 6 * 3_600, 3 * 3_600, 1, 2, 0),
    ]


@pytest.mark.parametrize(
    ("kmh", "every_s", "rules", "expected"),
    [
        (30, 10, SpeedRules(), (29, 29, 0, 1)),
        (30, 1, SpeedRules(), (11, 11, 0, 0)),
        (8, 60, SpeedRules(), (30, 0, 0, 0)),
        (47, 60, SpeedRules(), (0, 0, 30, 0)),
        (47, 60, SpeedRules(max_speed_kmh=60), (30, 30, 0, 0)),
        (8, 301, SpeedRules(), (0, 0, 0, 30)),
    ],
)
def test_counts_every_step_in_speed_limited_zone(spark, kmh, every_s, rules, expected):
    reports = [report(n * every_s, n * every_s * kmh / 3.6) for n in range(31)]
    ring = [
        {"lon": lon, "lat": lat}
        for lon, lat in [(14, 49), (16, 49), (16, 51), (14, 51)]
    ]
    zones = [listing(0, zone_id="z", maximum_speed_kph=10, boundary=ring)]
    snapshots = vehicle_snapshots(input_frame(spark, "vehicle_reports", reports))
    counts = count_speeding_violations(
        snapshots, input_frame(spark, "zone_listings", zones), rules=rules
    )
    columns = ("steps", "speeding_steps", "implausible_steps", "untimed_steps")
    assert collect_sorted_rows(counts, *columns) == [expected]
