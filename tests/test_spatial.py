"""Tests that the spatial grid join returns the same pairs as a brute-force distance join."""

import math
import random
import re

import pytest

from fleetlens.operators.spatial import (
    snap_to_nearest_station,
    join_stations_within_radius,
)
from tests.builders import HOME, frame, great_circle_m, offset
from tests.compare import get_physical_plan, collect_sorted_rows

POINTS_DDL = "point int, lat double, lon double"
STATIONS_DDL = "station_id string, latitude double, longitude double"
EDGE_CASE_COORDINATES = [
    HOME,
    (0.0, 0.0),
    (-33.0, 180.0),
    (89.9999, 10.0),
    (-89.998, -120.0),
]


@pytest.fixture(autouse=True, params=["few stations", "too many to broadcast"])
def regime(request):
    """Run each test on both the broadcast path and the path used for large inputs."""
    if request.param != "few stations":
        request.getfixturevalue("nothing_is_small")


@pytest.mark.parametrize("radius_m", [2.0, 200.0, 30_000.0])
def test_radius_join_and_snapping_match_brute_force(spark, radius_m):
    rng = random.Random(4)

    def sample_positions(count: int) -> list[tuple[float, float]]:
        return [
            offset(origin, rng.uniform(-3, 3) * radius_m, rng.uniform(-3, 3) * radius_m)
            for origin in EDGE_CASE_COORDINATES
            for _ in range(count)
        ]

    positions = sample_positions(80)
    station_coords = {
        f"s{index:03d}": coords for index, coords in enumerate(sample_positions(20))
    }
    within_radius = sorted(
        (point, great_circle_m(position, coords), station)
        for point, position in enumerate(positions)
        for station, coords in station_coords.items()
        if great_circle_m(position, coords) < radius_m
    )
    points = frame(
        spark,
        POINTS_DDL,
        [(point, *position) for point, position in enumerate(positions)],
    )
    stations = frame(
        spark,
        STATIONS_DDL,
        [(station, *coords) for station, coords in station_coords.items()],
    )

    pairs = collect_sorted_rows(
        join_stations_within_radius(points, stations, radius_m), "point", "station_id"
    )
    assert len(pairs) > 400
    assert pairs == sorted((point, station) for point, _, station in within_radius)

    nearest = dict.fromkeys(range(len(positions))) | {
        p: station for p, _, station in within_radius[::-1]
    }
    snapped = snap_to_nearest_station(points, stations, radius_m)
    assert collect_sorted_rows(snapped, "point", "station_id") == list(nearest.items())


def test_snapping_handles_radius_limit_ties_nulls_and_invalid_coordinates(spark):
    stations = [
        ("b", *HOME),
        ("a", *HOME),
        (None, *HOME),
        (None, 0.0, 0.0),
        ("behind the nameless", 0.0, 0.001),
        ("west", 0.0, 9.9990234375),
        ("east", 0.0, 10.0009765625),
        ("unlocated", None, HOME[1]),
        ("faulty", math.nan, math.inf),
    ]
    expected = [
        (offset(HOME, 199, 0), "a"),
        (offset(HOME, 201, 0), None),
        ((0.0, 0.0), None),
        ((0.0, 10.0), "east"),
        ((None, HOME[1]), None),
        ((math.nan, math.inf), None),
    ]
    points = frame(
        spark, POINTS_DDL, [(n, *position) for n, (position, _) in enumerate(expected)]
    )
    snapped = snap_to_nearest_station(points, frame(spark, STATIONS_DDL, stations))
    assert collect_sorted_rows(snapped, "point", "station_id") == list(
        enumerate(s for _, s in expected)
    )


def test_snapping_dense_stations_computes_each_distance_once(spark):
    rng = random.Random(5)
    positions = [
        offset(HOME, rng.uniform(-70, 70), rng.uniform(-70, 70)) for _ in range(600)
    ]
    station_coords = {
        f"s{index:03d}": coords for index, coords in enumerate(positions[:400])
    }
    points = frame(
        spark,
        POINTS_DDL,
        [(index, *position) for index, position in enumerate(positions)],
    )
    stations = frame(
        spark,
        STATIONS_DDL,
        [(station, *coords) for station, coords in station_coords.items()],
    )
    snapped = snap_to_nearest_station(points, stations)
    plan = get_physical_plan(snapped)
    assert (
        plan.count("ASIN(")
        == len(re.findall(r"^\(\d+\) \w+Join", plan, re.MULTILINE))
        == 1
    )
    nearest = [
        min(station_coords, key=lambda s: great_circle_m(position, station_coords[s]))
        for position in positions
    ]
    assert collect_sorted_rows(snapped, "point", "station_id") == list(
        enumerate(nearest)
    )
