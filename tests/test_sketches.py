"""Tests that sketch estimates match the exact values within their error bounds."""

import math
from datetime import date

import pytest

from fleetlens.operators import sketches
from tests.compare import collect_sorted_rows


def assert_rank_within(
    estimate: float, values: list[float], quantile: float, tolerance: float
) -> None:
    sorted_values, n = sorted(values), len(values)
    min_rank = max(math.floor((quantile - tolerance) * n), 1)
    max_rank = min(math.ceil((quantile + tolerance) * n) + 1, n)
    assert (
        sorted_values[min_rank - 1] - 1e-6
        <= estimate
        <= sorted_values[max_rank - 1] + 1e-6
    )


def test_large_fleet_sketches_merge_over_any_date_range(spark):
    # 40,000 vehicles a day, of which 10,000 are new.
    snapshots = spark.range(400_000).selectExpr(
        "date_add(DATE '2025-10-01', int(id DIV 40000)) AS dt",
        "'scooter' AS vehicle_type_id",
        "string(id % 40000 + id DIV 40000 * 10000) AS vehicle_id",
    )
    daily_sketches = sketches.daily_vehicle_sketches(snapshots)
    for day, row in enumerate(
        collect_sorted_rows(sketches.estimate_active_vehicles(daily_sketches))
    ):
        assert row[3:] == pytest.approx(
            (40_000, 40_000 + 10_000 * min(day, 6)), rel=0.05
        )
    range_estimate = sketches.estimate_active_vehicles_between(
        daily_sketches, date(2025, 10, 2), date(2025, 10, 4)
    )
    assert collect_sorted_rows(range_estimate) == [
        ("scooter", pytest.approx(60_000, rel=0.05))
    ]
