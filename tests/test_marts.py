"""Tests for hourly marts, station versions and analytics queries, using hand-computed values."""

from datetime import datetime

import pytest

from fleetlens.operators import availability, insights, listings, marts, quality
from fleetlens.operators.snapshots import station_snapshots, vehicle_snapshots
from tests.builders import NOON, frame, input_frame, listing, report
from tests.compare import collect_records, collect_sorted_rows

DST_REPEATED_HOUR = (1_729_989_000, 1_729_992_600)


def station_reports(spark, *readings: tuple):
    columns = ("station_id", "last_reported", "num_bikes_available")
    return input_frame(
        spark, "station_reports", [dict(zip(columns, row)) for row in readings]
    )


def build_fleet_mart(spark, reports: list[dict]):
    snapshots = vehicle_snapshots(input_frame(spark, "vehicle_reports", reports))
    return marts.mart_fleet_health_hourly(snapshots)


def test_averages_exclude_nulls_and_share_denominators_include_them(spark):
    reports = [report(0, 0, current_fuel_percent=charge) for charge in (0.1, 0.2, None)]
    [row] = collect_records(build_fleet_mart(spark, reports))
    assert (row["observations"], row["distinct_vehicles"], row["avg_range_m"]) == (
        3,
        1,
        None,
    )
    assert (row["avg_battery_pct"], row["low_battery_share"]) == pytest.approx(
        (0.15, 1 / 3)
    )


def test_fleet_battery_weights_vehicle_types_by_total_observations(spark):
    charges = [("a", 0.2), ("b", 0.8), ("b", 0.8), ("b", None), ("pedal", None)]
    reports = [
        report(0, 0, vehicle_type_id=type_id, current_fuel_percent=c)
        for type_id, c in charges
    ]
    [row] = collect_records(
        insights.compute_weighted_fleet_battery(build_fleet_mart(spark, reports))
    )
    assert row["fleet_avg_battery"] == pytest.approx((0.2 + 3 * 0.8) / 5)


def test_repeated_dst_hour_is_aggregated_into_one_row(spark):
    reports = station_reports(
        spark, ("s", DST_REPEATED_HOUR[0], 0), ("s", DST_REPEATED_HOUR[1], 3)
    )
    mart = marts.mart_station_utilization_hourly(station_snapshots(reports))
    assert collect_sorted_rows(mart) == [
        ("s", datetime(2024, 10, 27, 2), 2, 1.5, 0, 3, 0.5, 0.0)
    ]


def test_empty_share_ranking_weights_hours_equally_and_breaks_ties_by_id(spark):
    stocked_readings = [("half", NOON, 5)] * 9
    reports = station_reports(
        spark,
        *stocked_readings,
        ("half", NOON + 3_600, 0),
        (None, NOON, 0),
        ("dry", NOON, 0),
        ("z", 0, 1),
    )
    mart = marts.mart_station_utilization_hourly(station_snapshots(reports))
    assert collect_sorted_rows(insights.rank_stations_by_empty_share(mart, k=3)) == [
        (1, "dry", 1.0),
        (2, None, 1.0),
        (3, "half", 0.5),
    ]


def test_current_stations_uses_latest_timestamp_and_keeps_delisted_stations(spark):
    rows = [
        listing(0, 0, folder="restored", station_id="moved", name="old", lat=1.0),
        listing(
            0,
            1,
            folder="restored",
            station_id="gone",
            vehicle_capacity=[("a", 1), ("b", 2)],
        ),
        listing(60, 0, station_id="moved", name="first of two", lat=2.0),
        listing(60, 1, station_id="moved", name="new"),
    ]
    current = listings.current_stations(input_frame(spark, "station_listings", rows))
    assert collect_sorted_rows(current) == [
        ("gone", None, None, None, 3),
        ("moved", "new", None, None, 0),
    ]


def test_availability_series_uses_lowest_matching_station_id_and_sorts_by_hour(spark):
    stations = frame(
        spark,
        "station_id string, station_name string",
        [("b", "Gate"), ("a", "Gate"), ("c", "x")],
    )
    readings = [
        (station, NOON + 3_600 * hour, hour) for hour in (2, 0, 1) for station in "abc"
    ]
    mart = marts.mart_station_utilization_hourly(
        station_snapshots(station_reports(spark, ("a", None, 9), *readings))
    )
    series = collect_records(
        insights.get_station_availability_series(mart, stations, "Gate")
    )
    assert [(row["station_id"], row["max_bikes_available"]) for row in series] == [
        ("a", 0),
        ("a", 1),
        ("a", 2),
        ("a", 9),
    ]


def test_readings_are_forward_filled_for_at_most_one_hour(spark):
    reports = station_reports(spark, ("s", 3_600 + 1_800, 0), ("s", 7_200 + 900, 4))
    weighted = availability.compute_time_weighted_availability(reports)
    hourly_metrics = [row[2:] for row in collect_sorted_rows(weighted)]
    assert hourly_metrics == [(1_800, 1_800, 0), (3_600, 900, 3), (900, 0, 4)]


def test_empty_periods_end_at_restock_or_stay_open(spark):
    counts = {100: 0, 5_000: 0, 9_000: 2, 9_001: -1, 9_002: 1, 20_000: 0}
    reports = station_reports(
        spark, *(("s", second, bikes) for second, bikes in counts.items())
    )
    empty_periods = availability.find_station_empty_periods(reports)
    assert collect_sorted_rows(empty_periods, "readings", "duration_s") == [
        (1, 0),
        (2, 8_900),
    ]


def test_all_quality_checks_run_and_overall_status_is_returned(spark):
    rows = [("a", ""), ("a", "x"), ("a", "y"), ("A", "z"), (None, "v"), (None, "w")]
    tables = {"t": frame(spark, "id string, name string", rows)}
    rules = ("not_null", "unique")
    checks = [
        quality.Check("t", column, rule) for column in ("id", "name") for rule in rules
    ]
    results = quality.run_checks(tables, checks)
    assert collect_sorted_rows(results) == [
        ("t", "id", "not_null", 2, False),
        ("t", "id", "unique", 1, False),
        ("t", "name", "not_null", 0, True),
        ("t", "name", "unique", 0, True),
    ]
    assert not quality.log_check_results(results)
    assert quality.log_check_results(quality.run_checks(tables, checks[2:]))
    with pytest.raises(ValueError, match="unknown rule"):
        quality.run_checks(tables, [quality.Check("t", "id", "positive")])
    with pytest.raises(ValueError, match="no table"):
        quality.run_checks({}, checks)
