"""Station availability and occupancy over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import clock
from fleetlens.functions.clock import HOUR_S
from fleetlens.operators.measures import Measure
from fleetlens.operators.spells import find_periods
from fleetlens.operators.timeline import Timeline


def clean_station_readings(station_reports: DataFrame) -> DataFrame:
    """Deduplicate valid reports by station and report time, keeping the lowest ``bikes`` count."""
    return (
        station_reports.filter(
            "station_id IS NOT NULL AND last_reported > 0 AND num_bikes_available >= 0"
        )
        .groupBy("station_id", "last_reported")
        .agg(F.min("num_bikes_available").alias("bikes"))
    )


def find_station_empty_periods(station_reports: DataFrame) -> DataFrame:
    """Find each period in which a station was empty, and how long it took to refill."""
    is_empty = F.expr("bikes = 0")
    measures = {"readings": Measure(is_empty.cast("long"), F.sum)}
    empty_periods = find_periods(
        clean_station_readings(station_reports), "station_id", is_empty, measures
    )
    return empty_periods.selectExpr(
        "station_id",
        "started_at",
        "last_at AS last_empty_at",
        "ended_at AS refilled_at",
        "readings",
        "duration_s",
    )


def compute_time_weighted_availability(
    station_reports: DataFrame, max_age_s: int = HOUR_S
) -> DataFrame:
    """Compute availability per station and UTC hour, weighted by duration, not report count.

    Each reading is carried forward until the station's next one, for at most ``max_age_s``.
    """
    periods = (
        Timeline.by_value(
            clean_station_readings(station_reports), ["station_id"], ["last_reported"]
        )
        .walk(following=["last_reported"])
        .selectExpr(
            "station_id",
            "bikes",
            "last_reported AS from_s",
            f"least(next_last_reported, try_add(last_reported, {max_age_s})) AS until_s",
        )
    )
    hours_expr = f"sequence(from_s - from_s % {HOUR_S}, until_s - 1, {HOUR_S})"
    return (
        periods.selectExpr("*", f"explode({hours_expr}) AS hour_s")
        .selectExpr(
            "*",
            f"least(until_s, hour_s + {HOUR_S}) - greatest(from_s, hour_s) AS held_s",
        )
        .groupBy("station_id", clock.instant("hour_s").alias("hour_utc"))
        .agg(
            F.sum("held_s").alias("covered_s"),
            F.expr("sum(if(bikes = 0, held_s, 0)) AS empty_s"),
            F.expr("sum(double(bikes) * held_s) / sum(held_s) AS avg_bikes_available"),
        )
    )


def compute_daily_occupancy(snapshots: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute daily station occupancy and mismatches between available and parked counts."""
    # Pre-aggregate polls by vehicle count to reduce the join to a few rows per station and day.
    poll_counts = (
        snapshots.filter("station_id IS NOT NULL AND dt IS NOT NULL")
        .groupBy("station_id", "dt", "vehicles_parked")
        .agg(
            F.count("*").alias("polls"),
            F.expr(
                "count_if(num_bikes_available != vehicles_parked) AS mismatched_polls"
            ),
        )
    )
    return (
        poll_counts.join(
            stations.select("station_id", "capacity"), "station_id", "left"
        )
        .selectExpr("*", "if(capacity > 0, capacity, NULL) AS places")
        .groupBy("station_id", "dt")
        .agg(
            F.sum("polls").alias("polls"),
            F.max("capacity").alias("capacity"),
            F.expr(
                "sum(vehicles_parked / places * polls) / sum(polls) AS avg_occupancy"
            ),
            F.expr(
                "sum(int(vehicles_parked >= places) * polls) / sum(polls) AS full_share"
            ),
            F.sum("mismatched_polls").alias("mismatched_polls"),
        )
    )
