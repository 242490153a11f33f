"""Hourly station utilization and fleet health marts.

Both marts group rows by the local hour of their report time, so a repeated stale report keeps
adding weight to its original hour. Means ignore nulls, while shares treat them as false.

Each mart is built from mergeable partial aggregates, which a final step converts to means
and shares. The incremental and streaming jobs store the same partial aggregates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.measures import Measure, aggregate, build_agg_exprs
from fleetlens.operators.snapshots import hour_as_time, measured_hour
from fleetlens.settings import LOW_BATTERY


def is_low_battery(threshold: float = LOW_BATTERY) -> Column:
    """Return whether the battery level is strictly below the threshold, or null if unknown."""
    return F.col("current_fuel_percent") < threshold


def utilization_measures() -> dict[str, Measure]:
    """Return the measure definitions for the station utilization mart."""
    return {
        "polls": _count_if("true"),
        "counted_polls": _count_if("num_bikes_available IS NOT NULL"),
        "empty_polls": _count_if("num_bikes_available = 0"),
        "renting_polls": _count_if("is_renting"),
        "bikes_total": Measure(F.expr("double(num_bikes_available)"), F.sum),
        "min_bikes_available": Measure(F.col("num_bikes_available"), F.min),
        "max_bikes_available": Measure(F.col("num_bikes_available"), F.max),
    }


def utilization_from_totals(totals: DataFrame, *extra_cols: str) -> DataFrame:
    """Build the station utilization mart from one row of totals per station and hour."""
    return hour_as_time(totals).selectExpr(
        "station_id",
        "hour",
        "polls",
        "try_divide(bikes_total, counted_polls) AS avg_bikes_available",
        "min_bikes_available",
        "max_bikes_available",
        "empty_polls / polls AS empty_share",
        "renting_polls / polls AS renting_share",
        *extra_cols,
    )


def mart_station_utilization_hourly(snapshots: DataFrame) -> DataFrame:
    """Compute availability, empty share and renting share per station and hour."""
    keys = ["station_id", measured_hour(snapshots)]
    return utilization_from_totals(aggregate(snapshots, keys, utilization_measures()))


def fleet_health_measures(low_battery: float = LOW_BATTERY) -> dict[str, Measure]:
    """Return the measure definitions for the fleet health mart."""
    return {
        "observations": _count_if("true"),
        "battery_readings": _count_if("current_fuel_percent IS NOT NULL"),
        "battery_total": Measure(F.col("current_fuel_percent"), F.sum),
        "min_battery_pct": Measure(F.col("current_fuel_percent"), F.min),
        "low_reports": _count_if(f"current_fuel_percent < {low_battery}D"),
        "range_readings": _count_if("current_range_meters IS NOT NULL"),
        "range_total": Measure(F.col("current_range_meters"), F.sum),
        "disabled_reports": _count_if("is_disabled"),
        "reserved_reports": _count_if("is_reserved"),
    }


def aggregate_vehicle_hours(
    snapshots: DataFrame, low_battery: float = LOW_BATTERY
) -> DataFrame:
    """Aggregate fleet totals per hour, type and vehicle to allow exact distinct vehicle counts."""
    keys = [measured_hour(snapshots), "vehicle_type_id", "vehicle_id"]
    return aggregate(snapshots, keys, fleet_health_measures(low_battery))


def fleet_health_from_totals(totals: DataFrame) -> DataFrame:
    """Build the fleet health mart from one row of totals per hour, type and vehicle."""
    totals_by_type = totals.groupBy("hour", "vehicle_type_id").agg(
        F.count("vehicle_id").alias("distinct_vehicles"),
        *build_agg_exprs(fleet_health_measures()),
    )
    return hour_as_time(totals_by_type).selectExpr(
        "hour",
        "vehicle_type_id",
        "observations",
        "distinct_vehicles",
        "try_divide(battery_total, battery_readings) AS avg_battery_pct",
        "min_battery_pct",
        "low_reports / observations AS low_battery_share",
        "try_divide(range_total, range_readings) AS avg_range_m",
        "disabled_reports / observations AS disabled_share",
        "reserved_reports / observations AS reserved_share",
    )


def mart_fleet_health_hourly(
    snapshots: DataFrame, low_battery: float = LOW_BATTERY
) -> DataFrame:
    """Compute battery (as a fraction), range and service metrics per hour and vehicle type."""
    return fleet_health_from_totals(aggregate_vehicle_hours(snapshots, low_battery))


def _count_if(condition: str) -> Measure:
    return Measure(F.expr(f"if({condition}, 1L, 0L)"), F.sum)
