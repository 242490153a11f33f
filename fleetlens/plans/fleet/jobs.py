"""Jobs for vehicle battery health, service status and utilization."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import (
    absences,
    batteries,
    demand,
    insights,
    revenue,
    sketches,
    vehicles,
)
from fleetlens.operators.trip_details import build_detailed_trips
from fleetlens.plans.run import Run
from fleetlens.settings import DEFAULTS, Settings


def fleet_battery_weighted(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the fleet-wide weighted battery level and low-battery share per hour."""
    return insights.compute_weighted_fleet_battery(
        Run(spark, data_dir, settings).fleet_health
    )


def vehicles_out_of_service_hourly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the vehicles that are disabled or low on battery in each hour."""
    run = Run(spark, data_dir, settings)
    return vehicles.count_out_of_service_hourly(
        run.vehicle_snapshots, settings.low_battery
    )


def vehicle_supply_grid(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count rentable vehicles per hour and grid cell, whether or not they are at a station."""
    run = Run(spark, data_dir, settings)
    return vehicles.build_vehicle_supply_grid(
        run.vehicle_snapshots, settings.low_battery
    )


def vehicle_downtime_spells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List every period in which a vehicle was disabled or low on battery."""
    run = Run(spark, data_dir, settings)
    return vehicles.find_vehicle_downtime_periods(
        run.table("vehicle_reports"), settings.low_battery
    )


def vehicle_plan_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the periods in which each vehicle was offered under each plan, including conflicts."""
    return vehicles.build_vehicle_plan_history(
        Run(spark, data_dir, settings).vehicle_snapshots
    )


def vehicle_daily_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate trip count, minutes and revenue per vehicle and day, including idle days."""
    run = Run(spark, data_dir, settings)
    return revenue.compute_daily_vehicle_usage(run.priced_trips, run.vehicle_snapshots)


def concurrent_rides_hourly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the peak number of concurrent trips per hour, for fleet sizing."""
    return demand.compute_hourly_peak_concurrency(Run(spark, data_dir, settings).trips)


def vehicle_feed_absences(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List every period in which a vehicle was missing from the feed, and where it reappeared."""
    return absences.find_vehicle_feed_absences(
        Run(spark, data_dir, settings).table("vehicle_reports")
    )


def time_to_next_ride(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate survival curves for idle time between trips, with and without a low battery."""
    snapshots = Run(spark, data_dir, settings).vehicle_snapshots
    trips = build_detailed_trips(snapshots, settings.trip_rules)
    idle_times = absences.compute_idle_times(trips, snapshots, settings.low_battery)
    return absences.compute_survival_curves(idle_times)


def battery_recharge_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect battery swaps and recharges from jumps in each vehicle's charge."""
    run = Run(spark, data_dir, settings)
    return batteries.detect_recharge_events(run.table("vehicle_reports"))


def battery_wear_by_vehicle(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each vehicle's implied range on a full charge with its type's rated range."""
    run = Run(spark, data_dir, settings)
    return batteries.estimate_battery_wear(
        run.table("vehicle_reports"),
        run.table("vehicle_type_listings"),
        settings.low_battery,
    )


def approx_active_vehicles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store daily sketches of the active fleet, and estimate its size per day and trailing week."""
    run = Run(spark, data_dir, settings)
    daily_sketches = sketches.daily_vehicle_sketches(run.vehicle_snapshots)
    return sketches.estimate_active_vehicles(
        run.store("gold/daily_vehicle_sketches", daily_sketches)
    )


def approx_battery_percentiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate battery charge percentiles per hour and vehicle type."""
    return sketches.estimate_battery_percentiles(
        Run(spark, data_dir, settings).vehicle_snapshots
    )
