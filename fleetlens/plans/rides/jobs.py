"""Jobs that inspect trip reconstruction and analyze the resulting trips."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import trip_details, trips
from fleetlens.plans.run import Run
from fleetlens.settings import DEFAULTS, Settings


def dedupe_observations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate vehicle reports across polls, returning one row per observation."""
    return trips.dedupe_observations(Run(spark, data_dir, settings).polled_vehicles)


def position_steps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each vehicle's track in order, with the distance and movement group of every step."""
    run = Run(spark, data_dir, settings)
    return trips.compute_position_steps(
        run.vehicle_snapshots, settings.trip_rules.jitter_m
    )


def movement_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List every candidate trip with the reason it was accepted or rejected."""
    run = Run(spark, data_dir, settings)
    return trips.classify_movement_segments(run.vehicle_snapshots, settings.trip_rules)


def trip_path_and_battery(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the path length, detour and battery usage of each trip."""
    run = Run(spark, data_dir, settings)
    return trip_details.compute_trip_path_and_battery(
        run.vehicle_snapshots, settings.trip_rules
    )


def suspected_relocations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find trips that look like van relocations or GPS errors, with their attributed fares."""
    run = Run(spark, data_dir, settings)
    return trip_details.find_suspected_relocations(
        run.vehicle_snapshots, run.tiers, settings.trip_rules
    )


def trip_threshold_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare trip counts and lengths across twelve threshold combinations."""
    return trip_details.sweep_trip_thresholds(
        Run(spark, data_dir, settings).vehicle_snapshots
    )
