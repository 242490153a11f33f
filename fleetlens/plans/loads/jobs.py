"""Jobs that incrementally update a stored table from unprocessed input files."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.incremental.latest import StationDimension
from fleetlens.incremental.marts import StationUtilization
from fleetlens.incremental.trips import VehicleTrips
from fleetlens.operators.trips import REPORT_COLUMNS
from fleetlens.plans.run import Run
from fleetlens.settings import DEFAULTS, Settings
from fleetlens.streaming.runner import backfill


def merge_station_dimension(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert each batch of station listings into the station dimension."""
    run = Run(spark, data_dir, settings)
    table = StationDimension(spark, run.output("incremental/stations"))
    return backfill(table, run.stream("station_listings"))


def incremental_station_utilization(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update the hourly station mart, rewriting only the hours affected by each batch."""
    run = Run(spark, data_dir, settings)
    table = StationUtilization(
        spark, run.output("incremental/station_utilization"), settings
    )
    return backfill(
        table, run.stream("station_reports").drop("vehicle_types_available")
    )


def incremental_vehicle_trips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update the trips table incrementally, recomputing trips affected by late reports."""
    run = Run(spark, data_dir, settings)
    table = VehicleTrips(spark, run.output("incremental/vehicle_trips"), settings)
    return backfill(table, run.stream("vehicle_reports").select(*REPORT_COLUMNS))
