"""Streaming jobs that process all available input and return the sink table.

If an output root is configured, the next run resumes and reads only new files.
If a stream interval is configured, the job runs until its stream is stopped.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from fleetlens.incremental.latest import LatestVehicleState
from fleetlens.incremental.marts import FleetHealth, LowBatteryList, StationUtilization
from fleetlens.operators.snapshots import with_type_counts_as_text
from fleetlens.operators.trips import REPORT_COLUMNS
from fleetlens.plans.run import Run
from fleetlens.settings import DEFAULTS, Settings
from fleetlens.sources import feeds
from fleetlens.streaming.alerts import EmptyStationAlerts
from fleetlens.streaming.bronze import SnapshotStream
from fleetlens.streaming.observations import TimelyObservations
from fleetlens.streaming.runner import await_all, stream_into
from fleetlens.streaming.trips import LiveTrips

log = logging.getLogger(__name__)


def stream_vehicle_snapshots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append new vehicle documents to bronze, quarantining malformed ones."""
    return _stream_snapshots(Run(spark, data_dir, settings), feeds.VEHICLE_STATUS)


def stream_station_snapshots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append new station status documents to bronze, quarantining malformed ones."""
    run = Run(spark, data_dir, settings)
    return with_type_counts_as_text(_stream_snapshots(run, feeds.STATION_STATUS))


def stream_dedupe_observations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate and store on-time vehicle observations, which the feed repeats across polls."""
    run = Run(spark, data_dir, settings)
    table = TimelyObservations(spark, run.output("live/vehicle_observations"))
    await_all(
        stream_into(table, run.stream("vehicle_reports"), settings.stream_interval)
    )
    return table.read()


def stream_station_utilization_hourly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update the hourly station mart as status reports arrive."""
    run = Run(spark, data_dir, settings)
    table = StationUtilization(spark, run.output("live/station_utilization"), settings)
    reports = run.stream("station_reports").drop("vehicle_types_available")
    await_all(stream_into(table, reports, settings.stream_interval))
    return table.read().drop("last_fetched_at")


def stream_fleet_health_hourly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update the hourly fleet mart with exact vehicle counts as reports arrive."""
    run = Run(spark, data_dir, settings)
    table = FleetHealth(spark, run.output("live/fleet_health"), settings)
    await_all(
        stream_into(table, run.stream("vehicle_reports"), settings.stream_interval)
    )
    return table.read()


def stream_vehicle_trips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconstruct trips from the stream, writing each on completion or at the end of input."""
    run = Run(spark, data_dir, settings)
    path = run.output("live/vehicle_trips")
    table = LiveTrips(spark, path, settings.trip_rules, lateness_s=settings.lateness_s)
    reports = run.stream("vehicle_reports", in_fetch_order=True)
    await_all(
        stream_into(table, reports.select(*REPORT_COLUMNS), settings.stream_interval)
    )
    table.finish()
    log.info(
        "live trips: %(untimely)d untimely reports, %(late)d late ones",
        table.rows_left_out(),
    )
    return table.read()


def stream_latest_vehicle_state(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain a live table of every vehicle's latest position, battery level and status."""
    run = Run(spark, data_dir, settings)
    table = LatestVehicleState(spark, run.output("live/vehicle_state"))
    await_all(
        stream_into(table, run.stream("vehicle_reports"), settings.stream_interval)
    )
    return table.read()


def stream_dry_station_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Raise an alert for each sliding two-hour window in which a renting station stayed empty."""
    run = Run(spark, data_dir, settings)
    alerts = EmptyStationAlerts(spark, run.output("live/dry_station_alerts"))
    reports = run.stream("station_reports").select(*EmptyStationAlerts.COLUMNS)
    await_all(stream_into(alerts, reports, settings.stream_interval))
    return alerts.read()


def stream_low_battery_by_station(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain a work list for battery crews: low-battery vehicles by hour and nearest station."""
    run = Run(spark, data_dir, settings)
    table = LowBatteryList(run.stations, run.output("live/low_battery"), settings)
    await_all(
        stream_into(table, run.stream("vehicle_reports"), settings.stream_interval)
    )
    return table.read()


def _stream_snapshots(run: Run, feed: feeds.Feed) -> DataFrame:
    path = run.output(f"live/{feed.name}")
    interval = run.settings.stream_interval
    stream = SnapshotStream(
        run.document_stream(feed, path), feed, path, run.settings.time_zone
    )
    await_all(*stream.start(interval), *run.watcher.start(interval))
    return stream.read()
