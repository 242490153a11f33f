"""Hourly marts that rewrite only the partitions affected by a load, including by late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import clock
from fleetlens.incremental.loads import IncrementalTable, hour_partition
from fleetlens.incremental.totals import IncrementalAggregate
from fleetlens.operators import marts, snapshots
from fleetlens.operators.measures import Measure
from fleetlens.operators.spatial import NearestStationIndex
from fleetlens.settings import DEFAULTS, Settings
from fleetlens.sources.ledger import PART, LedgerTable


class StationUtilization(IncrementalTable):
    """Hourly station utilization mart, including the latest fetch time for each row."""

    def __init__(self, spark: SparkSession, path: str, settings: Settings = DEFAULTS):
        self._time_zone = settings.time_zone
        measures = {
            **marts.utilization_measures(),
            "last_fetched_at": Measure(F.col("fetched_at"), F.max),
        }
        self._totals = IncrementalAggregate(
            LedgerTable(spark, path),
            ["station_id", "hour"],
            measures,
            hour_partition("hour"),
        )
        super().__init__(path, self._totals.table)

    def read(self) -> DataFrame:
        """Return one row per station and hour."""
        return marts.utilization_from_totals(
            self._totals.table.read(), "last_fetched_at"
        )

    def _apply(self, load_id: str, station_reports: DataFrame) -> None:
        """Merge each report into its event-time hour, however late it arrives."""
        bronze_df = snapshots.bronze_station_status(station_reports, self._time_zone)
        self._totals.merge(
            load_id, bronze_df.withColumn("hour", snapshots.measured_hour(bronze_df))
        )


class FleetHealth(IncrementalTable):
    """Hourly fleet health mart. Aggregates are stored per vehicle to keep vehicle counts exact."""

    def __init__(self, spark: SparkSession, path: str, settings: Settings = DEFAULTS):
        self._time_zone = settings.time_zone
        self._per_vehicle = IncrementalAggregate(
            LedgerTable(spark, f"{path}/per_vehicle"),
            ["hour", "vehicle_type_id", "vehicle_id"],
            marts.fleet_health_measures(settings.low_battery),
            hour_partition("hour"),
        )
        self._mart = LedgerTable(spark, f"{path}/mart")
        super().__init__(path, self._mart)

    def read(self) -> DataFrame:
        """Return one row per hour and vehicle type."""
        return self._mart.read()

    def _apply(self, load_id: str, vehicle_reports: DataFrame) -> None:
        """Merge each report into its event-time hour, however late it arrives."""
        bronze_df = snapshots.bronze_vehicle_status(vehicle_reports, self._time_zone)
        hourly_df = bronze_df.withColumn("hour", snapshots.measured_hour(bronze_df))
        partitions = self._per_vehicle.merge(load_id, hourly_df)
        refreshed_df = marts.fleet_health_from_totals(
            self._per_vehicle.table.read(partitions)
        )
        partition_expr = hour_partition(clock.timestamp_ntz_to_seconds("hour"))
        self._mart.commit(
            load_id, refreshed_df.withColumn(PART, partition_expr), replacing=partitions
        )


class LowBatteryList(IncrementalTable):
    """Low-battery vehicle counts by UTC fetch hour and nearest station, for battery crews."""

    def __init__(self, stations: DataFrame, path: str, settings: Settings = DEFAULTS):
        self._stations = NearestStationIndex(stations, settings.snap_radius_m)
        self._settings = settings
        self._hour = hour_partition(F.unix_seconds("fetch_hour"))
        self._per_vehicle = IncrementalAggregate(
            LedgerTable(stations.sparkSession, f"{path}/per_vehicle"),
            ["fetch_hour", "station_id", "bike_id"],
            {"battery": Measure(F.col("current_fuel_percent"), F.min)},
            self._hour,
        )
        self._list = LedgerTable(stations.sparkSession, f"{path}/list")
        super().__init__(path, self._list)

    def read(self) -> DataFrame:
        """Return one row per hour and station."""
        return self._list.read()

    def _apply(self, load_id: str, vehicle_reports: DataFrame) -> None:
        """Merge low-battery reports with coordinates. The station is null if none is in range."""
        low_battery_df = (
            vehicle_reports.filter(
                "bike_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL"
            )
            .filter(marts.is_low_battery(self._settings.low_battery))
            .groupBy(
                clock.utc_hour("fetched_at").alias("fetch_hour"),
                "bike_id",
                "lat",
                "lon",
            )
            .agg(F.min("current_fuel_percent").alias("current_fuel_percent"))
        )
        partitions = self._per_vehicle.merge(
            load_id, self._stations.snap(low_battery_df)
        )
        refreshed_df = (
            self._per_vehicle.table.read(partitions)
            .groupBy("fetch_hour", "station_id")
            .agg(
                F.count("*").alias("vehicles"),
                F.min("battery").alias("min_battery_pct"),
            )
        )
        self._list.commit(
            load_id, refreshed_df.withColumn(PART, self._hour), replacing=partitions
        )
