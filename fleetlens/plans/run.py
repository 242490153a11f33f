"""Inputs, shared intermediate results and outputs for a single job run."""

from collections.abc import Callable, Sequence
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import flows, listings, marts, pricing, snapshots, trips
from fleetlens.plans.warehouse.build import WarehouseBuilder
from fleetlens.settings import DEFAULTS, Settings
from fleetlens.sources import folders
from fleetlens.sources import warehouse as tables
from fleetlens.sources.documents import filter_feed_documents
from fleetlens.sources.feeds import Feed
from fleetlens.sources.filesystem import FileSystem
from fleetlens.sources.inputs import read_input, stream_input
from fleetlens.sources.parquet import new_checkpoint_path, write_parquet
from fleetlens.streaming.landing import RawDirectoryWatcher

# Maximum input size per micro-batch for streams that do not require ordering.
_BATCH_BYTES = 64 << 30


def _warehouse_table(table: tables.Table) -> Callable[[Callable], cached_property]:
    """Declare a cached ``Run`` property that reads from a prebuilt warehouse when available."""

    def decorator(compute: Callable[["Run"], DataFrame]) -> cached_property:
        @wraps(compute)
        def read_or_compute(run: "Run") -> DataFrame:
            if run.settings.warehouse_root:
                warehouse = tables.Warehouse(run.spark, run.settings.warehouse_root)
                if warehouse.holds(table):
                    return warehouse.read_table(table)
            return compute(run)

        return cached_property(read_or_compute)

    return decorator


class Run:
    """Provides the input DataFrames for a job. Nothing is cached or shared between runs."""

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.settings = settings

    @cached_property
    def warehouse(self) -> tables.Warehouse:
        """The warehouse under the output root. Read-only jobs never initialize it."""
        root = self.settings.output_root or new_checkpoint_path(self.spark, "run")
        return tables.Warehouse(self.spark, root)

    @cached_property
    def build(self) -> WarehouseBuilder:
        """The builder that writes warehouse tables from the raw documents."""
        return WarehouseBuilder(self.warehouse, self.documents, self.settings)

    @cached_property
    def watcher(self) -> RawDirectoryWatcher:
        """The watcher for new files, used when ``data_dir`` is a raw directory tree."""
        return RawDirectoryWatcher(self.spark, self.data_dir)

    def table(self, name: str) -> DataFrame:
        """Read an input table."""
        return read_input(self.spark, self.data_dir, name)

    def stream(self, name: str, in_fetch_order: bool = False) -> DataFrame:
        """Stream an input table. Fetch order requires reading any file backlog in one batch."""
        batch_bytes = None if in_fetch_order else _BATCH_BYTES
        return stream_input(self.spark, self.data_dir, name, batch_bytes)

    def documents(self, feed: Feed) -> DataFrame:
        """Read a feed's raw documents from the payload table, falling back to raw directories."""
        if self._has_payload_table:
            return filter_feed_documents(self.table("feed_payloads"), feed)
        return folders.scan_feed(self.spark, self.data_dir, feed)

    def document_stream(self, feed: Feed, path: str) -> DataFrame:
        """Stream a feed's raw documents for the sink at ``path``.

        When using a trigger interval, the caller must also start ``watcher``.
        """
        if self._has_payload_table:
            return filter_feed_documents(self.stream("feed_payloads"), feed)
        return self.watcher.documents(feed, path)

    def output(self, name: str) -> str:
        """Return the path of an output under the output root."""
        return f"{self.warehouse.root}/{name}"

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite an output table and return the stored rows."""
        return write_parquet(df, self.output(name), partition_by)

    @cached_property
    def polled_vehicles(self) -> DataFrame:
        """Vehicle reports in local time, each with its poll timestamp."""
        return snapshots.vehicle_snapshots(
            self.table("vehicle_reports"), self.settings.time_zone
        )

    @_warehouse_table(tables.FCT_VEHICLE_SNAPSHOTS)
    def vehicle_snapshots(self) -> DataFrame:
        """Vehicle reports in local time."""
        return self.polled_vehicles

    @_warehouse_table(tables.FCT_STATION_SNAPSHOTS)
    def station_snapshots(self) -> DataFrame:
        """Station reports in local time."""
        return snapshots.station_snapshots(
            self.table("station_reports"), self.settings.time_zone
        )

    @_warehouse_table(tables.DIM_STATIONS)
    def stations(self) -> DataFrame:
        """The latest version of every station."""
        return listings.current_stations(self.table("station_listings"))

    @_warehouse_table(tables.BRONZE_PRICING_PLANS)
    def plans(self) -> DataFrame:
        """The latest version of every pricing plan."""
        return listings.get_current_plans(self.table("plan_listings"))

    @cached_property
    def tiers(self) -> DataFrame:
        """The tiers of the latest pricing plans, with their bounds."""
        return pricing.build_plan_tiers(self.plans)

    @_warehouse_table(tables.FCT_VEHICLE_TRIPS)
    def trips(self) -> DataFrame:
        """Trips reconstructed from vehicle snapshots."""
        return trips.fct_vehicle_trips(self.vehicle_snapshots, self.settings.trip_rules)

    @_warehouse_table(tables.FCT_VEHICLE_TRIPS)
    def trips_to_price(self) -> DataFrame:
        """Trips for pricing. Includes their plans unless read from the warehouse."""
        return pricing.build_trips_with_plans(
            self.vehicle_snapshots, self.settings.trip_rules
        )

    @cached_property
    def priced_trips(self) -> DataFrame:
        """One row per trip, with its fare."""
        return pricing.attach_fare(
            self.trips_to_price, self.vehicle_snapshots, self.tiers
        )

    @_warehouse_table(tables.MART_TRIPS_ENRICHED)
    def enriched_trips(self) -> DataFrame:
        """The trip mart, with one row per trip and plan reported at departure."""
        return pricing.mart_trips_enriched(
            self.trips_to_price, self.vehicle_snapshots, self.tiers
        )

    @cached_property
    def snapped_trips(self) -> DataFrame:
        """Trips with their start and end stations."""
        return flows.snap_trip_endpoints(
            self.trips, self.stations, self.settings.snap_radius_m
        )

    @cached_property
    def departures(self) -> DataFrame:
        """Trips that start at a station."""
        return flows.get_station_departures(
            self.trips, self.stations, self.settings.snap_radius_m
        )

    @cached_property
    def od_pairs(self) -> DataFrame:
        """Station-to-station trips with their origin and destination."""
        return flows.trip_od_pairs(
            self.trips, self.stations, self.settings.snap_radius_m
        )

    @_warehouse_table(tables.MART_STATION_OD_FLOWS_HOURLY)
    def flows_hourly(self) -> DataFrame:
        """The mart of hourly flows between stations."""
        radius_m = self.settings.snap_radius_m
        return flows.mart_station_od_flows_hourly(self.trips, self.stations, radius_m)

    @_warehouse_table(tables.MART_STATION_UTILIZATION_HOURLY)
    def utilization(self) -> DataFrame:
        """The hourly station utilization mart."""
        return marts.mart_station_utilization_hourly(self.station_snapshots)

    @_warehouse_table(tables.MART_FLEET_HEALTH_HOURLY)
    def fleet_health(self) -> DataFrame:
        """The hourly fleet health mart."""
        return marts.mart_fleet_health_hourly(
            self.vehicle_snapshots, self.settings.low_battery
        )

    @cached_property
    def _has_payload_table(self) -> bool:
        path = f"{self.data_dir}/feed_payloads.parquet"
        return FileSystem(self.spark, path).exists(path)
