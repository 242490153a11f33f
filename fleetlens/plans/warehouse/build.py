"""Build the warehouse tables from raw documents."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.concurrency import run_concurrently
from fleetlens.operators import flows, listings, marts, pricing, snapshots, trips
from fleetlens.settings import DEFAULTS, Settings
from fleetlens.sources import feeds
from fleetlens.sources import warehouse as tables
from fleetlens.sources.counters import CountedRows
from fleetlens.sources.documents import flatten_entries, parse_documents


class WarehouseBuilder:
    """Fully refreshes each table from its persisted upstream tables, so JSON is parsed only once.

    Each table method returns the persisted table. Metrics collected during a write, such as the
    number of unparseable documents, are logged and stored in ``counts``, keyed by table name.
    """

    def __init__(
        self,
        warehouse: tables.Warehouse,
        documents: Callable[[feeds.Feed], DataFrame],
        settings: Settings = DEFAULTS,
    ):
        self.warehouse = warehouse
        self.counts: dict[str, dict[str, int]] = {}
        self._documents = documents
        self._settings = settings

    def all_tables(self) -> None:
        """Rebuild all eleven tables, independent ones concurrently, and register SQL views."""
        spark = self.warehouse.spark
        write_table = self.warehouse.write_table

        def build_station_status_tables() -> None:
            bronze = self.bronze_station_status()
            silver = write_table(
                tables.FCT_STATION_SNAPSHOTS, snapshots.fct_station_snapshots(bronze)
            )
            utilization = marts.mart_station_utilization_hourly(silver)
            write_table(tables.MART_STATION_UTILIZATION_HOURLY, utilization)

        def build_vehicle_tables() -> None:
            silver, plans, stations = run_concurrently(
                spark,
                self.fct_vehicle_snapshots,
                self.bronze_pricing_plans,
                self.dim_stations,
            )
            vehicle_trips, _ = run_concurrently(
                spark,
                partial(self.fct_vehicle_trips, silver),
                partial(self.mart_fleet_health_hourly, silver),
            )
            run_concurrently(
                spark,
                partial(self.mart_trips_enriched, vehicle_trips, silver, plans),
                partial(self.mart_station_od_flows_hourly, vehicle_trips, stations),
            )

        run_concurrently(spark, build_vehicle_tables, build_station_status_tables)
        self.warehouse.register_views(tables.TABLES)

    def bronze_vehicle_status(self) -> DataFrame:
        """Write the bronze vehicle status table, with one row per vehicle per poll."""
        transform = partial(
            snapshots.bronze_vehicle_status, time_zone=self._settings.time_zone
        )
        return self._from_documents(
            feeds.VEHICLE_STATUS, transform, tables.BRONZE_VEHICLE_STATUS
        )

    def bronze_station_status(self) -> DataFrame:
        """Write the bronze station status table, with one row per station per poll."""
        transform = partial(
            snapshots.bronze_station_status, time_zone=self._settings.time_zone
        )
        return self._from_documents(
            feeds.STATION_STATUS, transform, tables.BRONZE_STATION_STATUS
        )

    def bronze_pricing_plans(self) -> DataFrame:
        """Write the latest version of each pricing plan."""
        transform = listings.bronze_pricing_plans
        return self._from_documents(
            feeds.PRICING_PLANS, transform, tables.BRONZE_PRICING_PLANS
        )

    def dim_stations(self) -> DataFrame:
        """Write the latest version of each station."""
        transform = listings.dim_stations
        return self._from_documents(
            feeds.STATION_INFORMATION, transform, tables.DIM_STATIONS
        )

    def fct_vehicle_snapshots(self) -> DataFrame:
        """Rebuild the bronze vehicle status table and write the vehicle snapshots from it."""
        df = snapshots.fct_vehicle_snapshots(self.bronze_vehicle_status())
        return self.warehouse.write_table(tables.FCT_VEHICLE_SNAPSHOTS, df)

    def fct_vehicle_trips(self, vehicle_snapshots: DataFrame) -> DataFrame:
        """Write the trips, counting those with a null vehicle ID or departure time."""
        observed_trips = CountedRows(
            trips.fct_vehicle_trips(vehicle_snapshots, self._settings.trip_rules),
            null_vehicle_id=F.isnull("vehicle_id"),
            null_departed_at=F.isnull("departed_at"),
        )
        return self._write_counted(
            tables.FCT_VEHICLE_TRIPS, observed_trips.rows, observed_trips
        )

    def mart_trips_enriched(
        self, vehicle_trips: DataFrame, vehicle_snapshots: DataFrame, plans: DataFrame
    ) -> DataFrame:
        """Write the trips enriched with speed and fare."""
        df = pricing.mart_trips_enriched(
            vehicle_trips, vehicle_snapshots, pricing.build_plan_tiers(plans)
        )
        return self.warehouse.write_table(tables.MART_TRIPS_ENRICHED, df)

    def mart_fleet_health_hourly(self, vehicle_snapshots: DataFrame) -> DataFrame:
        """Write the hourly fleet health metrics."""
        df = marts.mart_fleet_health_hourly(
            vehicle_snapshots, self._settings.low_battery
        )
        return self.warehouse.write_table(tables.MART_FLEET_HEALTH_HOURLY, df)

    def mart_station_od_flows_hourly(
        self, vehicle_trips: DataFrame, stations: DataFrame
    ) -> DataFrame:
        """Write the hourly origin-destination flows between stations."""
        df = flows.mart_station_od_flows_hourly(
            vehicle_trips, stations, self._settings.snap_radius_m
        )
        return self.warehouse.write_table(tables.MART_STATION_OD_FLOWS_HOURLY, df)

    def _from_documents(
        self,
        feed: feeds.Feed,
        transform: Callable[[DataFrame], DataFrame],
        table: tables.Table,
    ) -> DataFrame:
        parsed = CountedRows(
            parse_documents(self._documents(feed), feed).drop("payload"),
            documents=F.lit(True),
            unreadable=F.isnull("entries"),
        )
        df = transform(flatten_entries(parsed.rows))
        if table.partition_by:
            # Raw files are small and mix dates. Rebalancing by date, which splits large partitions,
            # produces well-sized files that downstream layers inherit without another shuffle.
            df = df.to(table.schema).hint("rebalance", *table.partition_by)
        return self._write_counted(table, df, parsed)

    def _write_counted(
        self, table: tables.Table, df: DataFrame, metrics: CountedRows
    ) -> DataFrame:
        written_df = self.warehouse.write_table(table, df)
        self.counts[table.name] = metrics.report(table.name)
        return written_df
