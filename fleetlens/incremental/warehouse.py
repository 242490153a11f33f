"""Incremental maintenance of all eleven warehouse tables as raw documents arrive.

Each load's documents are parsed once, and earlier documents are never reread. The status tables are
append-only, and the others are recomputed only for the hours or days that the load affects. As in a
full rebuild, a tariff change reprices all trips, and a station move recomputes all flows.
"""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.concurrency import run_concurrently
from fleetlens.functions import clock
from fleetlens.incremental.loads import IncrementalTable, day_part, overwrite_partition
from fleetlens.incremental.marts import FleetHealth, StationUtilization
from fleetlens.incremental.trips import VehicleTrips
from fleetlens.operators import flows, listings, pricing, snapshots
from fleetlens.operators.relational import union_all
from fleetlens.settings import DEFAULTS, Settings
from fleetlens.sources import feeds
from fleetlens.sources import warehouse as tables
from fleetlens.sources.counters import CountedRows
from fleetlens.sources.documents import (
    filter_feed_documents,
    flatten_entries,
    parse_documents,
)
from fleetlens.sources.ledger import PART, LedgerTable
from fleetlens.sources.parquet import scratch_tables

# A table's control total is the sum of the first of these columns found in its schema.
_CHECKSUM_COLUMNS = (
    "fare_pln",
    "empty_share",
    "distinct_vehicles",
    "trips_count",
    "num_bikes_available",
    "current_fuel_percent",
    "unlock_price",
    "capacity",
    "duration_min",
)


class LiveWarehouse(IncrementalTable):
    """An incrementally loaded warehouse whose tables match a full rebuild after every load."""

    def __init__(self, spark: SparkSession, path: str, settings: Settings = DEFAULTS):
        self._settings = settings
        table_path = tables.Warehouse(spark, path).path
        self._trips = VehicleTrips(
            spark, table_path(tables.FCT_VEHICLE_TRIPS), settings
        )
        self._fleet_health = FleetHealth(
            spark, table_path(tables.MART_FLEET_HEALTH_HOURLY), settings
        )
        self._utilization = StationUtilization(
            spark, table_path(tables.MART_STATION_UTILIZATION_HOURLY), settings
        )
        self._stored = {
            table: LedgerTable(spark, table_path(table)) for table in tables.TABLES
        } | {
            tables.FCT_VEHICLE_TRIPS: self._trips,
            tables.MART_FLEET_HEALTH_HOURLY: self._fleet_health,
            tables.MART_STATION_UTILIZATION_HOURLY: self._utilization,
        }
        super().__init__(path, LedgerTable(spark, f"{path}/basis"))

    def read_table(
        self, table: tables.Table, days: list[str] | None = None
    ) -> DataFrame:
        """Read a table with its declared schema. ``days`` filters tables partitioned by day."""
        stored_table = self._stored[table]
        df = stored_table.read() if days is None else stored_table.read(days)
        if table == tables.DIM_STATIONS:
            df = df.select("station_id", *listings.station_attributes())
        elif table == tables.BRONZE_PRICING_PLANS:
            df = listings.normalize_plan_listings(df)
        return df.to(table.schema)

    def read(self) -> DataFrame:
        """Return each table's ``row_count`` and ``control_total`` for reconciliation."""

        def compute_totals(table: tables.Table) -> DataFrame:
            column = next(
                name for name in _CHECKSUM_COLUMNS if name in table.schema.names
            )
            return self.read_table(table).agg(
                F.lit(table.name).alias("table_name"),
                F.count("*").alias("row_count"),
                F.expr(f"coalesce(sum(double({column})), 0) AS control_total"),
            )

        return union_all(map(compute_totals, tables.TABLES))

    def _apply(self, load_id: str, documents: DataFrame) -> None:
        """Process documents from any feed through the bronze, silver and gold layers."""
        spark = documents.sparkSession
        with scratch_tables(spark) as store:
            parse_entries = partial(_parse_feed_entries, documents, store)
            *_, plans_hash, stations_hash = run_concurrently(
                spark,
                lambda: self._add_vehicle_status(
                    load_id, parse_entries(feeds.VEHICLE_STATUS)
                ),
                lambda: self._add_station_status(
                    load_id, parse_entries(feeds.STATION_STATUS)
                ),
                lambda: self._merge_plans(load_id, parse_entries(feeds.PRICING_PLANS)),
                lambda: self._merge_stations(
                    load_id, parse_entries(feeds.STATION_INFORMATION)
                ),
            )
        # The ledger holds checksums of the tariffs and station locations used in the last gold build.
        checksums_df = spark.range(1).select(
            F.lit(plans_hash).alias("tariffs"), F.lit(stations_hash).alias("sites")
        )
        prev_plans_hash, prev_stations_hash = self.ledger.read(
            like=checksums_df
        ).first() or (plans_hash, stations_hash)
        changed_days = self._trips.ledger.parts_changed_by(load_id)
        all_days = sorted({*changed_days, *self._trips.ledger.parts()})
        run_concurrently(
            spark,
            partial(
                self._price,
                load_id,
                changed_days if plans_hash == prev_plans_hash else all_days,
            ),
            partial(
                self._trace_flows,
                load_id,
                changed_days if stations_hash == prev_stations_hash else all_days,
            ),
        )
        overwrite_partition(self.ledger, load_id, checksums_df)

    def _add_vehicle_status(self, load_id: str, status_df: DataFrame) -> None:
        bronze_df = snapshots.bronze_vehicle_status(status_df, self._settings.time_zone)
        silver_df = snapshots.fct_vehicle_snapshots(bronze_df)
        day = day_part("local_s")
        run_concurrently(
            status_df.sparkSession,
            partial(self._write, tables.BRONZE_VEHICLE_STATUS, load_id, bronze_df, day),
            partial(self._write, tables.FCT_VEHICLE_SNAPSHOTS, load_id, silver_df, day),
            partial(self._trips.apply_load, load_id, status_df),
            partial(self._fleet_health.apply_load, load_id, status_df),
        )

    def _add_station_status(self, load_id: str, status_df: DataFrame) -> None:
        bronze_df = snapshots.bronze_station_status(status_df, self._settings.time_zone)
        silver_df = snapshots.fct_station_snapshots(bronze_df)
        day = day_part("local_s")
        self._write(tables.BRONZE_STATION_STATUS, load_id, bronze_df, day)
        self._write(tables.FCT_STATION_SNAPSHOTS, load_id, silver_df, day)
        self._utilization.apply_load(load_id, status_df)

    def _merge_plans(self, load_id: str, entries_df: DataFrame) -> int:
        plans_df = self._keep_latest(
            tables.BRONZE_PRICING_PLANS, load_id, entries_df, "plan_id"
        )
        return _checksum(plans_df.select("plan_id", "price", "per_min_pricing"))

    def _merge_stations(self, load_id: str, entries_df: DataFrame) -> int:
        stations_df = self._keep_latest(
            tables.DIM_STATIONS, load_id, entries_df, "station_id"
        )
        return _checksum(stations_df.select("station_id", "lat", "lon"))

    def _keep_latest(
        self, table: tables.Table, load_id: str, entries_df: DataFrame, key: str
    ) -> DataFrame:
        """Upsert the latest entry per key, with fetch metadata so stale data cannot overwrite it."""
        stored_table = self._stored[table]
        combined_df = stored_table.read(like=entries_df).unionByName(entries_df)
        overwrite_partition(
            stored_table,
            load_id,
            listings.latest_by_fetch_time(combined_df, key, "fetch_id"),
        )
        return stored_table.read()

    def _price(self, load_id: str, days: list[str]) -> None:
        snapshots_df = self.read_table(tables.FCT_VEHICLE_SNAPSHOTS, days)
        tiers_df = pricing.build_plan_tiers(
            self.read_table(tables.BRONZE_PRICING_PLANS)
        )
        enriched_df = pricing.mart_trips_enriched(
            self._trips.read(days), snapshots_df, tiers_df
        )
        day = day_part(clock.timestamp_ntz_to_seconds("departed_at"))
        self._write(tables.MART_TRIPS_ENRICHED, load_id, enriched_df, day, days)

    def _trace_flows(self, load_id: str, days: list[str]) -> None:
        stations_df = self.read_table(tables.DIM_STATIONS)
        radius_m = self._settings.snap_radius_m
        flows_df = flows.mart_station_od_flows_hourly(
            self._trips.read(days), stations_df, radius_m
        )
        day = day_part(clock.timestamp_ntz_to_seconds("hour"))
        self._write(tables.MART_STATION_OD_FLOWS_HOURLY, load_id, flows_df, day, days)

    def _write(
        self,
        table: tables.Table,
        load_id: str,
        df: DataFrame,
        day: Column,
        partitions_to_replace: Iterable[str] = (),
    ) -> None:
        output_df = df.select(*table.schema.names, day.alias(PART))
        self._stored[table].commit(load_id, output_df, partitions_to_replace)


def _parse_feed_entries(
    documents: DataFrame, store: Callable[[DataFrame], DataFrame], feed: feeds.Feed
) -> DataFrame:
    parsed_df = parse_documents(filter_feed_documents(documents, feed), feed).drop(
        "payload"
    )
    counters = CountedRows(
        parsed_df, documents=F.lit(True), unreadable=F.isnull("entries")
    )
    entries_df = store(flatten_entries(counters.rows))
    counters.report(feed.name)
    return entries_df


def _checksum(df: DataFrame) -> int:
    """Return an order-independent checksum for change detection. Rows must be unique."""
    return df.agg(F.bit_xor(F.xxhash64(F.to_json(F.struct("*"))))).first()[0] or 0
