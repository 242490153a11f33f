"""Warehouse of eleven Parquet tables in bronze, silver and gold layers, queryable by name in SQL."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.sources.counters import CountedRows
from fleetlens.sources.filesystem import FileSystem
from fleetlens.sources.parquet import write_parquet


@dataclass(frozen=True)
class Table:
    """A table definition. Its schema is enforced on both write and read."""

    layer: str
    name: str
    ddl: str
    partition_by: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        """The schema parsed from the DDL string."""
        return StructType.fromDDL(self.ddl)


_REPORTED_TIME_DDL = (
    "reported_at_utc timestamp, reported_at_local timestamp_ntz, dt date"
)
_MEASURED_TIME_DDL = "measured_at timestamp_ntz, dt date"
_VEHICLE_DDL = "vehicle_id string, vehicle_type_id string, pricing_plan_id string"
_TELEMETRY_DDL = (
    "lat double, lon double, current_range_meters double, current_fuel_percent double, "
    "is_disabled boolean, is_reserved boolean"
)
_AVAILABILITY_DDL = "is_installed boolean, is_renting boolean, is_returning boolean, num_bikes_available bigint"

BRONZE_STATION_STATUS = Table(
    "bronze",
    "bronze_station_status",
    f"station_id string, {_AVAILABILITY_DDL}, "
    f"vehicle_types_available array<struct<vehicle_type_id: string, count: bigint>>, {_REPORTED_TIME_DDL}",
    partition_by=("dt",),
)
BRONZE_VEHICLE_STATUS = Table(
    "bronze",
    "bronze_vehicle_status",
    f"{_VEHICLE_DDL}, {_TELEMETRY_DDL}, {_REPORTED_TIME_DDL}",
    partition_by=("dt",),
)
BRONZE_PRICING_PLANS = Table(
    "bronze",
    "bronze_pricing_plans",
    "plan_id string, plan_name string, currency string, unlock_price double, "
    "per_min_pricing array<struct<start: bigint, interval: bigint, rate: double>>, "
    "description string",
)
DIM_STATIONS = Table(
    "silver",
    "dim_stations",
    "station_id string, station_name string, latitude double, longitude double, capacity bigint",
)
FCT_STATION_SNAPSHOTS = Table(
    "silver",
    "fct_station_snapshots",
    f"station_id string, {_MEASURED_TIME_DDL}, {_AVAILABILITY_DDL}, vehicles_parked bigint",
    partition_by=("dt",),
)
FCT_VEHICLE_SNAPSHOTS = Table(
    "silver",
    "fct_vehicle_snapshots",
    f"{_VEHICLE_DDL}, {_MEASURED_TIME_DDL}, {_TELEMETRY_DDL}",
    partition_by=("dt",),
)
FCT_VEHICLE_TRIPS = Table(
    "silver",
    "fct_vehicle_trips",
    "vehicle_id string, start_lat double, start_lon double, end_lat double, end_lon double, "
    "departed_at timestamp_ntz, arrived_at timestamp_ntz, duration_min bigint, distance_m double",
)
MART_TRIPS_ENRICHED = Table(
    "gold",
    "mart_trips_enriched",
    f"{FCT_VEHICLE_TRIPS.ddl}, speed_kmh double, fare_pln double",
)
MART_STATION_UTILIZATION_HOURLY = Table(
    "gold",
    "mart_station_utilization_hourly",
    "station_id string, hour timestamp_ntz, polls bigint, avg_bikes_available double, "
    "min_bikes_available bigint, max_bikes_available bigint, empty_share double, "
    "renting_share double",
)
MART_FLEET_HEALTH_HOURLY = Table(
    "gold",
    "mart_fleet_health_hourly",
    "hour timestamp_ntz, vehicle_type_id string, observations bigint, distinct_vehicles bigint, "
    "avg_battery_pct double, min_battery_pct double, low_battery_share double, "
    "avg_range_m double, disabled_share double, reserved_share double",
)
MART_STATION_OD_FLOWS_HOURLY = Table(
    "gold",
    "mart_station_od_flows_hourly",
    "hour timestamp_ntz, start_station_id string, end_station_id string, trips_count bigint, "
    "avg_distance_m double",
)

TABLES = (
    BRONZE_STATION_STATUS,
    BRONZE_VEHICLE_STATUS,
    BRONZE_PRICING_PLANS,
    DIM_STATIONS,
    FCT_STATION_SNAPSHOTS,
    FCT_VEHICLE_SNAPSHOTS,
    FCT_VEHICLE_TRIPS,
    MART_TRIPS_ENRICHED,
    MART_STATION_UTILIZATION_HOURLY,
    MART_FLEET_HEALTH_HOURLY,
    MART_STATION_OD_FLOWS_HOURLY,
)


class Warehouse:
    """Reads and writes warehouse tables under ``<root>/<layer>/<table>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: Table) -> str:
        """Return the table's directory."""
        return f"{self.root}/{table.layer}/{table.name}"

    def write_table(self, table: Table, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table's schema, overwrite the whole table and read it back."""
        return write_parquet(df.to(table.schema), self.path(table), table.partition_by)

    def read_table(self, table: Table) -> DataFrame:
        """Read a stored table. Filters on ``dt`` benefit from partition pruning."""
        schema = table.schema
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(table))
            .select(*schema.names)
        )

    def holds(self, table: Table) -> bool:
        """Return whether a table was fully written, based on its ``_SUCCESS`` marker."""
        return FileSystem(self.spark, self.root).exists(f"{self.path(table)}/_SUCCESS")

    def stored_tables(self) -> list[Table]:
        """Return the definitions of all fully written tables."""
        return [table for table in TABLES if self.holds(table)]

    def read_all(self) -> dict[str, DataFrame]:
        """Return a DataFrame for each stored table, keyed by table name."""
        return {table.name: self.read_table(table) for table in self.stored_tables()}

    def register_views(self, tables: Iterable[Table] | None = None) -> None:
        """Register tables as temporary views. Defaults to all stored tables."""
        for table in self.stored_tables() if tables is None else tables:
            self.read_table(table).createOrReplaceTempView(table.name)

    def query_catalog(self, sql: str) -> DataFrame:
        """Run a SQL query that references the stored tables by name."""
        self.register_views()
        return self.spark.sql(sql)


class RowCountingWarehouse(Warehouse):
    """A warehouse that collects row counts during writes to avoid a second scan."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._written: dict[Table, CountedRows] = {}

    def write_table(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table and record its row count."""
        self._written[table] = CountedRows(
            df.to(table.schema), rows_written=F.lit(True)
        )
        return super().write_table(table, self._written[table].rows)

    def rows_written(self, table: Table) -> int:
        """Return the row count of the most recent write to a table."""
        return self._written[table].report(table.name)["rows_written"]
