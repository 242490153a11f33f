"""Jobs that write warehouse tables. Each overwrites its tables and returns persisted rows.

The bronze tables, the station dimension and the full build read raw documents. The other
jobs write the same silver and gold tables for feeds that are delivered as flat report tables.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.concurrency import run_concurrently
from fleetlens.incremental.warehouse import LiveWarehouse
from fleetlens.operators import quality, snapshots
from fleetlens.operators.relational import union_all
from fleetlens.plans.run import Run
from fleetlens.plans.warehouse import dashboard
from fleetlens.plans.warehouse.build import WarehouseBuilder
from fleetlens.settings import DEFAULTS, Settings
from fleetlens.sources import warehouse as tables
from fleetlens.sources.feeds import WAREHOUSE_FEEDS
from fleetlens.streaming.runner import await_all, stream_into


def build_warehouse(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild all eleven tables from the raw documents and return their row counts."""
    run = Run(spark, data_dir, settings)
    warehouse = tables.RowCountingWarehouse(spark, run.warehouse.root)
    WarehouseBuilder(warehouse, run.documents, settings).all_tables()
    rows = [
        (table.layer, table.name, warehouse.rows_written(table))
        for table in tables.TABLES
    ]
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), ["layer", "table_name", "row_count"])
    )


def refresh_warehouse(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally load new documents into all eleven tables and return per-table totals."""
    run = Run(spark, data_dir, settings)
    warehouse = LiveWarehouse(spark, run.output("live/warehouse"), settings)
    documents = union_all(
        run.document_stream(feed, warehouse.path) for feed in WAREHOUSE_FEEDS
    )
    interval = settings.stream_interval
    await_all(stream_into(warehouse, documents, interval), *run.watcher.start(interval))
    return warehouse.read()


def export_dashboard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the dashboard panels for one station, building the warehouse unless one is given."""
    run = Run(spark, data_dir, settings)
    if not settings.warehouse_root:
        run.build.all_tables()
    warehouse = tables.Warehouse(spark, settings.warehouse_root or run.warehouse.root)
    panels = dashboard.build_dashboard_tables(warehouse, settings.station_name)
    write_tasks = (
        partial(run.store, f"dashboard/{name}", df) for name, df in panels.items()
    )
    return dashboard.unpivot_panels(
        dict(zip(panels, run_concurrently(spark, *write_tasks)))
    )


def raw_feeds_to_priced_trips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build and write priced trips from raw vehicle status and pricing plan documents."""
    builder = Run(spark, data_dir, settings).build
    bronze, plans = run_concurrently(
        spark, builder.bronze_vehicle_status, builder.bronze_pricing_plans
    )
    telemetry = snapshots.fct_vehicle_snapshots(bronze)
    return builder.mart_trips_enriched(
        builder.fct_vehicle_trips(telemetry), telemetry, plans
    )


def bronze_vehicle_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flatten the raw vehicle status documents and write one row per vehicle per poll."""
    return Run(spark, data_dir, settings).build.bronze_vehicle_status()


def bronze_station_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flatten the raw station status documents and write one row per station per poll.

    The table stores the vehicle counts per type as an array. The result formats it as a string.
    """
    written_df = Run(spark, data_dir, settings).build.bronze_station_status()
    return snapshots.with_type_counts_as_text(written_df)


def bronze_pricing_plans(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the latest version of each plan in the raw pricing plan documents.

    The table stores the tiers as an array. The result replaces it with ``tier_count``.
    """
    written_df = Run(spark, data_dir, settings).build.bronze_pricing_plans()
    return written_df.withColumn(
        "per_min_pricing", F.array_size("per_min_pricing").cast("long")
    ).withColumnRenamed("per_min_pricing", "tier_count")


def dim_stations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the latest version of each station in the raw documents and log the ID checks."""
    run = Run(spark, data_dir, settings)
    written_df = run.build.dim_stations()
    checks = [
        check for check in quality.WAREHOUSE_CHECKS if check.table == "dim_stations"
    ]
    quality.log_check_results(quality.run_checks({"dim_stations": written_df}, checks))
    return written_df


def fct_vehicle_snapshots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write every vehicle report in local time: position, battery and status at each poll."""
    run = Run(spark, data_dir, settings)
    return run.warehouse.write_table(
        tables.FCT_VEHICLE_SNAPSHOTS, run.vehicle_snapshots
    )


def fct_station_snapshots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write every station report in local time, with parked vehicles summed across types."""
    run = Run(spark, data_dir, settings)
    return run.warehouse.write_table(
        tables.FCT_STATION_SNAPSHOTS, run.station_snapshots
    )


def fct_vehicle_trips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the trips reconstructed from consecutive positions, excluding GPS jitter and drift."""
    run = Run(spark, data_dir, settings)
    return run.build.fct_vehicle_trips(run.vehicle_snapshots)


def mart_trips_enriched(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the trips enriched with speed and fare, using the latest pricing plans."""
    run = Run(spark, data_dir, settings)
    return run.warehouse.write_table(tables.MART_TRIPS_ENRICHED, run.enriched_trips)


def mart_station_utilization_hourly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the hourly availability, empty share and renting share per station."""
    run = Run(spark, data_dir, settings)
    return run.warehouse.write_table(
        tables.MART_STATION_UTILIZATION_HOURLY, run.utilization
    )


def mart_fleet_health_hourly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the hourly battery, range and service metrics per vehicle type."""
    run = Run(spark, data_dir, settings)
    return run.warehouse.write_table(tables.MART_FLEET_HEALTH_HOURLY, run.fleet_health)


def mart_station_od_flows_hourly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the hourly trip counts per origin-destination station pair."""
    run = Run(spark, data_dir, settings)
    return run.warehouse.write_table(
        tables.MART_STATION_OD_FLOWS_HOURLY, run.flows_hourly
    )
