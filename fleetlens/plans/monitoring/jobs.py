"""Jobs that monitor feed health and run data quality checks."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.concurrency import run_concurrently
from fleetlens.functions import clock
from fleetlens.operators import feed_health, quality, snapshots
from fleetlens.plans.run import Run
from fleetlens.settings import DEFAULTS, Settings

_FEED_KEYS = {
    "vehicle_reports": "bike_id",
    "station_reports": "station_id",
    "station_listings": "station_id",
    "plan_listings": "plan_id",
}


def warehouse_quality_checks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the tables that have declared checks, run all checks, and store their results.

    Failed checks are logged and cause the CLI to exit with status 1.
    """
    run = Run(spark, data_dir, settings)
    builder = run.build
    run_concurrently(
        spark,
        lambda: builder.fct_vehicle_trips(
            snapshots.fct_vehicle_snapshots(builder.bronze_vehicle_status())
        ),
        builder.bronze_station_status,
        builder.dim_stations,
    )
    tables = run.warehouse.read_all()
    results = run.store(
        "quality/checks", quality.run_checks(tables, quality.WAREHOUSE_CHECKS)
    )
    quality.log_check_results(results)
    return results


def check_unique_feed_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate IDs within a single poll of each feed."""
    run = Run(spark, data_dir, settings)
    return quality.find_duplicate_feed_keys(
        {name: (run.table(name), key) for name, key in _FEED_KEYS.items()}
    )


def quarantine_vehicle_reports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write accepted and quarantined vehicle reports separately, and count by day and verdict."""
    run = Run(spark, data_dir, settings)
    reports = run.table("vehicle_reports").withColumn(
        "verdict", quality.classify_report()
    )
    is_accepted = F.col("verdict") == quality.ACCEPTED
    accepted, quarantined = run_concurrently(
        spark,
        partial(
            run.store,
            "quality/accepted_reports",
            reports.filter(is_accepted).drop("verdict"),
        ),
        partial(run.store, "quality/quarantined_reports", reports.filter(~is_accepted)),
    )
    return (
        quarantined.unionByName(accepted.withColumn("verdict", F.lit(quality.ACCEPTED)))
        .groupBy(clock.utc_date("fetched_at").alias("fetch_date"), "verdict")
        .agg(
            F.count("*").alias("reports"), F.count_distinct("bike_id").alias("vehicles")
        )
    )


def feed_health_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count failed, malformed and duplicate downloads per feed and day, with the longest gap."""
    return feed_health.compute_daily_feed_health(
        Run(spark, data_dir, settings).table("feed_payloads")
    )


def report_staleness_hourly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the hourly staleness of vehicle and station reports at fetch time."""
    run = Run(spark, data_dir, settings)
    return feed_health.compute_hourly_staleness(
        {name: run.table(name) for name in ("vehicle_reports", "station_reports")}
    )
