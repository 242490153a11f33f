"""Jobs for tariffs, trip fares and revenue."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import pricing, revenue, sketches
from fleetlens.plans.run import Run
from fleetlens.settings import DEFAULTS, Settings
from fleetlens.sources.warehouse import MART_TRIPS_ENRICHED


def current_plan_tiers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the tiers of each plan's latest version, with their start and end minutes."""
    return Run(spark, data_dir, settings).tiers


def trip_fare_breakdown(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each trip's fare into minutes, billing intervals and charge per tier."""
    run = Run(spark, data_dir, settings)
    return pricing.compute_fare_breakdown(
        run.trips_to_price, run.vehicle_snapshots, run.tiers
    )


def trip_fares_as_of(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Price each trip using the tariff published as of its departure time."""
    run = Run(spark, data_dir, settings)
    return pricing.compute_fares_as_of(
        run.trips_to_price,
        run.vehicle_snapshots,
        run.table("plan_listings"),
        settings.time_zone,
    )


def tariff_what_if(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Simulate revenue by hour of day for each plan, as if it applied to all trips."""
    run = Run(spark, data_dir, settings)
    return pricing.simulate_revenue_by_plan(run.trips, run.tiers)


def trip_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the trip count and the mean duration, distance and fare."""
    return revenue.summarize_trips(Run(spark, data_dir, settings).enriched_trips)


def revenue_by_hour_of_day(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate trip count and revenue by local hour of day."""
    return revenue.compute_revenue_by_hour_of_day(
        Run(spark, data_dir, settings).enriched_trips
    )


def revenue_by_calendar_hour(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the enriched trips mart and query it with SQL for revenue by calendar hour."""
    run = Run(spark, data_dir, settings)
    run.warehouse.write_table(MART_TRIPS_ENRICHED, run.enriched_trips)
    return run.warehouse.query_catalog(revenue.REVENUE_BY_CALENDAR_HOUR_SQL)


def station_revenue_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate trips and revenue by start station and day, with subtotals and a grand total."""
    run = Run(spark, data_dir, settings)
    return revenue.compute_daily_station_revenue(
        run.priced_trips, run.stations, settings.snap_radius_m
    )


def approx_trip_percentiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate trip duration, distance and fare percentiles by hour of day."""
    return sketches.estimate_trip_percentiles(
        Run(spark, data_dir, settings).enriched_trips
    )
