"""Jobs for station attributes, availability and rebalancing."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import availability, demand, insights, listings, rebalancing
from fleetlens.plans.run import Run
from fleetlens.settings import DEFAULTS, Settings


def current_stations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest listing for each station."""
    return Run(spark, data_dir, settings).stations


def station_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the SCD Type 2 history of each station's name, position and capacity."""
    run = Run(spark, data_dir, settings)
    history = listings.station_history(run.table("station_listings"))
    return run.store("silver/station_history", history)


def station_status_map(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each station's latest hourly record with its name, position and empty flag."""
    run = Run(spark, data_dir, settings)
    return insights.build_station_status_map(run.utilization, run.stations)


def station_picker(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Number the distinct station names in sort order and resolve each to one station."""
    return insights.build_station_picker(Run(spark, data_dir, settings).stations)


def station_availability_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return hourly availability per station name, filtered to ``settings.station_name`` if set."""
    run = Run(spark, data_dir, settings)
    return insights.get_station_availability_series(
        run.utilization, run.stations, settings.station_name
    )


def driest_stations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the 15 stations that are most often empty."""
    return insights.rank_stations_by_empty_share(
        Run(spark, data_dir, settings).utilization
    )


def station_empty_spells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List every period in which a station was empty, with the time to refill."""
    run = Run(spark, data_dir, settings)
    return availability.find_station_empty_periods(run.table("station_reports"))


def station_time_weighted_availability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute hourly station availability, time-weighted to correct for irregular reporting."""
    run = Run(spark, data_dir, settings)
    return availability.compute_time_weighted_availability(run.table("station_reports"))


def station_occupancy_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each station's daily occupancy and how often its two reported counts differ."""
    run = Run(spark, data_dir, settings)
    return availability.compute_daily_occupancy(run.station_snapshots, run.stations)


def station_lost_demand(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the number of trips each station lost while it was empty."""
    run = Run(spark, data_dir, settings)
    reports = run.table("station_reports")
    return demand.estimate_lost_demand(run.departures, reports, settings.time_zone)


def rebalancing_donors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the three nearest well-stocked stations for each frequently empty station."""
    run = Run(spark, data_dir, settings)
    return rebalancing.find_donor_stations(run.table("station_reports"), run.stations)


def rebalancing_moves(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Plan moves from overstocked stations to nearly empty ones nearby, shortest first."""
    run = Run(spark, data_dir, settings)
    return rebalancing.plan_rebalancing_moves(
        run.table("station_reports"), run.stations
    )
