"""Jobs that return the result of one intermediate pipeline step over the full input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import clock
from fleetlens.operators import (
    flows,
    insights,
    listings,
    pricing,
    quality,
    spatial,
    trips,
)
from fleetlens.operators.runs import collapse_runs
from fleetlens.operators.timeline import Timeline
from fleetlens.operators.trips import OBSERVATION_COLUMNS, TRIP_KEY
from fleetlens.plans.run import Run
from fleetlens.settings import DEFAULTS, Settings
from fleetlens.sources import warehouse as tables

_ENDPOINT_COLUMNS = ("start_lat", "start_lon", "end_lat", "end_lon")

# Spark SQL over two stored tables.
EMPTY_HOURS_BY_STATION_SQL = """
    SELECT station_id, station_name, count(*) AS hours, count_if(empty_share = 1) AS empty_hours
    FROM dim_stations JOIN mart_station_utilization_hourly USING (station_id)
    GROUP BY ALL
"""


def filter_in_service(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep the observations of vehicles that are known to be neither disabled nor reserved."""
    run = Run(spark, data_dir, settings)
    return trips.filter_in_service(trips.dedupe_observations(run.polled_vehicles))


def assign_movement_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign a per-vehicle movement group ID to each observation."""
    tracks = _build_tracks(Run(spark, data_dir, settings))
    return trips.assign_movement_groups(tracks, settings.trip_rules.jitter_m).select(
        "vehicle_id",
        clock.seconds_to_timestamp_ntz("local_s").alias("measured_at"),
        *OBSERVATION_COLUMNS,
        "grp"
    )


def collapse_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Collapse each movement group with at least two in-service observations to its endpoints."""
    segments = trips.measure_segments(_build_segments(Run(spark, data_dir, settings)))
    return segments.select(
        "vehicle_id", "departed_at", "arrived_at", *_ENDPOINT_COLUMNS, "points"
    )


def haversine_distance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the great-circle distance between the endpoints of each candidate trip."""
    endpoints = _build_segments(Run(spark, data_dir, settings)).select(
        "vehicle_id", *_ENDPOINT_COLUMNS
    )
    return spatial.add_haversine_distance(endpoints, *_ENDPOINT_COLUMNS)


def filter_plausible_trips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return candidate trips that meet the distance and speed thresholds, with their metrics."""
    segments = _build_segments(Run(spark, data_dir, settings))
    return trips.filter_plausible_trips(segments, settings.trip_rules).select(
        *TRIP_KEY,
        "points",
        "duration_min",
        "distance_m",
        trips.speed_kmh().alias("speed_kmh")
    )


def latest_by_filename(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the source file and entry position of each plan's latest version."""
    plans = Run(spark, data_dir, settings).table("plan_listings")
    return listings.latest_by_filename(plans, "plan_id").select(
        "plan_id", "filename", "entry_pos"
    )


def latest_by_snapshot_stamp(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the source file and entry position of each station's latest version."""
    stations = Run(spark, data_dir, settings).table("station_listings")
    latest = listings.latest_by_snapshot_stamp(stations, "station_id")
    return latest.select("station_id", "filename", "entry_pos")


def explode_tiers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explode the latest plans into one row per tier, as published in the feed."""
    return pricing.explode_tiers(Run(spark, data_dir, settings).plans)


def tier_bounds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute tier numbers and bounds for all current and historical plan versions."""
    plan_listings = Run(spark, data_dir, settings).table("plan_listings")
    version_key = ["plan_id", "filename", "entry_pos"]
    plan_versions = pricing.normalize_plan_listings(
        plan_listings.dropDuplicates(version_key)
    )
    return pricing.add_tier_bounds(
        pricing.explode_tiers(plan_versions, version_key), version_key
    )


def attach_departure_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the pricing plans reported by each trip's vehicle at departure."""
    return _build_trips_with_plans(Run(spark, data_dir, settings)).select(
        *TRIP_KEY, "pricing_plan_id"
    )


def join_trip_tiers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each trip to its applicable pricing tiers."""
    run = Run(spark, data_dir, settings)
    return pricing.join_trip_tiers(_build_trips_with_plans(run), run.tiers).select(
        *TRIP_KEY, "duration_min", *run.tiers.columns
    )


def tiered_fare(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum tier charges into a fare for each trip with at least one applicable tier."""
    run = Run(spark, data_dir, settings)
    return pricing.sum_tier_charges(
        pricing.join_trip_tiers(_build_trips_with_plans(run), run.tiers), TRIP_KEY
    )


def attach_fare(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per trip with its speed, fare and departure plan count."""
    return Run(spark, data_dir, settings).priced_trips


def snap_to_nearest_station(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Snap each trip endpoint to the nearest station within the snap radius, if any."""
    run = Run(spark, data_dir, settings)
    endpoints = flows.explode_trip_endpoints(run.trips)
    return spatial.snap_to_nearest_station(
        endpoints, run.stations, settings.snap_radius_m
    )


def trip_od_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return station-to-station trips with their origin and destination."""
    return Run(spark, data_dir, settings).od_pairs


def latest_station_utilization(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest hourly record for each reporting station, including unlisted ones."""
    return insights.get_latest_station_utilization(
        Run(spark, data_dir, settings).utilization
    )


def flag_empty_stations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag the stations that were empty throughout their most recent hour."""
    latest = insights.get_latest_station_utilization(
        Run(spark, data_dir, settings).utilization
    )
    return insights.flag_empty_stations(latest).select("station_id", "hour", "is_empty")


def station_names(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the distinct station names in sort order."""
    return insights.station_names(Run(spark, data_dir, settings).stations)


def station_id_by_name(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve each station name to the lowest station ID with that name."""
    return insights.resolve_station_ids(Run(spark, data_dir, settings).stations)


def check_not_null(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the nulls in every column of the vehicle reports."""
    reports = Run(spark, data_dir, settings).table("vehicle_reports")
    return quality.check_not_null(reports, reports.columns)


def check_unique(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate ``(station_id, last_reported)`` keys in the station reports."""
    reports = Run(spark, data_dir, settings).table("station_reports")
    return quality.check_unique(reports, "station_id", "last_reported")


def write_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write station snapshots partitioned by day and return the row count per partition."""
    run = Run(spark, data_dir, settings)
    stored_snapshots = run.warehouse.write_table(
        tables.FCT_STATION_SNAPSHOTS, run.station_snapshots
    )
    return stored_snapshots.groupBy("dt").agg(F.count("*").alias("row_count"))


def read_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the stored fleet mart as a dashboard would, building it first if it is missing."""
    run = Run(spark, data_dir, settings)
    mart = tables.MART_FLEET_HEALTH_HOURLY
    if not run.warehouse.holds(mart):
        run.warehouse.write_table(mart, run.fleet_health)
    return run.warehouse.read_table(mart)


def query_catalog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the station dimension and hourly mart, then join them in SQL to count empty hours."""
    run = Run(spark, data_dir, settings)
    run.warehouse.write_table(tables.DIM_STATIONS, run.stations)
    run.warehouse.write_table(tables.MART_STATION_UTILIZATION_HOURLY, run.utilization)
    return run.warehouse.query_catalog(EMPTY_HOURS_BY_STATION_SQL)


def _build_tracks(run: Run) -> Timeline:
    return trips.build_vehicle_tracks(trips.select_observations(run.vehicle_snapshots))


def _build_segments(run: Run) -> DataFrame:
    return collapse_runs(
        _build_tracks(run), trips.movement_rule(run.settings.trip_rules.jitter_m)
    )


def _build_trips_with_plans(run: Run) -> DataFrame:
    return pricing.attach_departure_plan(run.trips_to_price, run.vehicle_snapshots)
