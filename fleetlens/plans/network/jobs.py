"""Jobs that match trips and vehicles to stations and zones, and analyze the station network."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import flows, network, zones
from fleetlens.operators.trips import TRIP_KEY
from fleetlens.plans.run import Run
from fleetlens.settings import DEFAULTS, Settings


def snap_trip_endpoints(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Snap both endpoints of each trip to the nearest station within the snap radius."""
    return Run(spark, data_dir, settings).snapped_trips.select(
        *TRIP_KEY,
        "arrived_at",
        "distance_m",
        "start_station_id",
        "end_station_id",
        "kind"
    )


def stations_within_radius(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List all stations within the snap radius of each trip endpoint, nearest first."""
    run = Run(spark, data_dir, settings)
    return flows.find_stations_near_endpoints(
        run.trips, run.stations, settings.snap_radius_m
    )


def snap_vehicle_positions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count vehicles per station and hour, based on reported vehicle positions."""
    run = Run(spark, data_dir, settings)
    return flows.snap_vehicle_positions(
        run.vehicle_snapshots, run.stations, settings.snap_radius_m
    )


def strongest_station_flows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the 15 busiest origin-destination station pairs over the whole period."""
    run = Run(spark, data_dir, settings)
    return flows.get_top_station_flows(run.flows_hourly, run.stations)


def station_net_flow_hourly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute arrivals minus departures per station and hour, and the cumulative imbalance."""
    return flows.compute_hourly_net_flow(Run(spark, data_dir, settings).snapped_trips)


def station_supply_at_departure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attach the start station's last reported vehicle count as of each trip's departure."""
    run = Run(spark, data_dir, settings)
    return flows.attach_departure_supply(run.departures, run.station_snapshots)


def no_parking_zone_endings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the trips that ended in each no-parking zone."""
    run = Run(spark, data_dir, settings)
    return zones.count_no_parking_violations(run.trips, run.table("zone_listings"))


def slow_zone_speeding(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count speeding violations in each zone with a speed limit."""
    run = Run(spark, data_dir, settings)
    zone_listings = run.table("zone_listings")
    jitter_m = settings.trip_rules.jitter_m
    return zones.count_speeding_violations(
        run.vehicle_snapshots, zone_listings, jitter_m, settings.speed_rules
    )


def station_flow_rank(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank stations by PageRank on the station flow graph."""
    return network.compute_station_page_rank(
        Run(spark, data_dir, settings).flows_hourly
    )


def station_flow_components(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the connected components of the station flow graph."""
    run = Run(spark, data_dir, settings)
    return network.find_station_components(run.flows_hourly, run.stations)


def station_flow_communities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group stations into service districts using community detection on the flow graph."""
    return network.detect_station_communities(
        Run(spark, data_dir, settings).flows_hourly
    )


def off_station_hotspots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find off-station drop-off hotspots as candidate sites for new stations."""
    run = Run(spark, data_dir, settings)
    return network.find_off_station_hotspots(
        run.trips, run.stations, settings.snap_radius_m
    )
