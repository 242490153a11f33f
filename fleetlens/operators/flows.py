"""Station attribution for trips and vehicles, and origin-destination (OD) flows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import clock
from fleetlens.operators.asof import asof_join_readings
from fleetlens.operators.relational import top_k
from fleetlens.operators.snapshots import (
    filter_timestamped,
    hour_as_time,
    measured_hour,
    measured_seconds,
)
from fleetlens.operators.spatial import (
    NearestStationIndex,
    nearness,
    snap_to_nearest_station,
    join_stations_within_radius,
)
from fleetlens.operators.timeline import cumulative_frame
from fleetlens.operators.trips import IN_SERVICE, TRIP_KEY
from fleetlens.settings import SNAP_RADIUS_M


def snap_trip_end(
    trips: DataFrame,
    stations: DataFrame,
    endpoint: str,
    radius_m: float = SNAP_RADIUS_M,
) -> DataFrame:
    """Add ``<endpoint>_station_id``, the station nearest each trip's ``"start"`` or ``"end"``."""
    coord_cols = (f"{endpoint}_lat", f"{endpoint}_lon")
    return snap_to_nearest_station(
        trips, stations, radius_m, coord_cols, f"{endpoint}_station_id"
    )


def explode_trip_endpoints(trips: DataFrame) -> DataFrame:
    """Unpivot each trip into two points, with ``endpoint`` set to ``'start'`` or ``'end'``."""
    return trips.selectExpr(
        *TRIP_KEY,
        "stack(2, 'start', start_lat, start_lon, 'end', end_lat, end_lon) AS (endpoint, lat, lon)",
    )


def filter_known_vehicles(trips: DataFrame) -> DataFrame:
    """Drop trips with a null vehicle id, which mix vehicles and would distort station metrics."""
    return trips.filter("vehicle_id IS NOT NULL")


def get_station_departures(
    trips: DataFrame, stations: DataFrame, radius_m: float = SNAP_RADIUS_M
) -> DataFrame:
    """Return trips of known vehicles that start at a station, regardless of where they end."""
    snapped = snap_trip_end(filter_known_vehicles(trips), stations, "start", radius_m)
    return snapped.filter("start_station_id IS NOT NULL")


def snap_trip_endpoints(
    trips: DataFrame, stations: DataFrame, radius_m: float = SNAP_RADIUS_M
) -> DataFrame:
    """Snap both endpoints of known vehicles' trips to stations and classify trips by ``kind``."""
    trip_kind = F.expr(
        "CASE WHEN start_station_id = end_station_id THEN 'same_station' "
        "WHEN start_station_id != end_station_id THEN 'flow' ELSE 'unsnapped' END"
    )
    index = NearestStationIndex(stations, radius_m)
    snapped = filter_known_vehicles(trips)
    for endpoint in ("start", "end"):
        snapped = index.snap(
            snapped, (f"{endpoint}_lat", f"{endpoint}_lon"), f"{endpoint}_station_id"
        )
    return snapped.withColumn("kind", trip_kind)


def trip_od_pairs(
    trips: DataFrame, stations: DataFrame, radius_m: float = SNAP_RADIUS_M
) -> DataFrame:
    """Return trips that start and end at different stations."""
    snapped = snap_trip_endpoints(trips, stations, radius_m).drop("kind")
    return snapped.filter("start_station_id != end_station_id")


def mart_station_od_flows_hourly(
    trips: DataFrame, stations: DataFrame, radius_m: float = SNAP_RADIUS_M
) -> DataFrame:
    """Compute trip count and mean distance per departure hour and OD pair."""
    return (
        trip_od_pairs(trips, stations, radius_m)
        .groupBy(_floor_to_hour("departed_at"), "start_station_id", "end_station_id")
        .agg(
            F.count("*").alias("trips_count"),
            F.avg("distance_m").alias("avg_distance_m"),
        )
        .transform(hour_as_time)
    )


def aggregate_station_pairs(flows_hourly: DataFrame) -> DataFrame:
    """Roll up hourly flows per OD pair, weighting the mean distance by trip count."""
    return flows_hourly.groupBy("start_station_id", "end_station_id").agg(
        F.sum("trips_count").alias("trips_count"),
        F.expr(
            "sum(trips_count * avg_distance_m) / sum(trips_count) AS avg_distance_m"
        ),
    )


def get_top_station_flows(
    flows_hourly: DataFrame, stations: DataFrame, k: int = 15
) -> DataFrame:
    """Return the ``k`` busiest OD pairs with station names and reverse-direction trip counts."""
    od_cols = ("start_station_id", "end_station_id")
    undirected_window = Window.partitionBy(F.least(*od_cols), F.greatest(*od_cols))
    totals = aggregate_station_pairs(flows_hourly).withColumn(
        "reverse_trips",
        F.sum("trips_count").over(undirected_window) - F.col("trips_count"),
    )
    top_flows = top_k(totals, k, F.desc("trips_count"), *map(F.asc, od_cols))
    for endpoint in ("start", "end"):
        station_names = stations.selectExpr(
            f"station_id AS {endpoint}_station_id",
            f"station_name AS {endpoint}_station_name",
        )
        top_flows = top_flows.join(station_names, f"{endpoint}_station_id", "left")
    return top_flows.select(
        "position",
        *od_cols,
        "start_station_name",
        "end_station_name",
        "trips_count",
        "reverse_trips",
        "avg_distance_m",
    ).orderBy("position")


def find_stations_near_endpoints(
    trips: DataFrame, stations: DataFrame, radius_m: float = SNAP_RADIUS_M
) -> DataFrame:
    """Find all stations within the radius of each trip endpoint, ranked by ``nearness``."""
    endpoint_key = [*TRIP_KEY, "endpoint"]
    locations = stations.select("station_id", "latitude", "longitude")
    return join_stations_within_radius(
        explode_trip_endpoints(trips), locations, radius_m
    ).select(
        *endpoint_key,
        nearness(*endpoint_key).cast("long").alias("nearness"),
        "station_id",
        "dist_m",
    )


def snap_vehicle_positions(
    snapshots: DataFrame, stations: DataFrame, radius_m: float = SNAP_RADIUS_M
) -> DataFrame:
    """Count reports and vehicles per hour and nearest station (null if none is in range)."""
    # Parked vehicles repeat their position across polls, so deduplicate positions before snapping.
    positions = (
        filter_timestamped(snapshots)
        .filter("lat IS NOT NULL AND lon IS NOT NULL")
        .groupBy(measured_hour(snapshots), "vehicle_id", "lat", "lon")
        .agg(
            F.count("*").alias("reports"), F.expr(f"bool_or({IN_SERVICE}) AS available")
        )
    )
    return (
        snap_to_nearest_station(positions, stations, radius_m)
        .groupBy("station_id", "hour", "vehicle_id")
        .agg(
            F.sum("reports").alias("reports"), F.bool_or("available").alias("available")
        )
        .groupBy("station_id", "hour")
        .agg(
            F.sum("reports").alias("reports"),
            F.count("vehicle_id").alias("vehicles"),
            F.expr(
                "count_if(available AND vehicle_id IS NOT NULL) AS available_vehicles"
            ),
        )
        .transform(hour_as_time)
    )


def compute_hourly_net_flow(snapped_trips: DataFrame) -> DataFrame:
    """Compute net flow (arrivals minus departures) and its running total per station and hour."""
    movements = snapped_trips.selectExpr(
        "stack(2, start_station_id, departed_at, -1, end_station_id, arrived_at, 1) "
        "AS (station_id, moved_at, change)"
    ).filter("station_id IS NOT NULL")
    hourly = movements.groupBy("station_id", _floor_to_hour("moved_at")).agg(
        F.expr("count_if(change < 0) AS departures"),
        F.expr("count_if(change > 0) AS arrivals"),
        F.sum("change").alias("net_flow"),
    )
    # Pre-aggregation limits each window partition to one row per hour, regardless of trip volume.
    window = cumulative_frame(Window.partitionBy("station_id").orderBy("hour"))
    return hour_as_time(
        hourly.withColumn("running_net_flow", F.sum("net_flow").over(window))
    )


def attach_departure_supply(
    departures: DataFrame,
    station_snapshots: DataFrame,
    max_age_s: int = clock.HOUR_S,
    scarcity_threshold: int = 1,
) -> DataFrame:
    """As-of join each departure to its start station's latest bike count within ``max_age_s``."""
    readings = (
        station_snapshots.filter(
            "station_id IS NOT NULL AND num_bikes_available IS NOT NULL"
        )
        .groupBy(
            F.col("station_id").alias("start_station_id"),
            measured_seconds(station_snapshots),
        )
        .agg(F.min("num_bikes_available").alias("bikes"))
    )
    events = departures.select(
        *TRIP_KEY,
        "start_station_id",
        clock.timestamp_ntz_to_seconds("departed_at").alias("local_s"),
    )
    return asof_join_readings(
        events, readings, "start_station_id", "local_s", max_age_s
    ).select(
        *TRIP_KEY,
        "start_station_id",
        clock.seconds_to_timestamp_ntz("as_of.local_s").alias("reported_at"),
        F.col("as_of.bikes").alias("num_bikes_available"),
        (F.col("as_of.bikes") <= scarcity_threshold).alias("was_scarce"),
    )


def _floor_to_hour(ts_col: str) -> Column:
    return clock.floor_to_multiple(
        clock.timestamp_ntz_to_seconds(ts_col), clock.HOUR_S
    ).alias("hour")
