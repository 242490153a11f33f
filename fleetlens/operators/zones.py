"""Geofencing zones, point-in-polygon joins and zone violation counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.geo import (
    haversine_m,
    is_inside_ring,
    is_finite_sql,
    ring_edges,
)
from fleetlens.operators.asof import asof_join_readings
from fleetlens.operators.listings import latest_by_fetch_time
from fleetlens.operators.timeline import Timeline
from fleetlens.operators.trips import IN_SERVICE, select_observations
from fleetlens.settings import SpeedRules, TripRules
from fleetlens.sources.parquet import materialize

# Grid cells are 4 ** level degrees wide. The finest are about 100 m.
_FINEST_LEVEL = -5


def get_current_zones(zone_listings: DataFrame) -> DataFrame:
    """Return the latest version of each zone, if its ``ring`` has at least three valid vertices."""
    latest = latest_by_fetch_time(
        zone_listings.filter("zone_id IS NOT NULL"), "zone_id"
    )
    return latest.selectExpr(
        "zone_id",
        "name AS zone_name",
        "ride_allowed",
        "maximum_speed_kph",
        f"filter(boundary, corner -> {is_finite_sql('corner.lon', 'corner.lat')}) AS ring",
    ).filter("size(ring) >= 3")


def join_points_to_zones(
    points: DataFrame, zones: DataFrame, lat_col: str, lon_col: str
) -> DataFrame:
    """Join points to every zone that contains them, returning the point columns and ``zone_id``.

    Each zone is indexed at the grid level where its bounding box covers at most 5 by 5 cells, so
    large zones cost no more than small ones. Points are joined on their cell at each level in
    use, and only those inside a zone's bounding box get the point-in-polygon test.
    """
    extent = "greatest(_north - _south, _east - _west)"
    bounding_boxes = zones.selectExpr(
        "zone_id",
        "array_min(ring.lat) AS _south",
        "array_max(ring.lat) AS _north",
        "array_min(ring.lon) AS _west",
        "array_max(ring.lon) AS _east",
    ).selectExpr("*", f"greatest(floor(log(4, {extent})), {_FINEST_LEVEL}) AS _level")

    def cell_index_sql(coord_col: str) -> str:
        return f"floor({coord_col} / pow(4, _level))"

    zone_cells = bounding_boxes.selectExpr(
        "*",
        f"explode(sequence({cell_index_sql('_south')}, {cell_index_sql('_north')})) AS _row",
    ).selectExpr(
        "*",
        f"explode(sequence({cell_index_sql('_west')}, {cell_index_sql('_east')})) AS _column",
    )

    # Ten levels cover the globe, so this list stays small regardless of the number of zones.
    levels = bounding_boxes.agg(F.collect_set("_level")).scalar()
    candidates = (
        points.withColumn("_level", F.explode(levels))
        .selectExpr(
            "*",
            f"{cell_index_sql(lat_col)} AS _row",
            f"{cell_index_sql(lon_col)} AS _column",
        )
        .join(zone_cells, ["_level", "_row", "_column"])
        .filter(
            f"{lat_col} BETWEEN _south AND _north AND {lon_col} BETWEEN _west AND _east"
        )
    )
    zone_edges = zones.select("zone_id", ring_edges(F.col("ring")).alias("_edges"))
    return (
        candidates.join(zone_edges, "zone_id")
        .filter(is_inside_ring(F.col("_edges"), F.col(lat_col), F.col(lon_col)))
        .select(*points.columns, "zone_id")
    )


def count_no_parking_violations(
    trips: DataFrame, zone_listings: DataFrame
) -> DataFrame:
    """Count the trips that ended in each no-parking zone and the distinct vehicles involved."""
    zones = materialize(get_current_zones(zone_listings).filter("NOT ride_allowed"))
    trip_ends = trips.select("vehicle_id", "end_lat", "end_lon")
    counts = (
        join_points_to_zones(trip_ends, zones, "end_lat", "end_lon")
        .groupBy("zone_id")
        .agg(
            F.count("*").alias("trips_ended"),
            F.count_distinct("vehicle_id").alias("vehicles"),
        )
    )
    return (
        zones.select("zone_id", "zone_name").join(counts, "zone_id", "left").fillna(0)
    )


def count_speeding_violations(
    snapshots: DataFrame,
    zone_listings: DataFrame,
    jitter_m: float = TripRules.jitter_m,
    rules: SpeedRules = SpeedRules(),
) -> DataFrame:
    """Count the steps that ended in each speed-limited zone and those that exceeded the limit.

    A step is an in-service vehicle's movement of more than ``jitter_m``. It is measured from the
    latest position at least ``rules.min_span_s`` earlier, so frequent reports are combined rather
    than dropped. Every step counts in one of three columns: ``untimed_steps`` if there is no such
    position within ``rules.max_span_s``, ``implausible_steps`` if it is too fast for a trip, and
    otherwise ``steps``. ``speeding_steps`` is the subset of ``steps`` above the zone's limit.
    """
    positions = (
        select_observations(snapshots)
        .filter(f"vehicle_id IS NOT NULL AND {is_finite_sql('lat', 'lon')}")
        .groupBy("vehicle_id", "local_s")
        .agg(
            F.expr("max(struct(lat, lon)) AS place"),
            F.expr(f"bool_or({IN_SERVICE}) in_service"),
        )
        .select("vehicle_id", "local_s", "place.*", "in_service")
    )
    step_ends = (
        Timeline.by_value(positions, ["vehicle_id"], ["local_s"])
        .walk(previous=["lat", "lon"])
        .filter("in_service")
        .withColumns(
            {"end_s": F.col("local_s"), "local_s": F.col("local_s") - rules.min_span_s}
        )
    )
    tolerance_s = rules.max_span_s - rules.min_span_s
    steps = (
        asof_join_readings(step_ends, positions, "vehicle_id", "local_s", tolerance_s)
        .withColumns(
            {f"from_{c}": F.coalesce(f"as_of.{c}", f"prev_{c}") for c in ("lat", "lon")}
        )
        .withColumn("step_m", haversine_m("from_lat", "from_lon", "lat", "lon"))
        .filter(F.col("step_m") > jitter_m)
        .selectExpr(
            "lat",
            "lon",
            "try_divide(3.6D * step_m, end_s - as_of.local_s) AS speed_kmh",
        )
        .withColumn("plausible", F.col("speed_kmh") <= rules.max_speed_kmh)
    )
    zones = materialize(
        get_current_zones(zone_listings).filter("maximum_speed_kph IS NOT NULL")
    )
    speed_limits = zones.select("zone_id", "zone_name", "maximum_speed_kph")
    counts = (
        join_points_to_zones(steps, zones, "lat", "lon")
        .join(speed_limits, "zone_id")
        .groupBy("zone_id")
        .agg(
            F.expr("count_if(plausible) AS steps"),
            F.expr(
                "count_if(plausible AND speed_kmh > maximum_speed_kph) AS speeding_steps"
            ),
            F.expr("count_if(NOT plausible) AS implausible_steps"),
            F.expr("count_if(plausible IS NULL) AS untimed_steps"),
        )
    )
    return speed_limits.join(counts, "zone_id", "left").fillna(0)
