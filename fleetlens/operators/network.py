"""Graph analysis of trips between stations, and off-station hotspot detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.flows import (
    filter_known_vehicles,
    snap_trip_end,
    aggregate_station_pairs,
)
from fleetlens.operators.graph import connected_components, page_rank, propagate_labels
from fleetlens.settings import SNAP_RADIUS_M
from fleetlens.sources.parquet import materialize


def compute_station_page_rank(
    flows_hourly: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Compute each station's trip-weighted PageRank, indicating where vehicles tend to end up."""
    edges = materialize(
        aggregate_station_pairs(flows_hourly).selectExpr(
            "start_station_id AS src", "end_station_id AS dst", "trips_count AS weight"
        )
    )
    traffic = (
        edges.selectExpr(
            "stack(2, src, weight, 0L, dst, 0L, weight) AS (node, leaving, arriving)"
        )
        .groupBy("node")
        .agg(F.sum("leaving").alias("trips_out"), F.sum("arriving").alias("trips_in"))
    )
    return traffic.join(page_rank(edges, damping), "node").withColumnRenamed(
        "node", "station_id"
    )


def find_station_components(
    flows_hourly: DataFrame, stations: DataFrame, min_trips: int = 2
) -> DataFrame:
    """Find connected components, linking station pairs with at least ``min_trips`` between them.

    Each component is identified by its lowest station id. Isolated stations form their own.
    """
    nodes = stations.filter("station_id IS NOT NULL").selectExpr("station_id AS node")
    edges = _build_symmetric_edges(flows_hourly).filter(F.col("weight") >= min_trips)
    members = materialize(connected_components(nodes, edges))
    components = members.groupBy("component").agg(
        F.min("node").alias("component_id"), F.count("*").alias("component_size")
    )
    return members.join(components, "component").selectExpr(
        "node AS station_id", "component_id", "component_size"
    )


def detect_station_communities(
    flows_hourly: DataFrame, iterations: int = 10
) -> DataFrame:
    """Detect districts by label propagation, with each station's share of intra-district trips."""
    edges = materialize(_build_symmetric_edges(flows_hourly))
    labels = propagate_labels(edges, iterations)
    district_sizes = labels.groupBy(F.col("label").alias("district_id")).agg(
        F.count("*").alias("district_size")
    )
    return (
        edges.join(labels.toDF("dst", "other_district_id"), "dst")
        .join(labels.toDF("src", "district_id"), "src")
        .groupBy(F.col("src").alias("station_id"), "district_id")
        .agg(
            F.expr(
                "sum(if(district_id = other_district_id, weight, 0)) / sum(weight) AS share"
            )
        )
        .join(district_sizes, "district_id")
        .selectExpr(
            "station_id", "district_id", "district_size", "share AS internal_share"
        )
    )


def find_off_station_hotspots(
    trips: DataFrame,
    stations: DataFrame,
    radius_m: float = SNAP_RADIUS_M,
    cells_per_degree: int = 1_000,
    min_trips: int = 3,
) -> DataFrame:
    """Cluster adjacent grid cells that each have at least ``min_trips`` off-station trip ends.

    Each hotspot is identified by its lowest cell and located at the centroid of its trip ends.
    """
    cell = F.struct(
        F.floor(F.col("end_lat") * cells_per_degree).alias("cell_lat"),
        F.floor(F.col("end_lon") * cells_per_degree).alias("cell_lon"),
    )
    dense_cells = materialize(
        snap_trip_end(filter_known_vehicles(trips), stations, "end", radius_m)
        .filter("end_station_id IS NULL")
        .groupBy(cell.alias("node"))
        .agg(
            F.count("*").alias("trips"),
            F.sum("end_lat").alias("lat_total"),
            F.sum("end_lon").alias("lon_total"),
        )
        .filter(F.col("trips") >= min_trips)
    )
    # Edges are undirected, so only four of the eight neighbours need to be checked.
    adjacency_edges = (
        dense_cells.selectExpr(
            "node", "stack(4, 0, 1, 1, -1, 1, 0, 1, 1) AS (north, east)"
        )
        .selectExpr(
            "node AS src",
            "struct(node.cell_lat + north AS cell_lat, node.cell_lon + east AS cell_lon) AS dst",
        )
        .join(dense_cells.selectExpr("node AS dst"), "dst", "left_semi")
    )
    return (
        connected_components(dense_cells, adjacency_edges)
        .groupBy("component")
        .agg(
            F.min("node").alias("lowest"),
            F.count("*").alias("cells"),
            F.sum("trips").alias("trips_ended"),
            F.expr("sum(lat_total) / sum(trips) AS latitude"),
            F.expr("sum(lon_total) / sum(trips) AS longitude"),
        )
        .select("lowest.*", "cells", "trips_ended", "latitude", "longitude")
    )


def _build_symmetric_edges(flows_hourly: DataFrame) -> DataFrame:
    """Build edges in both directions per station pair, weighted by the pair's total trip count."""
    return (
        flows_hourly.selectExpr(
            "stack(2, start_station_id, end_station_id, end_station_id, start_station_id) "
            "AS (src, dst)",
            "trips_count",
        )
        .groupBy("src", "dst")
        .agg(F.sum("trips_count").alias("weight"))
    )
