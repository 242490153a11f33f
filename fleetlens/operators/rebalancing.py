"""Fleet rebalancing: find donor stations and plan vehicle moves between stations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.logic import share
from fleetlens.operators.assignment import assign_moves_by_distance
from fleetlens.operators.spatial import nearness, join_stations_within_radius
from fleetlens.sources.parquet import materialize


def find_donor_stations(
    station_reports: DataFrame,
    stations: DataFrame,
    min_empty_share: float = 0.25,
    min_donor_bikes: float = 3.0,
    radius_m: float = 1_500.0,
    max_donors: int = 3,
) -> DataFrame:
    """Find the nearest donors for stations empty in at least ``min_empty_share`` of their reports.

    A donor is a station below that threshold with at least ``min_donor_bikes`` bikes on average.
    """
    inventory = materialize(
        station_reports.filter("num_bikes_available >= 0")
        .groupBy("station_id")
        .agg(
            share(F.col("num_bikes_available") == 0).alias("empty_share"),
            F.avg("num_bikes_available").alias("donor_avg_bikes"),
        )
        .join(stations.select("station_id", "latitude", "longitude"), "station_id")
    )
    is_understocked = F.col("empty_share") >= min_empty_share
    understocked = inventory.filter(is_understocked).selectExpr(
        "station_id", "empty_share", "latitude AS lat", "longitude AS lon"
    )
    # Distance ties are broken by id, so prune co-located donors to the lowest ids before the join.
    location_window = Window.partitionBy("latitude", "longitude").orderBy("station_id")
    donors = (
        inventory.filter(
            ~is_understocked & (F.col("donor_avg_bikes") >= min_donor_bikes)
        )
        .withColumn("turn", F.row_number().over(location_window))
        .filter(F.col("turn") <= max_donors)
        .selectExpr(
            "station_id AS donor_station_id", "donor_avg_bikes", "latitude", "longitude"
        )
    )
    return (
        join_stations_within_radius(understocked, donors, radius_m)
        .withColumn("nearness", nearness("station_id", station_id="donor_station_id"))
        .filter(F.col("nearness") <= max_donors)
        .selectExpr(
            "station_id",
            "bigint(nearness) AS nearness",
            "donor_station_id",
            "dist_m",
            "empty_share",
            "donor_avg_bikes",
        )
    )


def plan_rebalancing_moves(
    station_reports: DataFrame,
    stations: DataFrame,
    reserve_bikes: int = 4,
    target_bikes: int = 2,
    radius_m: float = 1_000.0,
) -> DataFrame:
    """Plan moves from stations above ``reserve_bikes`` to nearby stations below ``target_bikes``.

    Inventory is each station's latest valid bike count. Shorter moves are assigned first.
    """
    imbalances = (
        station_reports.filter("last_reported IS NOT NULL AND num_bikes_available >= 0")
        .groupBy("station_id", F.col("num_bikes_available").alias("bikes"))
        .agg(F.max("last_reported").alias("last_reported"))
        .groupBy("station_id")
        .agg(F.expr("max_by(bikes, struct(last_reported, -bikes)) AS bikes"))
        .selectExpr(
            "station_id",
            f"bikes > {reserve_bikes} AS gives",
            f"greatest(bikes - {reserve_bikes}, {target_bikes} - bikes) AS amount",
        )
        .filter("amount > 0")
        .join(stations.select("station_id", "latitude", "longitude"), "station_id")
    )
    return assign_moves_by_distance(materialize(imbalances), radius_m)
