"""Greedy assignment of surplus vehicles to stations with a deficit, shortest distance first.

The result is defined by a sequential algorithm: iterate over source-destination pairs ordered by
distance and station ids, moving as many vehicles as the remaining supply and demand allow. This
module computes identical moves in parallel.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.relational import union_all
from fleetlens.operators.spatial import join_stations_within_radius
from fleetlens.operators.timeline import Timeline, cumulative_frame
from fleetlens.sources.parquet import materialize, materialize_with_metric

_FROM, _TO = "from_station_id", "to_station_id"
_POOL_KEYS = ("gives", "latitude", "longitude")


def assign_moves_by_distance(
    imbalances: DataFrame, radius_m: float, pool_above: int = 8
) -> DataFrame:
    """Return moves between stations less than ``radius_m`` apart, with ``vehicles`` and ``dist_m``.

    ``imbalances`` has ``station_id``, ``latitude``, ``longitude``, ``gives`` (true for a source,
    false for a destination) and the ``amount`` of surplus or deficit.

    Co-located sources or destinations are always served in id order. If more than ``pool_above``
    share a location, such as a default coordinate, they are pooled into one station whose moves
    are allocated back to them afterwards. Locations exactly equidistant from a third are not
    pooled, because only there can their station ids interleave in the greedy order.
    """
    locations = imbalances.groupBy(*_POOL_KEYS).agg(
        F.min("station_id").alias("pool"), F.count("*").alias("n")
    )
    pools, pool_count = materialize_with_metric(
        locations.filter(F.col("n") > pool_above), F.count("*")
    )
    if not pool_count:
        return assign_greedily(_candidates(imbalances, radius_m))

    tied_pools = _find_tied_pools(
        _candidates(_pool_totals(_with_pool(imbalances, pools)), radius_m)
    )
    members = materialize(
        _with_pool(imbalances, pools.join(tied_pools, "pool", "left_anti"))
    )
    return _allocate_to_members(
        assign_greedily(_candidates(_pool_totals(members), radius_m)), members
    )


def assign_greedily(candidates: DataFrame) -> DataFrame:
    """Assign moves from pairs with the source's ``spare``, destination's ``need`` and ``dist_m``.

    Each candidate proposes moving the lesser of the two amounts. A proposal is accepted if both
    stations could fulfill it even after all their earlier proposals. Each iteration accepts all
    such proposals at once. The shortest always qualifies, which guarantees progress.
    """
    is_feasible = (_cumulative_moved(_FROM) <= F.col("spare")) & (
        _cumulative_moved(_TO) <= F.col("need")
    )
    accepted_moves = []
    while True:
        proposals = candidates.withColumn("vehicles", F.least("spare", "need"))
        evaluated, pending_count = materialize_with_metric(
            proposals.withColumn("certain", is_feasible),
            F.expr("count_if(NOT certain)"),
        )
        accepted_moves.append(evaluated.filter("certain"))
        if not pending_count:
            return union_all(accepted_moves).select(_FROM, _TO, "vehicles", "dist_m")
        candidates = (
            evaluated.withColumn("need", _remaining_amount(_TO, "need"))
            .withColumn("spare", _remaining_amount(_FROM, "spare"))
            .filter("spare > 0 AND need > 0")
        )


def _cumulative_moved(station_col: str) -> Column:
    station_window = Window.partitionBy(station_col).orderBy("dist_m", _FROM, _TO)
    return F.sum("vehicles").over(cumulative_frame(station_window))


def _remaining_amount(station_col: str, amount_col: str) -> Column:
    return F.expr(
        f"{amount_col} - sum(if(certain, vehicles, 0)) OVER (PARTITION BY {station_col})"
    )


def _candidates(imbalances: DataFrame, radius_m: float) -> DataFrame:
    sources = imbalances.filter("gives").selectExpr(
        f"station_id AS {_FROM}",
        "amount AS spare",
        "latitude AS lat",
        "longitude AS lon",
    )
    destinations = imbalances.filter("NOT gives").selectExpr(
        f"station_id AS {_TO}", "amount AS need", "latitude", "longitude"
    )
    pairs = join_stations_within_radius(sources, destinations, radius_m)
    return pairs.select(_FROM, _TO, "spare", "need", "dist_m")


def _with_pool(imbalances: DataFrame, pools: DataFrame) -> DataFrame:
    """Add ``pool``: the lowest station id in the pool, or the station's own id if unpooled."""
    return imbalances.join(pools, list(_POOL_KEYS), "left").selectExpr(
        *imbalances.columns, "coalesce(pool, station_id) AS pool"
    )


def _pool_totals(members: DataFrame) -> DataFrame:
    by_pool = members.groupBy(F.col("pool").alias("station_id"), *_POOL_KEYS)
    return by_pool.agg(F.sum("amount").alias("amount"))


def _find_tied_pools(candidates: DataFrame) -> DataFrame:
    """Return the source and destination pools of pairs that share a station and tie on distance."""
    tie_counts = (
        F.count("*").over(Window.partitionBy(station_col, "dist_m"))
        for station_col in (_FROM, _TO)
    )
    tied_pairs = candidates.withColumn("equals", F.greatest(*tie_counts)).filter(
        "equals > 1"
    )
    return tied_pairs.select(F.explode(F.array(_FROM, _TO)).alias("pool"))


def _allocate_to_members(moves: DataFrame, members: DataFrame) -> DataFrame:
    """Number each pool's moved vehicles and allocate them to its member stations in id order."""
    numbered_vehicles = (
        moves.withColumns(
            {"from_total": _cumulative_moved(_FROM), "to_total": _cumulative_moved(_TO)}
        )
        .selectExpr("*", "explode(sequence(0, vehicles - 1)) AS back")
        .selectExpr(_FROM, "from_total - back", _TO, "to_total - back", "dist_m")
        .toDF("from_pool", "from_no", "to_pool", "to_no", "dist_m")
    )
    moved_per_pool = (
        moves.select(F.explode(F.array(_FROM, _TO)).alias("pool"), "vehicles")
        .groupBy("pool")
        .agg(F.sum("vehicles").alias("moved"))
    )
    allocations = (
        Timeline.by_range(
            members.select("pool", "station_id", "amount"), ["pool"], ["station_id"]
        )
        .walk(running={"total": F.col("amount")})
        .join(moved_per_pool, "pool")
        .selectExpr(
            "*", "total - amount + 1 AS first_no", "least(total, moved) AS last_no"
        )
        .filter("first_no <= last_no")
        .selectExpr("pool", "explode(sequence(first_no, last_no))", "station_id")
    )
    return (
        numbered_vehicles.join(
            allocations.toDF("from_pool", "from_no", _FROM), ["from_pool", "from_no"]
        )
        .join(allocations.toDF("to_pool", "to_no", _TO), ["to_pool", "to_no"])
        .groupBy(_FROM, _TO)
        .agg(F.count("*").alias("vehicles"), F.min("dist_m").alias("dist_m"))
    )
