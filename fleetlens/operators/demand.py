"""Demand metrics: peak concurrent trips and demand lost to empty stations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import clock
from fleetlens.functions.clock import HOUR_S
from fleetlens.operators.asof import asof_join_readings
from fleetlens.operators.availability import (
    clean_station_readings,
    compute_time_weighted_availability,
)
from fleetlens.operators.snapshots import hour_as_time
from fleetlens.operators.timeline import Timeline
from fleetlens.settings import TIME_ZONE


def compute_hourly_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent trips for each local hour that overlaps a trip.

    Peak concurrency, rather than trip count, determines the required fleet size. A trip is active
    from departure (inclusive) to arrival (exclusive). Hours with no trips are omitted.
    """
    deltas = (
        trips.selectExpr("stack(2, departed_at, 1, arrived_at, -1) AS (moment, change)")
        .groupBy(clock.timestamp_ntz_to_seconds("moment").alias("local_s"))
        .agg(
            F.sum("change").alias("change"),
            F.expr("count_if(change > 0) AS departures"),
        )
    )
    # Forward-fill the active trip count into every hour that starts before the next change.
    until_s = "if(under_way > 0, next_local_s - 1, local_s)"
    hours = F.sequence(
        clock.floor_to_multiple("local_s", HOUR_S), F.expr(until_s), F.lit(HOUR_S)
    )
    return (
        Timeline.by_value(deltas, keys=[], order=["local_s"])
        .walk(following=["local_s"], running={"under_way": F.col("change")})
        .withColumn("hour", F.explode(hours))
        .groupBy("hour")
        .agg(
            F.expr("sum(if(hour <= local_s, departures, 0)) AS departures"),
            F.max("under_way").alias("peak_rides"),
        )
        .transform(hour_as_time)
    )


def estimate_lost_demand(
    departures: DataFrame,
    station_reports: DataFrame,
    time_zone: str = TIME_ZONE,
    min_stocked_s: int = 6 * HOUR_S,
    max_hold_s: int = HOUR_S,
) -> DataFrame:
    """Estimate the trips each station lost while empty, assuming the same demand as when stocked.

    Demand is the departure rate while the station reported available vehicles. Lost trips are that
    rate times the empty duration, minus departures observed while empty, floored at 0. Departures
    with no report in the preceding ``max_hold_s`` count as neither stocked nor empty. Unlike empty
    share alone, this ranks stations by the benefit of restocking them. The estimate is null for
    stations stocked for less than ``min_stocked_s``.
    """
    uptime = compute_time_weighted_availability(station_reports, max_hold_s).groupBy(
        "station_id"
    )
    local_s = clock.to_local_seconds(clock.instant("last_reported"), time_zone).alias(
        "local_s"
    )
    readings = clean_station_readings(station_reports).groupBy("station_id", local_s)
    events = departures.select(
        F.col("start_station_id").alias("station_id"),
        clock.timestamp_ntz_to_seconds("departed_at").alias("local_s"),
    )
    bike_counts = readings.agg(F.min("bikes").alias("bikes"))
    departure_counts = (
        asof_join_readings(events, bike_counts, "station_id", "local_s", max_hold_s - 1)
        .groupBy("station_id")
        .agg(
            F.expr("count_if(as_of.bikes > 0) AS stocked_departures"),
            F.expr("count_if(as_of.bikes = 0) AS empty_departures"),
        )
    )
    lost_sql = "greatest(try_divide(stocked_departures, stocked_s) * empty_s - empty_departures, 0)"
    return (
        uptime.agg(
            F.expr("sum(covered_s - empty_s) AS stocked_s"),
            F.sum("empty_s").alias("empty_s"),
        )
        .join(departure_counts, "station_id", "left")
        .fillna(0)
        .withColumn(
            "lost_rides", F.when(F.col("stocked_s") >= min_stocked_s, F.expr(lost_sql))
        )
    )
