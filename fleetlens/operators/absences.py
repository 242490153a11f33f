"""Vehicle feed absences and idle time between rides."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import clock
from fleetlens.functions.geo import haversine_m
from fleetlens.operators.measures import Measure
from fleetlens.operators.runs import RunRule, collapse_runs, first_known, last_known
from fleetlens.operators.snapshots import filter_timestamped, measured_seconds
from fleetlens.operators.timeline import Timeline, cumulative_frame
from fleetlens.settings import LOW_BATTERY

_HOUR_US = clock.HOUR_S * clock.MICROS_PER_S


def find_vehicle_feed_absences(vehicle_reports: DataFrame) -> DataFrame:
    """Find each run of polls missing a vehicle, with the distance moved and the battery change.

    Gaps are measured in polls rather than time, so a polling outage does not count as an absence.
    ``returned_at`` is null for a vehicle that is still missing.
    """
    reports = vehicle_reports.withColumn("poll_us", F.unix_micros("fetched_at"))
    poll_times = reports.select("poll_us").distinct()
    polls = Timeline.by_value(poll_times, [], ["poll_us"], _HOUR_US).walk(
        running={"poll": F.lit(1)}
    )
    location_expr = (
        "if(lat IS NOT NULL AND lon IS NOT NULL, struct(last_reported, lat, lon), NULL)"
    )
    battery_expr = (
        "if(current_fuel_percent BETWEEN 0 AND 1, current_fuel_percent, NULL)"
    )
    observations = (
        reports.filter("bike_id IS NOT NULL")
        .groupBy(F.col("bike_id").alias("vehicle_id"), "poll_us")
        .agg(
            F.expr(f"max({location_expr}) AS place"),
            F.expr(f"max({battery_expr}) AS battery"),
        )
        .join(polls, "poll_us")
        .select("vehicle_id", "poll_us", "poll", "place.lat", "place.lon", "battery")
    )
    after_last_poll = poll_times.agg(F.count("*") + 1).scalar()
    return (
        Timeline.by_value(observations, ["vehicle_id"], ["poll_us"], _HOUR_US)
        .walk(following=["poll_us", "poll", "lat", "lon", "battery"])
        .select(
            "vehicle_id",
            F.timestamp_micros("poll_us").alias("last_seen_at"),
            F.timestamp_micros("next_poll_us").alias("returned_at"),
            (F.coalesce("next_poll", after_last_poll) - F.col("poll") - 1).alias(
                "missed_polls"
            ),
            haversine_m("lat", "lon", "next_lat", "next_lon").alias("moved_m"),
            F.expr("next_battery - battery AS battery_change"),
        )
        .filter("missed_polls > 0")
    )


def compute_idle_times(
    rides: DataFrame,
    snapshots: DataFrame,
    low_battery: float = LOW_BATTERY,
    max_gap_s: int = 1_800,
) -> DataFrame:
    """Return each post-ride idle period's ``battery`` class, ``wait_min`` and ``ridden`` flag.

    ``rides`` must have ``departed_s``, ``arrived_s`` and ``battery_end``. An idle period is a run
    of report times starting at an arrival. It ends at the next departure, or is right-censored at
    the last report before a reporting gap longer than ``max_gap_s``.
    """
    battery_class_expr = (
        f"CASE WHEN battery_end < {low_battery}D THEN 'low' "
        "WHEN battery_end IS NULL THEN 'unknown' ELSE 'charged' END"
    )
    unpivot_expr = (
        f"stack(2, departed_s, true, NULL, arrived_s, false, {battery_class_expr})"
    )
    ride_events = rides.selectExpr(
        "vehicle_id", f"{unpivot_expr} AS (local_s, departs, battery)"
    )
    observations = (
        filter_timestamped(snapshots)
        .select("vehicle_id", measured_seconds(snapshots))
        .unionByName(ride_events, allowMissingColumns=True)
        .filter("vehicle_id IS NOT NULL")
        .groupBy("vehicle_id", "local_s")
        .agg(
            F.expr("count_if(departs) > 0 AS departs"),
            F.max("battery").alias("battery"),
        )
    )
    idle_rule = RunRule(
        compared=["local_s", "departs", "arrives"],
        breaks=F.expr(
            f"prev_departs OR arrives OR local_s - prev_local_s > {max_gap_s}"
        ),
        measures={
            "battery": Measure(F.col("battery"), first_known),
            "from_s": Measure(F.col("local_s"), F.min),
            "to_s": Measure(F.col("local_s"), F.max),
            "ridden": Measure(F.col("departs"), last_known),
        },
        keep=F.isnotnull("battery"),
    )
    with_arrival_flag = observations.withColumn("arrives", F.isnotnull("battery"))
    idle_periods = collapse_runs(
        Timeline.by_value(with_arrival_flag, ["vehicle_id"], ["local_s"]), idle_rule
    )
    return idle_periods.selectExpr(
        "battery", "(to_s - from_s) div 60 AS wait_min", "ridden"
    )


def compute_survival_curves(idle_times: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate ``still_waiting`` by battery class and idle minute.

    Censored periods stay in the risk set for as long as they were observed. Each window partition
    has one row per minute, regardless of the number of idle periods.
    """
    counts_by_minute = idle_times.groupBy("battery", "wait_min").agg(
        F.count_if("ridden").alias("ridden"),
        F.count_if(~F.col("ridden")).alias("censored"),
    )
    battery_window = Window.partitionBy("battery")
    at_risk = F.expr("sum(ridden + censored)").over(
        cumulative_frame(battery_window.orderBy(F.desc("wait_min")))
    )
    survival = F.product(F.expr("1 - ridden / at_risk")).over(
        cumulative_frame(battery_window.orderBy("wait_min"))
    )
    return counts_by_minute.withColumn("at_risk", at_risk).select(
        "battery",
        "wait_min",
        "at_risk",
        "ridden",
        "censored",
        survival.alias("still_waiting"),
    )
