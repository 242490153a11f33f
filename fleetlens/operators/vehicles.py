"""Vehicle location, availability and pricing plan history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import clock
from fleetlens.functions.logic import holds
from fleetlens.operators.marts import is_low_battery
from fleetlens.operators.measures import Measure
from fleetlens.operators.pricing import get_reported_plans
from fleetlens.operators.runs import RunRule, collapse_runs
from fleetlens.operators.snapshots import hour_as_time, measured_hour
from fleetlens.operators.spells import find_periods
from fleetlens.operators.timeline import Timeline
from fleetlens.operators.trips import filter_in_service
from fleetlens.settings import LOW_BATTERY


def has_plausible_position() -> Column:
    """Return whether ``lat`` and ``lon`` are in range and not the (0, 0) of a failed GPS fix."""
    return F.expr("abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)")


def count_out_of_service_hourly(
    snapshots: DataFrame, low_battery: float = LOW_BATTERY
) -> DataFrame:
    """Count total, disabled, low-battery and out-of-service vehicles per hour.

    A vehicle counts as disabled or low on battery if any report in the hour says so, and as out
    of service if every report shows one or the other.
    """
    is_disabled = holds("is_disabled")
    has_low_battery = holds(is_low_battery(low_battery))
    return (
        snapshots.groupBy(measured_hour(snapshots), "vehicle_id")
        .agg(
            F.bool_or(is_disabled).alias("disabled"),
            F.bool_or(has_low_battery).alias("low"),
            F.bool_and(is_disabled | has_low_battery).alias("out_of_service"),
        )
        .filter("hour IS NOT NULL AND vehicle_id IS NOT NULL")
        .groupBy("hour")
        .agg(
            F.count("*").alias("vehicles"),
            F.count_if("disabled").alias("disabled_vehicles"),
            F.count_if("low").alias("low_battery_vehicles"),
            F.count_if("out_of_service").alias("out_of_service_vehicles"),
        )
        .transform(hour_as_time)
    )


def build_vehicle_supply_grid(
    snapshots: DataFrame, low_battery: float = LOW_BATTERY, cells_per_degree: int = 200
) -> DataFrame:
    """Count rentable vehicles per hour and grid cell. A vehicle counts in every cell it visited."""
    return (
        filter_in_service(snapshots)
        .filter(has_plausible_position())
        .groupBy(
            measured_hour(snapshots),
            F.floor(F.col("lat") * cells_per_degree).alias("cell_lat"),
            F.floor(F.col("lon") * cells_per_degree).alias("cell_lon"),
            "vehicle_id",
        )
        .agg(F.bool_or(is_low_battery(low_battery)).alias("low"))
        .filter("hour IS NOT NULL AND vehicle_id IS NOT NULL")
        .groupBy("hour", "cell_lat", "cell_lon")
        .agg(
            F.count("*").alias("vehicles"),
            F.count_if("low").alias("low_battery_vehicles"),
        )
        .transform(hour_as_time)
    )


def find_vehicle_downtime_periods(
    vehicle_reports: DataFrame, low_battery: float = LOW_BATTERY
) -> DataFrame:
    """Find the periods when a vehicle was disabled or low on battery, with their recovery times."""
    statuses = (
        vehicle_reports.filter("bike_id IS NOT NULL AND last_reported > 0")
        .groupBy(F.col("bike_id").alias("vehicle_id"), "last_reported")
        .agg(
            F.bool_or(holds("is_disabled")).alias("disabled"),
            F.bool_or(holds(is_low_battery(low_battery))).alias("low"),
        )
    )
    cause_measures = {
        "was_disabled": Measure(F.col("disabled"), F.bool_or),
        "was_low_battery": Measure(F.col("low"), F.bool_or),
    }
    return find_periods(
        statuses, "vehicle_id", F.expr("disabled OR low"), cause_measures
    ).withColumnsRenamed({"last_at": "last_down_at", "ended_at": "restored_at"})


def build_vehicle_plan_history(snapshots: DataFrame) -> DataFrame:
    """Return the periods during which each vehicle was offered under each pricing plan.

    A period continues while the plan appears at every timestamp where the vehicle reports any
    plan. A timestamp with conflicting plans belongs to a period of each and is counted in
    ``contested_moments``.
    """
    reported_plans = get_reported_plans(snapshots).filter(
        "vehicle_id IS NOT NULL AND local_s IS NOT NULL AND pricing_plan_id IS NOT NULL"
    )
    ranked = Timeline.by_value(
        reported_plans, ["vehicle_id"], ["local_s", "pricing_plan_id"]
    ).walk(
        previous=["local_s"],
        following=["local_s"],
        running={"moment_no": F.expr("if(local_s = prev_local_s, 0, 1)")},
    )
    period_rule = RunRule(
        compared=["moment_no"],
        breaks=F.expr("moment_no != prev_moment_no + 1"),
        measures={
            "first_at": Measure(F.col("local_s"), F.min),
            "last_at": Measure(F.col("local_s"), F.max),
            "moments": Measure(F.lit(1), F.sum),
            "contested_moments": Measure(
                F.expr("if(local_s IN (prev_local_s, next_local_s), 1, 0)"), F.sum
            ),
        },
    )
    plan_timeline = Timeline.by_value(
        ranked, ["vehicle_id", "pricing_plan_id"], ["moment_no"]
    )
    return collapse_runs(plan_timeline, period_rule).withColumns(
        {
            "first_at": clock.seconds_to_timestamp_ntz("first_at"),
            "last_at": clock.seconds_to_timestamp_ntz("last_at"),
        }
    )
