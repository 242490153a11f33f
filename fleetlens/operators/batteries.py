"""Recharge detection and battery wear estimation from reported battery level and range."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import clock
from fleetlens.operators.listings import latest_by_fetch_time
from fleetlens.operators.measures import Measure
from fleetlens.operators.runs import RunRule, collapse_runs, first_known, last_known
from fleetlens.operators.timeline import Timeline
from fleetlens.settings import LOW_BATTERY


def detect_recharge_events(
    vehicle_reports: DataFrame, min_gain: float = 1 / 3
) -> DataFrame:
    """Detect battery increases of more than ``min_gain`` between a vehicle's consecutive readings.

    Readings are first collapsed into discharge cycles. Each boundary between cycles is a recharge.
    """
    readings = (
        vehicle_reports.filter(
            "bike_id IS NOT NULL AND last_reported > 0 AND current_fuel_percent BETWEEN 0 AND 1"
        )
        .groupBy(F.col("bike_id").alias("vehicle_id"), "last_reported")
        .agg(F.max("current_fuel_percent").alias("battery"))
    )
    discharge_rule = RunRule(
        compared=["battery"],
        breaks=F.expr("battery - prev_battery") > min_gain,
        measures={
            "from_s": Measure(F.col("last_reported"), F.min),
            "until_s": Measure(F.col("last_reported"), F.max),
            "charged": Measure(F.col("battery"), first_known),
            "drained": Measure(F.col("battery"), last_known),
        },
    )
    cycles = collapse_runs(
        Timeline.by_value(readings, ["vehicle_id"], ["last_reported"]), discharge_rule
    )
    return (
        Timeline.by_value(cycles, ["vehicle_id"], ["from_s", "charged"], clock.DAY_S)
        .walk(previous=["from_s", "until_s", "drained"], running={"cycle_no": F.lit(1)})
        .filter("cycle_no > 1")
        .select(
            "vehicle_id",
            clock.instant("from_s").alias("recharged_at"),
            clock.instant("prev_until_s").alias("previous_at"),
            F.col("prev_drained").alias("battery_before"),
            F.col("charged").alias("battery_after"),
            F.expr(
                "if(cycle_no > 2, from_s - prev_from_s, NULL) AS since_last_recharge_s"
            ),
        )
    )


def range_readings(vehicle_reports: DataFrame, min_battery: float = 0.0) -> DataFrame:
    """Return valid ``battery`` and ``range_m`` readings, deduplicated across polls."""
    return (
        vehicle_reports.selectExpr(
            "bike_id AS vehicle_id",
            "vehicle_type_id",
            "last_reported",
            "current_fuel_percent AS battery",
            "current_range_meters AS range_m",
        )
        .filter(F.col("battery").between(min_battery, 1.0) & (F.col("range_m") >= 0))
        .distinct()
    )


def estimate_battery_wear(
    vehicle_reports: DataFrame,
    vehicle_type_listings: DataFrame,
    min_battery: float = LOW_BATTERY,
) -> DataFrame:
    """Estimate each vehicle's full-charge range as a fraction of its type's rated range.

    Readings below ``min_battery`` are excluded because range estimates are unreliable near empty.
    """
    rated_ranges = latest_by_fetch_time(
        vehicle_type_listings, "vehicle_type_id"
    ).selectExpr("vehicle_type_id", "max_range_meters AS rated_range_m")
    return (
        range_readings(vehicle_reports, min_battery)
        .filter("vehicle_id IS NOT NULL")
        .groupBy("vehicle_id", "vehicle_type_id")
        .agg(
            F.count("*").alias("readings"),
            F.expr("try_divide(sum(range_m), sum(battery)) AS full_range_m"),
        )
        .join(rated_ranges, "vehicle_type_id", "left")
        .selectExpr(
            "vehicle_id",
            "vehicle_type_id",
            "readings",
            "full_range_m",
            "rated_range_m",
            "if(rated_range_m > 0, full_range_m / rated_range_m, NULL) AS health",
        )
    )
