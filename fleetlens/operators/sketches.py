"""Approximate aggregations using mergeable sketches, whose size does not scale with row count."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.snapshots import hour_as_time, measured_hour

# 2 ** 14 HyperLogLog registers give a standard error of about 0.8 percent.
_HLL_LOG_REGISTERS = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def daily_vehicle_sketches(snapshots: DataFrame) -> DataFrame:
    """Compute the exact report count and an HLL sketch of vehicle ids per local day and type."""
    return (
        snapshots.filter("vehicle_id IS NOT NULL AND dt IS NOT NULL")
        .groupBy("dt", "vehicle_type_id", F.xxhash64("vehicle_id").alias("vehicle"))
        .agg(F.count("*").alias("reports"))
        .groupBy("dt", "vehicle_type_id")
        .agg(
            F.sum("reports").alias("reports"),
            F.hll_sketch_agg("vehicle", _HLL_LOG_REGISTERS).alias("sketch"),
        )
    )


def estimate_active_vehicles(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct vehicle counts per day and vehicle type."""
    return (
        sketches.selectExpr("*", "explode(sequence(0, 6)) AS days_later")
        .groupBy(F.date_add("dt", "days_later").alias("dt"), "vehicle_type_id")
        .agg(
            F.expr("max(if(days_later = 0, reports, NULL)) AS reports"),
            F.expr(
                "max(if(days_later = 0, hll_sketch_estimate(sketch), NULL)) AS vehicles"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("vehicles_7d"),
        )
        .filter("reports IS NOT NULL")
    )


def estimate_active_vehicles_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct vehicles per type over an inclusive date range from the daily sketches."""
    return (
        sketches.filter(F.col("dt").between(start_date, end_date))
        .groupBy("vehicle_type_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("vehicles"))
    )


def estimate_trip_percentiles(enriched_trips: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of trip duration, distance and fare per hour of day."""
    measures = ["duration_min", "distance_m", "fare_pln"]
    quantiles = (
        F.percentile_approx(
            F.col(name).cast("double"), [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY
        )
        for name in measures
    )
    return (
        enriched_trips.groupBy(F.hour("departed_at").cast("long").alias("hour_of_day"))
        .agg(
            F.count("*").alias("rides"),
            *(q.alias(name) for q, name in zip(quantiles, measures)),
        )
        .unpivot(["hour_of_day", "rides"], measures, "measure", "q")
        .selectExpr(
            "hour_of_day",
            "measure",
            "rides",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
        )
    )


def estimate_battery_percentiles(snapshots: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 of valid battery levels per hour and vehicle type."""
    quantiles = F.percentile_approx(
        "current_fuel_percent", [0.1, 0.5, 0.9], _PERCENTILE_ACCURACY
    )
    return (
        snapshots.filter("current_fuel_percent BETWEEN 0 AND 1")
        .groupBy(measured_hour(snapshots), "vehicle_type_id")
        .agg(F.count("*").alias("readings"), quantiles.alias("q"))
        .filter("hour IS NOT NULL")
        .transform(hour_as_time)
        .selectExpr("* EXCEPT (q)", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90")
    )
