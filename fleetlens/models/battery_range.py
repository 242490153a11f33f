"""Linear model of remaining range against battery level, per vehicle type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.batteries import range_readings
from fleetlens.operators.relational import join_null_safe
from fleetlens.settings import LOW_BATTERY
from fleetlens.sources.parquet import materialize


def fit_battery_range_model(
    vehicle_reports: DataFrame, low_battery: float = LOW_BATTERY
) -> DataFrame:
    """Regress range on battery level for each vehicle type with at least three distinct levels.

    Readings are aggregated by battery level in one pass, then fitted by weighted least squares.
    The RMSE is computed from the residuals, which is numerically stable for a close fit.
    """
    level_stats = materialize(
        range_readings(vehicle_reports)
        .groupBy("vehicle_type_id", F.col("battery").alias("x"))
        .agg(
            F.count("*").alias("n"),
            F.avg("range_m").alias("y"),
            F.var_pop("range_m").alias("var"),
        )
    )

    def aggregate_by_type(type_stats: DataFrame, *agg_exprs: str) -> DataFrame:
        joined = join_null_safe(level_stats, type_stats, ["vehicle_type_id"], "inner")
        return joined.groupBy(*type_stats.columns).agg(*map(F.expr, agg_exprs))

    type_means = (
        level_stats.groupBy("vehicle_type_id")
        .agg(
            F.count("*").alias("levels"),
            F.sum("n").alias("readings"),
            F.expr("sum(n * x) / sum(n) AS mean_x"),
            F.expr("sum(n * y) / sum(n) AS mean_y"),
        )
        .filter("levels >= 3")
    )
    coefficients = aggregate_by_type(
        type_means,
        "try_divide(sum(n * (x - mean_x) * (y - mean_y)), sum(n * pow(x - mean_x, 2))) AS slope_m",
    )
    return aggregate_by_type(
        coefficients,
        "sum(n * (var + pow(y - mean_y - slope_m * (x - mean_x), 2))) AS squared_errors",
    ).selectExpr(
        "vehicle_type_id",
        "readings",
        "slope_m",
        f"mean_y + slope_m * ({low_battery}D - mean_x) AS range_at_low_m",
        "mean_y + slope_m * (1 - mean_x) AS range_at_full_m",
        "sqrt(squared_errors / readings) AS rmse_m",
    )
