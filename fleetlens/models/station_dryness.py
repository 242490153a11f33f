"""Predict the probability of a station stockout in the next hour."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.models.base import TableModel

# Station features available at the end of each hour. "stock" is the mean vehicle count.
_FEATURES = {
    "was_empty": "double(empty_share > 0)",
    "always_empty": "double(empty_share = 1)",
    "empty_share": "empty_share",
    "log_stock": "log1p(stock)",
    "log_lowest_count": "log1p(greatest(min_bikes_available, 0))",
    "log_highest_count": "log1p(greatest(max_bikes_available, 0))",
    "stock_trend": "coalesce(log1p(stock) - log1p(stock_before), 0)",
    "just_ran_dry": "double((empty_share > 0 AND empty_share_before = 0) IS TRUE)",
    "recent_dry_share": "recent_dry_share",
    "time_of_day_sine": "sin(2 * pi() * hour(hour) / 24)",
    "time_of_day_cosine": "cos(2 * pi() * hour(hour) / 24)",
}
_LOOKBACK_HOURS = 24


def build_stockout_features(utilization: DataFrame) -> DataFrame:
    """Add lag and rolling features and the ``dry_next_hour`` label to the station mart.

    The label is null if the station has no row at ``next_hour``, one wall-clock hour later.
    """
    # Each window partition has one row per hour, regardless of how often the station reports.
    station_window = Window.partitionBy("station_id").orderBy("hour")
    had_stockout = F.col("empty_share") > 0
    has_next_hour = F.lead("hour").over(station_window) == F.col("next_hour")
    lookback_window = station_window.rowsBetween(1 - _LOOKBACK_HOURS, Window.currentRow)
    return (
        utilization.filter("station_id IS NOT NULL AND hour IS NOT NULL")
        .selectExpr(
            "*",
            "timestampadd(HOUR, 1, hour) AS next_hour",
            "greatest(avg_bikes_available, 0) AS stock",
        )
        .withColumns(
            {
                "stock_before": F.lag("stock").over(station_window),
                "empty_share_before": F.lag("empty_share").over(station_window),
                "recent_dry_share": F.avg(had_stockout.cast("double")).over(
                    lookback_window
                ),
                "dry_next_hour": F.when(
                    has_next_hour, F.lead(had_stockout).over(station_window)
                ),
            }
        )
    )


@dataclass(frozen=True)
class StationStockoutModel(TableModel):
    """A logistic regression. ``weights`` is one row: the intercept and a column per feature."""

    weights: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        """Fit the model on labeled rows from ``build_stockout_features``."""
        spark = examples.sparkSession
        names = ["intercept", *_FEATURES]
        values = [None] * len(names)
        if not examples.isEmpty():
            training = examples.select(
                array_to_vector(F.array(*map(F.expr, _FEATURES.values()))).alias(
                    "features"
                ),
                F.col("dry_next_hour").cast("double").alias("label"),
            )
            model = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4).fit(
                training
            )
            values = [model.intercept, *model.coefficients.toArray().tolist()]
        weights = (
            F.lit(value).cast("double").alias(name)
            for name, value in zip(names, values)
        )
        return cls(spark.range(1, numPartitions=1).select(*weights))

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``probability`` to ``build_stockout_features`` rows. Return no rows if untrained."""
        weights = self.weights.first()
        log_odds: Column = F.lit(weights["intercept"]).cast("double")
        for name, expression in _FEATURES.items():
            log_odds += F.lit(weights[name]) * F.expr(expression)
        scored = features.withColumn("probability", 1 / (1 + F.exp(-log_odds)))
        return scored.filter("probability IS NOT NULL")
