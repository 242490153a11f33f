"""Predict ride duration for fare quotes."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.models.base import TableModel
from fleetlens.sources.parquet import materialize

# Effects fitted on n rides shrink by n / (n + _PRIOR_RIDES), keeping rare groups near the baseline.
_PRIOR_RIDES = 4
# Approximate time to unlock and park, expressed as an equivalent riding distance.
_OVERHEAD_M = 200
# Model terms in fitting order: vehicle, distance bucket (two per doubling), and three-hour
# time-of-day bucket. Rides inferred without a vehicle id conflate several vehicles and behave
# differently, so they get separate factors. Wrapping the id in a struct makes the join null-safe.
_TERMS = {
    "vehicle": "struct(vehicle_id)",
    "band": "struct(vehicle_id IS NULL AS anonymous, floor(2 * log2(effective_m)) AS half_octave)",
    "time_of_day": "hour(departed_at) DIV 3",
}


@dataclass(frozen=True)
class TripDurationModel(TableModel):
    """Model duration as distance times median pace, with factors for vehicle, distance and hour.

    Each factor is fitted to the median residual of the preceding terms. Medians minimize absolute
    error and are robust to outliers from van relocations and clock changes. Distances are clipped
    to the typical training range, so a GPS fault does not produce an extreme quote.
    """

    overall: DataFrame
    band: DataFrame
    vehicle: DataFrame
    time_of_day: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame) -> Self:
        """Fit the model on rides with a known duration. The input is scanned four times."""
        global_stats = materialize(
            trips.selectExpr(
                f"percentile_approx(ln(duration_min / (distance_m + {_OVERHEAD_M})), 0.5) log_pace",
                "percentile_approx(distance_m, 0.002) AS shortest_m",
                "percentile_approx(distance_m, 0.99) * 1.5 AS longest_m",
            )
        )
        estimates = _with_baseline_estimate(trips, global_stats)
        effects = {}
        for term in _TERMS:
            effect = F.expr(
                "percentile_approx(ln(duration_min) - log_minutes, 0.5) "
                f"* count(*) / (count(*) + {_PRIOR_RIDES}) AS effect"
            )
            effects[term] = materialize(estimates.groupBy(term).agg(effect))
            estimates = _with_effect(estimates, term, effects[term])
        return cls(global_stats, **effects)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_min``. Return no rows if the training set was empty."""
        estimates = _with_baseline_estimate(trips, self.overall)
        for term in _TERMS:
            estimates = _with_effect(estimates, term, getattr(self, term))
        return estimates.filter("log_minutes IS NOT NULL").selectExpr(
            *trips.columns, "greatest(exp(log_minutes), 1) AS predicted_min"
        )


def _with_baseline_estimate(trips: DataFrame, global_stats: DataFrame) -> DataFrame:
    clipped_distance_expr = (
        "least(greatest(distance_m, overall.shortest_m), overall.longest_m)"
    )
    return (
        trips.withColumn("overall", global_stats.select(F.struct("*")).scalar())
        .selectExpr("*", f"{clipped_distance_expr} + {_OVERHEAD_M} AS effective_m")
        .selectExpr(
            "*",
            "ln(effective_m) + overall.log_pace AS log_minutes",
            *(f"{expression} AS {term}" for term, expression in _TERMS.items()),
        )
    )


def _with_effect(estimates: DataFrame, term: str, effects: DataFrame) -> DataFrame:
    return (
        estimates.join(effects, term, "left")
        .withColumn("log_minutes", F.expr("log_minutes + coalesce(effect, 0)"))
        .drop("effect")
    )
