"""Detect faulty trackers by scoring vehicle telemetry against a fleet-wide baseline."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.geo import haversine_m
from fleetlens.models.base import TableModel
from fleetlens.operators.timeline import Timeline
from fleetlens.settings import TripRules

# Lower bound on each feature's scale. Without it, a feature that is zero for most vehicles
# would get an infinite z-score from a single occurrence.
_MIN_SCALE = {"flood": 0.1, "freeze": 0.1, "drift": 0.01, "jump": 0.003, "clock": 0.01}
FAULT_FEATURES = tuple(_MIN_SCALE)

_JUMP_THRESHOLD_M = 200
_JUMP_THRESHOLD_KMH = 90
_CLOCK_TOLERANCE_S = 600
# Pseudocount of normal observations, added to smooth the ratios for small samples.
_PRIOR_COUNT = 20
# For normally distributed values, the interquartile range is this many standard deviations.
_IQR_PER_SIGMA = 1.349


def compute_fault_features(
    vehicle_reports: DataFrame, rules: TripRules = TripRules()
) -> DataFrame:
    """Return each vehicle's ``reports`` count and five fault features, where higher is worse.

    * ``flood``: log of the reports per poll.
    * ``freeze``: log of the polls per distinct report time or, if higher, per position change.
    * ``drift``: fraction of steps between the jitter threshold and the minimum trip distance.
    * ``jump``: fraction of steps that are both long and too fast even for a van in town.
    * ``clock``: fraction of reports whose timestamp was missing or skewed when first fetched.
    """
    reports = vehicle_reports.selectExpr("bike_id AS vehicle_id", "*").filter(
        "bike_id IS NOT NULL"
    )
    poll_counts = reports.groupBy("vehicle_id").agg(
        F.count("*").alias("reports"),
        F.approx_count_distinct("fetched_at").alias("polls"),
    )
    return (
        poll_counts.join(_aggregate_timestamp_stats(reports), "vehicle_id")
        .join(_aggregate_step_stats(reports, rules), "vehicle_id", "left")
        .fillna(0)
        .withColumn("prior", F.lit(_PRIOR_COUNT))
        .selectExpr(
            "vehicle_id",
            "reports",
            "ln((reports + prior) / (polls + prior)) AS flood",
            "ln((polls + prior) / (least(report_times, new_positions) + prior)) AS freeze",
            "creeps / (steps + prior) AS drift",
            "leaps / (steps + prior) AS jump",
            "mistimed / (reports + prior) AS clock",
        )
    )


def _aggregate_timestamp_stats(reports: DataFrame) -> DataFrame:
    # A parked vehicle's report gets staler each poll, so measure clock skew at its first fetch.
    return (
        reports.groupBy("vehicle_id", "last_reported")
        .agg(
            F.count("*").alias("entries"),
            F.min(F.unix_seconds("fetched_at")).alias("seen_s"),
        )
        .selectExpr(
            "*",
            f"abs(seen_s - double(last_reported)) <= {_CLOCK_TOLERANCE_S} AS on_time",
        )
        .groupBy("vehicle_id")
        .agg(
            F.count("last_reported").alias("report_times"),
            F.expr("sum(if(on_time, 0, entries)) AS mistimed"),
        )
    )


def _aggregate_step_stats(reports: DataFrame, rules: TripRules) -> DataFrame:
    gps_cols = ["last_reported", "lat", "lon"]
    return (
        Timeline.of_distinct(reports.dropna(subset=gps_cols), ["vehicle_id"], gps_cols)
        .walk(previous=gps_cols)
        .withColumns(
            {
                "step_m": haversine_m("prev_lat", "prev_lon", "lat", "lon"),
                "step_s": F.expr("double(last_reported) - prev_last_reported"),
            }
        )
        .groupBy("vehicle_id")
        .agg(
            F.count("step_m").alias("steps"),
            F.expr("count_if(step_m > 0) AS new_positions"),
            F.expr(
                f"count_if(step_m > {rules.jitter_m} AND step_m <= {rules.min_trip_m}) creeps"
            ),
            F.expr(
                f"count_if(step_m > greatest({_JUMP_THRESHOLD_M}, step_s * {_JUMP_THRESHOLD_KMH / 3.6})) AS leaps"
            ),
        )
    )


@dataclass(frozen=True)
class TelemetryBaseline(TableModel):
    """The median and IQR-based scale of each feature, robust to a minority of faulty vehicles."""

    norms: DataFrame

    @classmethod
    def fit(cls, features: DataFrame) -> Self:
        """Fit the baseline on a fleet's ``compute_fault_features`` output."""
        quartiles = features.agg(
            *(
                F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(name)
                for name in FAULT_FEATURES
            )
        )
        baseline_exprs = (
            f"struct({name}[1] AS median, "
            f"greatest(({name}[2] - {name}[0]) / {_IQR_PER_SIGMA}, {min_scale}) AS spread) AS {name}"
            for name, min_scale in _MIN_SCALE.items()
        )
        return cls(quartiles.selectExpr(*baseline_exprs))

    def rank(self, features: DataFrame, score_threshold: float = 6.0) -> DataFrame:
        """Rank vehicles by descending anomaly score, with the rank in ``position``.

        Each feature gets a robust z-score, clipped below at zero. The overall ``score`` is their
        L2 norm, and ``main_symptom`` names the highest-scoring feature.
        """
        score_cols = {name: f"{name}_score" for name in FAULT_FEATURES}
        score_structs = ", ".join(
            f"struct({score_cols[name]} AS z, '{name}' AS name)"
            for name in FAULT_FEATURES
        )
        l2_norm_expr = f"sqrt({' + '.join(f'pow({score_col}, 2)' for score_col in score_cols.values())})"
        scored = (
            features.withColumn("norm", self.norms.select(F.struct("*")).scalar())
            .selectExpr(
                "vehicle_id",
                "reports",
                *(
                    f"greatest(({name} - norm.{name}.median) / norm.{name}.spread, 0) AS {score_col}"
                    for name, score_col in score_cols.items()
                ),
            )
            .selectExpr(
                "*", f"{l2_norm_expr} AS score", f"greatest({score_structs}) AS worst"
            )
            .selectExpr("*", "-score AS descending_score")
        )
        ranked = Timeline.by_range(
            scored, keys=[], order=["descending_score", "vehicle_id"]
        )
        return ranked.walk(running={"position": F.lit(1)}).selectExpr(
            "position",
            "vehicle_id",
            "reports",
            "score",
            f"score > {score_threshold} AS is_suspect",
            "if(worst.z > 0, worst.name, NULL) AS main_symptom",
            *score_cols.values(),
        )
