"""Trip path, battery and relocation metrics, and threshold sensitivity analysis.

The metrics are computed as additional measures in the same pass that reconstructs the trips.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from fleetlens.functions.geo import haversine_m
from fleetlens.operators.measures import Measure
from fleetlens.operators.pricing import (
    DEPARTURE_PLANS,
    attach_fare,
    build_segments_with_plans,
)
from fleetlens.operators.runs import RunRule, collapse_runs, first_known, last_known
from fleetlens.operators.trips import (
    IN_SERVICE,
    TRIP_KEY,
    filter_plausible_trips,
    is_trip,
    measure_segments,
    movement_rule,
    select_observations,
    speed_kmh,
    build_vehicle_tracks,
)
from fleetlens.settings import TripRules


def compute_trip_path_and_battery(
    snapshots: DataFrame, rules: TripRules = TripRules()
) -> DataFrame:
    """Compute each trip's GPS path length, detour ratio and battery usage."""
    return build_detailed_trips(snapshots, rules).selectExpr(
        *TRIP_KEY,
        "located_points AS points",
        "path_m",
        "try_divide(path_m, distance_m) AS detour_ratio",
        "battery_start",
        "battery_end",
        "battery_start - battery_end AS battery_used",
    )


def build_detailed_trips(
    snapshots: DataFrame, rules: TripRules = TripRules()
) -> DataFrame:
    """Build trips with their path length and the maximum charge in their first and last second."""
    is_path_point = f"{IN_SERVICE} AND lat IS NOT NULL AND lon IS NOT NULL"
    lat = F.expr(f"if({is_path_point}, lat, NULL)")
    lon = F.expr(f"if({is_path_point}, lon, NULL)")
    # Use -1 as a sentinel so a missing endpoint reading is not replaced by a mid-trip reading.
    charge = F.expr(f"if({IN_SERVICE}, coalesce(charge, -1), NULL)")
    measures = {
        "located_points": Measure(F.expr(f"if({is_path_point}, 1L, 0L)"), F.sum),
        "path_m": Measure(F.lit(0.0), F.sum),
        "entry_lat": Measure(lat, first_known),
        "entry_lon": Measure(lon, first_known),
        "exit_lat": Measure(lat, last_known),
        "exit_lon": Measure(lon, last_known),
        "first_charge": Measure(charge, first_known),
        "last_charge": Measure(charge, last_known),
    }
    valid_charge = F.expr(
        "if(current_fuel_percent BETWEEN 0 AND 1, current_fuel_percent, NULL)"
    )
    tracks = build_vehicle_tracks(
        select_observations(snapshots, "current_fuel_percent"),
        per_second={
            "charge": Measure(F.when(F.isnotnull("vehicle_id"), valid_charge), F.max)
        },
    )
    segments = collapse_runs(
        tracks, _extend_movement_rule(rules, measures, _bridge_path)
    )
    return filter_plausible_trips(segments, rules).selectExpr(
        "*",
        "nullif(first_charge, -1) AS battery_start",
        "nullif(last_charge, -1) AS battery_end",
    )


def find_suspected_relocations(
    snapshots: DataFrame,
    tiers: DataFrame,
    rules: TripRules = TripRules(),
    max_speed_kmh: float = 30.0,
    max_gap_s: int = 1_800,
) -> DataFrame:
    """Return priced trips that are too fast, have a long reporting gap or were disabled en route."""
    null_seconds = F.lit(None).cast("long")
    measures = {
        "longest_silence_s": Measure(null_seconds, F.max),
        "first_disabled_s": Measure(F.expr("if(is_disabled, local_s, NULL)"), F.min),
        "second_disabled_s": Measure(null_seconds, F.min),
        "disabled_under_way_s": Measure(null_seconds, F.min),
    }
    run_rule = _extend_movement_rule(rules, measures, _bridge_interruptions)
    trips = filter_plausible_trips(
        build_segments_with_plans(snapshots, run_rule), rules
    ).selectExpr(
        *TRIP_KEY,
        DEPARTURE_PLANS,
        "duration_min",
        "distance_m",
        f"longest_silence_s > {max_gap_s} AS long_silence",
        "(disabled_under_way_s < arrived_s) IS TRUE AS moved_disabled",
    )
    flagged_trips = trips.withColumn("too_fast", speed_kmh() > max_speed_kmh).filter(
        "too_fast OR long_silence OR moved_disabled"
    )
    return attach_fare(flagged_trips, snapshots, tiers).select(
        *TRIP_KEY,
        "distance_m",
        "speed_kmh",
        "fare_pln",
        "too_fast",
        "long_silence",
        "moved_disabled",
    )


def sweep_trip_thresholds(
    snapshots: DataFrame,
    jitters_m: Sequence[int] = (10, 15, 25),
    min_distances_m: Sequence[int] = (50, 100),
    min_speeds_kmh: Sequence[int] = (1, 3),
) -> DataFrame:
    """Compute trip count, total duration and total distance for every threshold combination.

    The reports are read and deduplicated once. Only the jitter affects the grouping; the other
    two thresholds are applied as filters on the aggregated segments.
    """

    def explode_thresholds(df: DataFrame) -> DataFrame:
        by_distance = _explode_values(df, "min_trip_m", min_distances_m)
        return _explode_values(by_distance, "min_speed_kmh", min_speeds_kmh)

    tracks = build_vehicle_tracks(select_observations(snapshots))
    tracks_by_jitter = replace(
        tracks,
        rows=_explode_values(tracks.rows, "jitter_m", jitters_m),
        keys=(*tracks.keys, "jitter_m"),
    )
    segments = measure_segments(
        collapse_runs(tracks_by_jitter, movement_rule(F.col("jitter_m")))
    )
    trips = explode_thresholds(segments).filter(
        is_trip(F.col("min_trip_m"), F.col("min_speed_kmh"))
    )
    # Add a null placeholder row per combination so those with no trips stay in the output.
    single_row = snapshots.sparkSession.range(1, numPartitions=1).drop("id")
    threshold_grid = explode_thresholds(
        _explode_values(single_row, "jitter_m", jitters_m)
    )
    return (
        trips.unionByName(threshold_grid, allowMissingColumns=True)
        .groupBy("jitter_m", "min_trip_m", "min_speed_kmh")
        .agg(
            F.count("distance_m").alias("trips"),
            F.expr("coalesce(sum(duration_min), 0) AS total_duration_min"),
            F.expr("coalesce(sum(distance_m), 0) AS total_distance_m"),
        )
    )


def _extend_movement_rule(
    rules: TripRules,
    measures: Mapping[str, Measure],
    bridge: Callable[[DataFrame, WindowSpec], DataFrame],
) -> RunRule:
    base_rule = movement_rule(rules.jitter_m)
    return replace(
        base_rule, measures={**base_rule.measures, **measures}, bridge=bridge
    )


def _bridge_path(parts: DataFrame, run: WindowSpec) -> DataFrame:
    """Add the distance from the previous known position to each partial run's path length."""
    preceding_frame = run.rowsBetween(Window.unboundedPreceding, -1)
    step_m = haversine_m("from_lat", "from_lon", "entry_lat", "entry_lon")
    return parts.withColumns(
        {
            "from_lat": F.last("exit_lat", ignorenulls=True).over(preceding_frame),
            "from_lon": F.last("exit_lon", ignorenulls=True).over(preceding_frame),
        }
    ).withColumn("path_m", F.col("path_m") + F.coalesce(step_m, F.lit(0.0)))


def _bridge_interruptions(parts: DataFrame, run: WindowSpec) -> DataFrame:
    """Compute each partial run's preceding reporting gap and first disabled time after departure.

    The departure may be in an earlier partial run yet in the same second as this one's first
    disabled report, so partial runs also track their second disabled time.
    """
    preceding_frame = run.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    disabled_times = [
        F.col(c)
        for c in ("first_disabled_s", "second_disabled_s", "disabled_under_way_s")
    ]

    def first_disabled_after(lower_bound: Column) -> Column:
        return F.least(*(F.when(time > lower_bound, time) for time in disabled_times))

    return parts.withColumns(
        {
            "silence_s": F.col("departed_s") - F.max("arrived_s").over(preceding_frame),
            "run_departed_s": F.min("departed_s").over(full_frame),
            "run_disabled_s": F.min("first_disabled_s").over(full_frame),
        }
    ).withColumns(
        {
            "longest_silence_s": F.greatest("longest_silence_s", "silence_s"),
            "second_disabled_s": first_disabled_after(F.col("run_disabled_s")),
            "disabled_under_way_s": first_disabled_after(F.col("run_departed_s")),
        }
    )


def _explode_values(df: DataFrame, col_name: str, values: Sequence[int]) -> DataFrame:
    return df.withColumn(
        col_name, F.explode(F.lit(sorted(set(values))).cast("array<bigint>"))
    )
