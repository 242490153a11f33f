"""Trip reconstruction from vehicle position reports.

The feed contains positions but no rentals. A vehicle is moving when the distance between
consecutive reports exceeds GPS jitter, and a stationary report starts a new *movement group*. A
trip therefore departs at the last stationary report and arrives at the last moving one. Caveats:

* Disabled and reserved reports are included in the grouping and filtered out afterwards, so a
  trip can span them. A null flag is treated as true.
* ``distance_m`` is the straight-line distance between the endpoints, so round trips are dropped.
* ``duration_min`` counts the minute boundaries crossed on the local wall clock. A trip across a
  DST transition gains or loses an hour; use the time zone ``UTC`` to avoid that.
* There is no maximum speed or reporting gap, so a relocation by van can look like a trip.

``fct_vehicle_trips`` is the fast path. ``compute_position_steps`` and
``classify_movement_segments`` derive the same trips row by row, to show why each movement was or
was not counted.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import clock
from fleetlens.functions.geo import haversine_m
from fleetlens.functions.logic import holds
from fleetlens.operators.measures import Measure, aggregate
from fleetlens.operators.runs import RunRule, collapse_runs, first_known, last_known
from fleetlens.operators.snapshots import filter_timestamped, measured_seconds
from fleetlens.operators.timeline import MAX_SLICE_ROWS, Timeline
from fleetlens.settings import TripRules

OBSERVATION_COLUMNS = ("lat", "lon", "is_disabled", "is_reserved")
# Report columns required to build trips. Spark cannot prune columns inside streaming micro-batches.
REPORT_COLUMNS = ("bike_id", "last_reported", "fetched_at", *OBSERVATION_COLUMNS)
TRIP_KEY = ("vehicle_id", "departed_at")
TRIP_COLUMNS = (
    "vehicle_id",
    "start_lat",
    "start_lon",
    "end_lat",
    "end_lon",
    "departed_at",
    "arrived_at",
    "duration_min",
    "distance_m",
)
IN_SERVICE = "NOT is_disabled AND NOT is_reserved"


def fct_vehicle_trips(
    snapshots: DataFrame,
    rules: TripRules = TripRules(),
    max_slice_rows: int = MAX_SLICE_ROWS,
) -> DataFrame:
    """Return one row per trip with its endpoints, duration and straight-line distance."""
    tracks = build_vehicle_tracks(
        select_observations(snapshots), max_slice_rows=max_slice_rows
    )
    segments = collapse_runs(tracks, movement_rule(rules.jitter_m))
    return filter_plausible_trips(segments, rules).select(*TRIP_COLUMNS)


def dedupe_observations(snapshots: DataFrame) -> DataFrame:
    """Deduplicate on vehicle, time, position and flags, counting how often each row was polled."""
    return (
        snapshots.groupBy(
            "vehicle_id", measured_seconds(snapshots), *OBSERVATION_COLUMNS
        )
        .agg(
            F.count("*").alias("copies"), F.min("fetched_at").alias("first_fetched_at")
        )
        .withColumn("local_s", clock.seconds_to_timestamp_ntz("local_s"))
        .withColumnRenamed("local_s", "measured_at")
    )


def select_observations(snapshots: DataFrame, *extra_cols: str) -> DataFrame:
    """Select trip reconstruction columns from timestamped snapshots, with time as ``local_s``."""
    time_col = measured_seconds(snapshots)
    return filter_timestamped(snapshots).select(
        "vehicle_id", time_col, *OBSERVATION_COLUMNS, *extra_cols
    )


def build_vehicle_tracks(
    observations: DataFrame,
    keys: Sequence[str] = ("vehicle_id",),
    max_slice_rows: int = MAX_SLICE_ROWS,
    per_second: Mapping[str, Measure] | None = None,
) -> Timeline:
    """Build a timeline of distinct observations per vehicle, ordered by time, position and flags."""
    order = ("local_s", *OBSERVATION_COLUMNS)
    return Timeline.of_distinct(observations, keys, order, max_slice_rows, per_second)


def movement_rule(jitter_m: float | Column) -> RunRule:
    """Return the rule that forms movement groups and aggregates their in-service observations."""
    return RunRule(
        compared=("lat", "lon"),
        breaks=_is_group_start(jitter_m),
        measures=_segment_measures(),
        keep=F.expr("points >= 2"),
        keep_single_rows=False,
    )


def assign_movement_groups(tracks: Timeline, jitter_m: float) -> DataFrame:
    """Number each vehicle's observations (``seq``) and movement groups (``grp``) from 1."""
    return tracks.walk(
        previous=("lat", "lon"),
        running={"seq": F.lit(1), "grp": holds(_is_group_start(jitter_m)).cast("int")},
    )


def compute_position_steps(
    snapshots: DataFrame, jitter_m: float = TripRules.jitter_m
) -> DataFrame:
    """Return each observation with its previous position, step distance and movement group."""
    tracks = build_vehicle_tracks(select_observations(snapshots))
    return assign_movement_groups(tracks, jitter_m).select(
        "vehicle_id",
        clock.seconds_to_timestamp_ntz("local_s").alias("measured_at"),
        *OBSERVATION_COLUMNS,
        "seq",
        "prev_lat",
        "prev_lon",
        _step_m().alias("step_m"),
        "grp",
    )


def filter_in_service(observations: DataFrame) -> DataFrame:
    """Keep rows that are neither disabled nor reserved. Rows with a null flag are dropped."""
    return observations.filter(IN_SERVICE)


def collapse_segments(steps: DataFrame, min_points: int = 2) -> DataFrame:
    """Return the start and end time and position of each group with enough in-service points."""
    in_service_steps = filter_in_service(steps).withColumns(
        {"local_s": measured_seconds(steps), "_seq": F.col("seq")}
    )
    segments = aggregate(in_service_steps, ["vehicle_id", "grp"], _segment_measures())
    return segments.filter(F.col("points") >= min_points)


def measure_segments(segments: DataFrame) -> DataFrame:
    """Add departure and arrival timestamps, duration and straight-line distance."""
    return segments.withColumns(
        {
            "departed_at": clock.seconds_to_timestamp_ntz("departed_s"),
            "arrived_at": clock.seconds_to_timestamp_ntz("arrived_s"),
            "duration_min": clock.count_minute_boundaries("departed_s", "arrived_s"),
            "distance_m": haversine_m("start_lat", "start_lon", "end_lat", "end_lon"),
        }
    )


def speed_kmh() -> Column:
    """Return a trip's straight-line speed in km/h."""
    return F.expr("try_divide(distance_m / 1000, duration_min / 60)")


def is_trip(min_trip_m: float | Column, min_speed_kmh: float | Column) -> Column:
    """Return whether a segment's distance, duration and speed qualify it as a trip."""
    return reduce(and_, _trip_conditions(min_trip_m, min_speed_kmh).values())


def filter_plausible_trips(
    segments: DataFrame, rules: TripRules = TripRules()
) -> DataFrame:
    """Add segment metrics and keep the segments that meet the distance and speed thresholds."""
    return measure_segments(segments).filter(
        is_trip(rules.min_trip_m, rules.min_speed_kmh)
    )


def classify_movement_segments(
    snapshots: DataFrame, rules: TripRules = TripRules()
) -> DataFrame:
    """Label each candidate trip with a ``verdict``: ``'trip'`` or its first rejection reason."""
    verdict = F.when(F.isnull("distance_m"), "no_position")
    for reason, condition in _trip_conditions(
        rules.min_trip_m, rules.min_speed_kmh
    ).items():
        verdict = verdict.when(~condition, reason)
    segments = collapse_segments(compute_position_steps(snapshots, rules.jitter_m))
    return measure_segments(segments).select(
        *TRIP_COLUMNS, "grp", "points", verdict.otherwise("trip").alias("verdict")
    )


def _trip_conditions(
    min_trip_m: float | Column, min_speed_kmh: float | Column
) -> dict[str, Column]:
    """Return the conditions a trip must meet, keyed by rejection reason."""
    return {
        "too_short": F.col("distance_m") > min_trip_m,
        "zero_minutes": F.expr("duration_min > 0"),
        "too_slow": speed_kmh() >= min_speed_kmh,
    }


def _step_m() -> Column:
    return haversine_m("prev_lat", "prev_lon", "lat", "lon")


def _is_group_start(jitter_m: float | Column) -> Column:
    """Return whether a report starts a group: it is stationary or the previous latitude is null."""
    return F.isnull("prev_lat") | (_step_m() <= jitter_m)


def _segment_measures() -> dict[str, Measure]:
    time, lat, lon = (
        F.expr(f"if({IN_SERVICE}, {c}, NULL)") for c in ("local_s", "lat", "lon")
    )
    return {
        "points": Measure(F.expr(f"if({IN_SERVICE}, 1L, 0L)"), F.sum),
        "departed_s": Measure(time, F.min),
        "arrived_s": Measure(time, F.max),
        "start_lat": Measure(lat, first_known),
        "start_lon": Measure(lon, first_known),
        "end_lat": Measure(lat, last_known),
        "end_lon": Measure(lon, last_known),
    }
