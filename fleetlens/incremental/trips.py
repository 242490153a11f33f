"""Incremental trip table that handles late reports extending, splitting or invalidating trips.

A trip can span midnight and any reporting gap, so a late report may affect trips on distant days.
Each vehicle-day is therefore reduced to the trips it fully contains, plus its first and last
movement groups, which may continue on other days. A load recomputes only the affected vehicle-days
and merges them with neighbouring days' boundary groups, within the range given by ``calendar``.
That range is usually one day, so the cost of a load does not grow with the length of the history.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.clock import DAY_S
from fleetlens.incremental import calendar
from fleetlens.incremental.loads import (
    IncrementalTable,
    cached,
    day_part,
    collect_distinct_partitions,
    overwrite_partition,
)
from fleetlens.operators import trips
from fleetlens.operators.measures import Measure
from fleetlens.operators.relational import join_null_safe
from fleetlens.operators.runs import (
    first_known,
    collapse_partial_runs,
    merge_partial_runs,
)
from fleetlens.operators.snapshots import vehicle_snapshots
from fleetlens.settings import DEFAULTS, Settings
from fleetlens.sources.ledger import PART, LedgerTable
from fleetlens.sources.parquet import scratch_tables

_VEHICLE_DAY_KEYS = ("vehicle_id", "day")
# A trip is keyed by the movement group it departs in: the group's day and position in that day.
_GROUP_KEYS = (*_VEHICLE_DAY_KEYS, "place")
_POSITION_IN_DAY_SQL = (
    "CASE WHEN is_first THEN 'first' WHEN is_last THEN 'last' ELSE 'inside' END"
)


class VehicleTrips(IncrementalTable):
    """Trip table partitioned by departure day. It matches a full rebuild after every load."""

    def __init__(self, spark: SparkSession, path: str, settings: Settings = DEFAULTS):
        self._settings = settings
        self._rule = trips.movement_rule(settings.trip_rules.jitter_m)
        self._observations = LedgerTable(spark, f"{path}/observations")
        self._day_ends = LedgerTable(spark, f"{path}/day_ends")
        self._calendar = LedgerTable(spark, f"{path}/calendar")
        self._trips = LedgerTable(spark, f"{path}/trips")
        super().__init__(path, self._trips)

    def read(self, days: list[str] | None = None) -> DataFrame:
        """Return one row per trip, optionally limited to the given departure days."""
        return self._trips.read(days).select(*trips.TRIP_COLUMNS)

    def _apply(self, load_id: str, vehicle_reports: DataFrame) -> None:
        """Insert, update and delete trips for vehicles with new reports.

        Each table is derived from the current state of its upstream tables, so a load that was
        interrupted between commits can be completed by retrying it.
        """
        snapshots_df = vehicle_snapshots(vehicle_reports, self._settings.time_zone)
        observations_df = trips.select_observations(snapshots_df).selectExpr(
            "*", f"floor(local_s / {DAY_S}) day"
        )
        self._observations.commit(
            load_id, observations_df.withColumn(PART, _day_partition()), gather=False
        )

        changed_keys_df = observations_df.select(*_VEHICLE_DAY_KEYS).distinct()
        stored_df = self._observations.read(
            self._observations.parts_changed_by(load_id)
        )
        tracks = trips.build_vehicle_tracks(
            join_null_safe(stored_df, changed_keys_df, _VEHICLE_DAY_KEYS, "left_semi"),
            _VEHICLE_DAY_KEYS,
        )
        with scratch_tables(vehicle_reports.sparkSession) as materialize:
            groups_df = materialize(
                collapse_partial_runs(tracks, self._rule).withColumn(
                    "place", F.expr(_POSITION_IN_DAY_SQL)
                )
            )
            changed_days_df = calendar.get_day_states(groups_df)
            self._update_day_ends(
                load_id, groups_df.filter("place != 'inside'"), changed_days_df
            )
            calendar_df = calendar.apply_day_changes(
                self._calendar.read(like=changed_days_df), changed_days_df
            )
            overwrite_partition(
                self._calendar, load_id, calendar.compact_calendar(calendar_df)
            )
            self._update_trips(
                load_id,
                groups_df,
                materialize(calendar.find_affected_groups(calendar_df)),
            )

    def _update_day_ends(
        self, load_id: str, boundary_groups_df: DataFrame, changed_days_df: DataFrame
    ) -> None:
        days = collect_distinct_partitions(changed_days_df, _day_partition())
        stored_df = self._day_ends.read(days, like=boundary_groups_df)
        merged_df = join_null_safe(
            stored_df, changed_days_df, _VEHICLE_DAY_KEYS, "left_anti"
        ).unionByName(boundary_groups_df)
        self._day_ends.commit(
            load_id, merged_df.withColumn(PART, _day_partition()), replacing=days
        )

    def _update_trips(
        self, load_id: str, groups_df: DataFrame, affected_df: DataFrame
    ) -> None:
        candidate_days = collect_distinct_partitions(affected_df, _day_partition())
        boundary_groups_df = join_null_safe(
            self._day_ends.read(candidate_days), affected_df, _GROUP_KEYS, "inner"
        )
        segments_df = groups_df.filter("place = 'inside'").unionByName(
            self._stitched(boundary_groups_df)
        )
        trips_df = trips.filter_plausible_trips(segments_df, self._settings.trip_rules)
        with cached(
            trips_df.select(*trips.TRIP_COLUMNS, "day", "place")
        ) as recomputed_df:
            stored_df = self._trips.read(candidate_days, like=recomputed_df)
            stale_df = join_null_safe(stored_df, affected_df, _GROUP_KEYS, "left_semi")
            days = collect_distinct_partitions(
                stale_df.unionByName(recomputed_df), _day_partition()
            )
            unaffected_df = join_null_safe(
                self._trips.read(days, recomputed_df),
                affected_df,
                _GROUP_KEYS,
                "left_anti",
            )
            self._trips.commit(
                load_id,
                unaffected_df.unionByName(recomputed_df).withColumn(
                    PART, _day_partition()
                ),
                days,
            )

    def _stitched(self, boundary_groups_df: DataFrame) -> DataFrame:
        departure = F.expr("if(departed_s IS NULL, NULL, struct(day, place))")
        measures = {**self._rule.measures, "departure": Measure(departure, first_known)}
        rule = replace(self._rule, measures=measures)
        keys = ["vehicle_id", "stretch"]
        runs_df = merge_partial_runs(
            boundary_groups_df.withColumn("departure", departure), keys, "day", rule
        )
        return runs_df.selectExpr("* EXCEPT (stretch, departure)", "departure.*")


def _day_partition() -> Column:
    return day_part(F.col("day") * DAY_S)
