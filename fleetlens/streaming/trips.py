"""Streaming trip reconstruction.

Reports arrive in fetch order, but event time may differ from fetch time by up to a tolerance.
Observations are therefore buffered until the watermark passes them and no earlier one is expected.
Each micro-batch groups those observations with the same operators as the batch job, then merges
them with each vehicle's open movement group. A per-key stateful function would do this in a single
task for a hot key, such as a tracker that floods the feed.
"""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import clock
from fleetlens.incremental.loads import (
    IncrementalTable,
    cached,
    day_part,
    overwrite_partition,
)
from fleetlens.operators import trips
from fleetlens.operators.runs import collapse_partial_runs, merge_partial_runs
from fleetlens.settings import LATENESS_S, TripRules
from fleetlens.sources.ledger import PART, LedgerTable
from fleetlens.streaming.observations import is_timely

_MIN_TIMESTAMP_S = -(2**63)
# Partition for trips that were closed only because the input ended.
_PROVISIONAL = "provisional"


class LiveTrips(IncrementalTable):
    """Trips with UTC timestamps, each committed once a report shows that it has ended.

    Populate it with ``stream_into``. Reports with no vehicle ID, or an event time more than
    ``tolerance_s`` from their fetch time, are dropped and counted. A file may arrive up to
    ``lateness_s`` behind the latest fetch. Beyond that, its reports may be too late for trips that
    are already committed. Such reports are available from ``read_late``; use ``VehicleTrips`` to
    handle arbitrarily late data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: TripRules = TripRules(),
        tolerance_s: int = 600,
        lateness_s: int = LATENESS_S,
    ):
        self._rules = rules
        self._rule = trips.movement_rule(rules.jitter_m)
        self._tolerance_s = tolerance_s
        self._wait_s = tolerance_s + lateness_s
        self._late = LedgerTable(spark, f"{path}/late_reports")
        self._progress = LedgerTable(spark, f"{path}/progress")
        self._trips = LedgerTable(spark, f"{path}/trips")
        self._open_groups = LedgerTable(spark, f"{path}/open_groups")
        self._waiting = LedgerTable(spark, f"{path}/waiting")
        super().__init__(path, self._waiting)

    def finish(self) -> None:
        """Close all open groups at the end of the input and apply the usual trip rules to them.

        State is not modified. If the stream resumes, its next micro-batch retracts these trips.
        """
        if load_count := self.ledger.load_count():
            provisional_df = self._as_trips(self._continue_groups(self._waiting.read()))
            overwrite_partition(
                self._trips, f"finish-{load_count}", provisional_df, _PROVISIONAL
            )

    def read(self) -> DataFrame:
        """Return one row per trip."""
        return self._trips.read()

    def read_late(self) -> DataFrame:
        """Return the unmodified reports that passed ``is_timely`` but were behind the watermark."""
        return self._late.read()

    def rows_left_out(self) -> dict[str, int]:
        """Return cumulative counts of ``untimely`` (including missing ID) and ``late`` reports."""
        return self._progress.read().select("untimely", "late").first().asDict()

    def _apply(self, load_id: str, vehicle_reports: DataFrame) -> None:
        """Process one micro-batch.

        Each table is committed before the tables it is derived from, so when an interrupted batch
        is replayed, the remaining writes still see unchanged inputs.
        """
        timely = is_timely(self._tolerance_s)
        progress = self._advance(load_id, vehicle_reports)
        is_late = timely & (F.col("last_reported") < progress.earlier_horizon_s)
        late_df = vehicle_reports.filter(is_late if progress.late_now else F.lit(False))
        self._late.commit(load_id, late_df.withColumn(PART, day_part("last_reported")))
        is_before_watermark = F.col("local_s") < progress.horizon_s

        incoming_df = vehicle_reports.filter(timely & ~is_late).selectExpr(
            "bike_id AS vehicle_id",
            "last_reported AS local_s",
            *trips.OBSERVATION_COLUMNS,
        )
        observations = self._waiting.read(like=incoming_df).unionByName(incoming_df)
        with cached(
            self._continue_groups(observations.filter(is_before_watermark))
        ) as groups:
            completed_df = self._as_trips(groups.filter("NOT is_last"))
            day = day_part(F.unix_seconds("departed_at"))
            self._trips.commit(
                load_id, completed_df.withColumn(PART, day), replacing=[_PROVISIONAL]
            )
            overwrite_partition(self._open_groups, load_id, groups.filter("is_last"))
        overwrite_partition(
            self._waiting, load_id, observations.filter(~is_before_watermark).distinct()
        )

    def _advance(self, load_id: str, vehicle_reports: DataFrame) -> Row:
        """Update the untimely and late counts and advance the watermark (``horizon_s``)."""
        previous = Row(untimely=0, late=0, horizon_s=_MIN_TIMESTAMP_S)
        if not self._progress.is_new():
            previous = self._progress.read().first()
        timely = is_timely(self._tolerance_s)
        previous_watermark_s = F.lit(previous.horizon_s).cast("long")
        batch_late_count = F.count_if(
            timely & (F.col("last_reported") < previous_watermark_s)
        )
        latest_fetch_s = F.max(F.unix_seconds("fetched_at"))
        progress_df = vehicle_reports.agg(
            (F.count_if(~timely) + previous.untimely).alias("untimely"),
            (batch_late_count + previous.late).alias("late"),
            batch_late_count.alias("late_now"),
            previous_watermark_s.alias("earlier_horizon_s"),
            F.greatest(latest_fetch_s - self._wait_s, previous_watermark_s).alias(
                "horizon_s"
            ),
        )
        overwrite_partition(self._progress, load_id, progress_df)
        return self._progress.read().first()

    def _continue_groups(self, observations: DataFrame) -> DataFrame:
        new_df = collapse_partial_runs(
            trips.build_vehicle_tracks(observations), self._rule
        )
        open_df = self._open_groups.read(like=new_df)
        combined_df = open_df.withColumn("turn", F.lit(0)).unionByName(
            new_df.withColumn("turn", F.lit(1))
        )
        return merge_partial_runs(combined_df, ["vehicle_id"], "turn", self._rule)

    def _as_trips(self, groups: DataFrame) -> DataFrame:
        timestamp_columns = {
            "departed_at": clock.instant("departed_s"),
            "arrived_at": clock.instant("arrived_s"),
        }
        trips_df = trips.filter_plausible_trips(groups, self._rules)
        return trips_df.withColumns(timestamp_columns).select(*trips.TRIP_COLUMNS)
