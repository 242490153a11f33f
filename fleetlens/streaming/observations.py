"""Deduplication of timely vehicle observations, which the feed repeats across polls."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import clock
from fleetlens.incremental.loads import (
    IncrementalTable,
    day_part,
    collect_distinct_partitions,
)
from fleetlens.operators.relational import join_null_safe
from fleetlens.operators.trips import OBSERVATION_COLUMNS
from fleetlens.sources.ledger import PART, LedgerTable

_PARTITION_WIDTH_S = 3 * clock.HOUR_S


def is_timely(tolerance_s: int) -> Column:
    """Check that a report has a vehicle ID and an event time within tolerance of its fetch time."""
    fetched_at = F.col("fetched_at")
    tolerance = F.expr(f"INTERVAL {tolerance_s} SECONDS")
    on_time = clock.instant("last_reported").between(
        fetched_at - tolerance, fetched_at + tolerance
    )
    return F.isnotnull("bike_id") & on_time.eqNullSafe(True)


class TimelyObservations(IncrementalTable):
    """Splits vehicle reports into deduplicated timely observations and quarantined reports.

    Populate it with ``stream_into``. Each micro-batch is deduplicated, then anti-joined against the
    few stored partitions it overlaps. Streaming ``dropDuplicates`` would shuffle all duplicates of
    an observation to one task and drop observations that arrive out of order.
    """

    def __init__(self, spark: SparkSession, path: str, tolerance_s: int = clock.HOUR_S):
        self._timely = is_timely(tolerance_s)
        self._observations = LedgerTable(spark, f"{path}/observations")
        self._set_aside = LedgerTable(spark, f"{path}/set_aside")
        super().__init__(path, self._set_aside)

    def read(self) -> DataFrame:
        """Return the deduplicated observations stored so far."""
        return self._observations.read()

    def read_set_aside(self) -> DataFrame:
        """Return the unmodified reports that were quarantined for failing ``is_timely``."""
        return self._set_aside.read()

    def _apply(self, load_id: str, vehicle_reports: DataFrame) -> None:
        """Append a micro-batch's new observations and quarantine its untimely reports."""
        incoming_df = vehicle_reports.filter(self._timely).select(
            F.col("bike_id").alias("vehicle_id"),
            clock.instant("last_reported").alias("reported_at_utc"),
            *OBSERVATION_COLUMNS,
        )
        partition = clock.floor_to_multiple(
            F.unix_seconds("reported_at_utc"), _PARTITION_WIDTH_S
        ).cast("string")
        existing_df = self._observations.read(
            collect_distinct_partitions(incoming_df, partition), like=incoming_df
        )
        new_df = join_null_safe(
            incoming_df.distinct(), existing_df, incoming_df.columns, "left_anti"
        )
        self._observations.commit(load_id, new_df.withColumn(PART, partition))

        fetch_day = day_part(F.unix_seconds("fetched_at"))
        untimely_df = vehicle_reports.filter(~self._timely)
        self._set_aside.commit(load_id, untimely_df.withColumn(PART, fetch_day))
