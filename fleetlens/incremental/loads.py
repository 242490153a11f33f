"""Base class and shared load and partition helpers for incremental tables."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import clock
from fleetlens.session import temporary_conf
from fleetlens.sources.ledger import PART, LedgerTable

_COALESCE_CACHED_PARTITIONS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


class IncrementalTable(ABC):
    """A table stored under ``path`` and updated one load at a time.

    ``ledger`` is the last table that each load commits to, so it tracks the completed loads.
    """

    def __init__(self, path: str, ledger: LedgerTable):
        self.path = path
        self.ledger = ledger

    def apply_load(self, load_id: str, rows: DataFrame) -> None:
        """Apply a new load or resume an interrupted one. Reapplying a completed load is a no-op."""
        if not self.ledger.has_load(load_id):
            self._apply(load_id, rows)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    @abstractmethod
    def _apply(self, load_id: str, rows: DataFrame) -> None:
        """Commit a load. Each ledger skips commits already made by a previous attempt."""


def split_by_fetch_time(rows: DataFrame, num_loads: int) -> list[tuple[str, DataFrame]]:
    """Split a backlog into ``num_loads`` equal ``fetched_at`` intervals, oldest first.

    Load ids encode the interval bounds in epoch microseconds, so they are deterministic.
    """
    fetched_us = F.unix_micros("fetched_at")
    min_us, max_us = (
        bound or 0 for bound in rows.agg(F.min(fetched_us), F.max(fetched_us)).first()
    )
    boundaries = (
        min_us + (max_us + 1 - min_us) * index // num_loads
        for index in range(num_loads + 1)
    )
    return [
        (
            f"fetched_{start}_{end}",
            rows.filter(_is_fetched_since(start) & ~_is_fetched_since(end)),
        )
        for start, end in pairwise(boundaries)
    ]


def overwrite_partition(
    table: LedgerTable, load_id: str, rows: DataFrame, partition: str = "all"
) -> None:
    """Overwrite one partition. The default is for tables with a single partition."""
    table.commit(
        load_id, rows.withColumn(PART, F.lit(partition)), replacing=[partition]
    )


def day_part(seconds: Column | str) -> Column:
    """Return the daily partition name for a time in seconds."""
    return F.coalesce(clock.seconds_to_date(seconds).cast("string"), F.lit("undated"))


def hour_partition(seconds: Column | str) -> Column:
    """Return the hourly partition name for a time in seconds."""
    hour = F.lpad(
        F.hour(clock.seconds_to_timestamp_ntz(seconds)).cast("string"), 2, "0"
    )
    return F.concat_ws("T", day_part(seconds), hour)


def hash_partition(key: str, num_buckets: int) -> Column:
    """Return the partition name for a key's hash bucket."""
    return F.concat(
        F.lit("bucket-"), F.pmod(F.xxhash64(key), num_buckets).cast("string")
    )


def collect_distinct_partitions(rows: DataFrame, partition_expr: Column) -> list[str]:
    """Collect the distinct partition names. There is at most one per hour, day or bucket."""
    return [row[0] for row in rows.select(partition_expr).distinct().collect()]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within a load. Lost blocks are recomputed from lineage."""
    with temporary_conf(rows.sparkSession, _COALESCE_CACHED_PARTITIONS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _is_fetched_since(epoch_us: int) -> Column:
    return F.col("fetched_at") >= F.timestamp_micros(F.lit(epoch_us))
