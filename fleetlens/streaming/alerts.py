"""Alerts for renting stations that stay empty throughout a sliding window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.incremental.loads import IncrementalTable, hour_partition
from fleetlens.incremental.totals import IncrementalAggregate
from fleetlens.operators.measures import Measure
from fleetlens.settings import LATENESS_S
from fleetlens.sources.ledger import PART, LedgerTable


class EmptyStationAlerts(IncrementalTable):
    """Flags windows with at least two polls of a renting station, all showing no vehicles.

    Populate it with ``stream_into``. Window aggregates are stored in hourly partitions rather than
    in watermarked state, so late data from a lagging area is never dropped: its reports raise or
    retract alerts whenever they arrive.
    """

    # Spark cannot prune columns inside a micro-batch, so select these on the stream beforehand.
    COLUMNS = ("station_id", "is_renting", "num_bikes_available", "fetched_at")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: str = "2 hours",
        slide: str = "30 minutes",
    ):
        self._window = F.window("fetched_at", length, slide)
        measures = {
            "reports": Measure(F.lit(1), F.sum),
            "first_poll": Measure(F.col("fetched_at"), F.min),
            "last_poll": Measure(F.col("fetched_at"), F.max),
            "was_stocked": Measure(F.col("num_bikes_available") != 0, F.max),
        }
        self._windows = IncrementalAggregate(
            LedgerTable(spark, f"{path}/windows"),
            ["station_id", "window_start", "window_end"],
            measures,
            hour_partition(F.unix_seconds("window_start")),
        )
        self._alerts = LedgerTable(spark, f"{path}/alerts")
        super().__init__(path, self._alerts)

    def read(self) -> DataFrame:
        """Return one row per station and window with an alert. Open windows are provisional."""
        return self._alerts.read()

    def read_closed(self, lateness_s: int = LATENESS_S) -> DataFrame:
        """Return actionable alerts: windows ending at least ``lateness_s`` before the latest poll."""
        latest_windows_df = self._windows.table.read(self._windows.table.parts()[-1:])
        latest_poll_s = latest_windows_df.agg(
            F.max(F.unix_seconds("last_poll"))
        ).scalar()
        return self.read().filter(
            F.unix_seconds("window_end") <= latest_poll_s - lateness_s
        )

    def _apply(self, load_id: str, station_reports: DataFrame) -> None:
        """Merge reports into the window aggregates and recompute alerts for affected partitions."""
        windowed_df = (
            station_reports.filter("station_id IS NOT NULL AND is_renting")
            .filter("num_bikes_available IS NOT NULL")
            .withColumn("window", self._window)
            .selectExpr("*", "window.start AS window_start", "window.end AS window_end")
        )
        partitions = self._windows.merge(load_id, windowed_df)
        stockouts_df = self._windows.table.read(partitions).filter(
            "NOT was_stocked AND first_poll < last_poll"
        )
        alerts_df = stockouts_df.select(
            *self._windows.keys, "reports", self._windows.part.alias(PART)
        )
        self._alerts.commit(load_id, alerts_df, replacing=partitions)
