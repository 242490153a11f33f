"""Tables that hold the latest record for each station or vehicle.

Each record is stored with its ordering fields and replaced only by a higher-ranking record, so
the result does not depend on load order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import clock
from fleetlens.incremental.loads import IncrementalTable, hash_partition
from fleetlens.incremental.totals import IncrementalAggregate
from fleetlens.operators.listings import snapshot_stamp_order, station_attributes
from fleetlens.operators.measures import Measure
from fleetlens.sources.ledger import LedgerTable

# Part of the storage layout: tables written with a different bucket count cannot be updated.
_NUM_BUCKETS = 8


class StationDimension(IncrementalTable):
    """Station dimension with the latest attributes and first-seen and last-seen timestamps."""

    def __init__(self, spark: SparkSession, path: str):
        measures = {
            "listing": Measure(
                F.struct(*snapshot_stamp_order(), *station_attributes()), F.max
            ),
            "first_seen_at": Measure(F.col("fetched_at"), F.min),
            "last_seen_at": Measure(F.col("fetched_at"), F.max),
        }
        self._totals = IncrementalAggregate(
            LedgerTable(spark, path),
            ["station_id"],
            measures,
            hash_partition("station_id", _NUM_BUCKETS),
        )
        super().__init__(path, self._totals.table)

    def read(self) -> DataFrame:
        """Return one row per station."""
        attributes = ("station_name", "latitude", "longitude", "capacity")
        return self._totals.table.read().select(
            "station_id",
            *(f"listing.{name}" for name in attributes),
            "first_seen_at",
            "last_seen_at",
        )

    def _apply(self, load_id: str, station_listings: DataFrame) -> None:
        """Upsert stations. Existing stations are never deleted."""
        self._totals.merge(load_id, station_listings)


class LatestVehicleState(IncrementalTable):
    """Each vehicle's most recent position, battery and status."""

    def __init__(self, spark: SparkSession, path: str):
        # Field order sets the sort precedence when comparing reports.
        state = F.struct(
            clock.instant("last_reported").alias("reported_at_utc"),
            "fetched_at",
            "lat",
            "lon",
            "current_fuel_percent",
            "is_disabled",
            "is_reserved",
        )
        self._totals = IncrementalAggregate(
            LedgerTable(spark, path),
            ["vehicle_id"],
            {"state": Measure(state, F.max)},
            hash_partition("vehicle_id", _NUM_BUCKETS),
        )
        super().__init__(path, self._totals.table)

    def read(self) -> DataFrame:
        """Return one row per vehicle ever seen."""
        return self._totals.table.read().select("vehicle_id", "state.*")

    def _apply(self, load_id: str, vehicle_reports: DataFrame) -> None:
        """Upsert reports, skipping any dated after their fetch time as they would block updates."""
        valid_df = vehicle_reports.withColumnRenamed("bike_id", "vehicle_id").filter(
            "vehicle_id IS NOT NULL AND last_reported <= unix_seconds(fetched_at)"
        )
        self._totals.merge(load_id, valid_df)
