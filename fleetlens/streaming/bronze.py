"""Streaming ingestion of the vehicle and station status feeds into the bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions import clock
from fleetlens.operators.snapshots import bronze_station_status, bronze_vehicle_status
from fleetlens.settings import TIME_ZONE
from fleetlens.sources import feeds, warehouse
from fleetlens.sources.documents import count_entries, flatten_entries, parse_documents
from fleetlens.streaming.runner import append_to_parquet

_BRONZE_BY_FEED = {
    feeds.VEHICLE_STATUS: (warehouse.BRONZE_VEHICLE_STATUS, bronze_vehicle_status),
    feeds.STATION_STATUS: (warehouse.BRONZE_STATION_STATUS, bronze_station_status),
}


class SnapshotStream:
    """Appends a stream of status documents to ``<path>/bronze``, partitioned by local date.

    Each row has its document's ``fetch_id`` and its ``entry_pos`` within that document, followed by
    the columns of the feed's bronze table. Malformed documents are quarantined in
    ``<path>/unreadable`` without failing the stream. The stream is stateless, so late documents are
    never dropped.
    """

    def __init__(
        self,
        documents: DataFrame,
        feed: feeds.Feed,
        path: str,
        time_zone: str = TIME_ZONE,
    ):
        table, to_bronze = _BRONZE_BY_FEED[feed]
        self.path = path
        self._spark: SparkSession = documents.sparkSession
        bronze_df = to_bronze(
            flatten_entries(parse_documents(documents, feed)), time_zone
        )
        self._bronze = bronze_df.select("fetch_id", "entry_pos", *table.schema.names)
        self._unreadable = (
            count_entries(documents, feed)
            .filter(F.isnull("entry_count"))
            .select("fetch_id", "fetched_at", "payload")
            .withColumn("fetch_date", clock.utc_date("fetched_at"))
        )

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        """Start the streaming queries for the bronze and quarantine tables."""
        return [
            append_to_parquet(self._bronze, f"{self.path}/bronze", "dt", interval),
            append_to_parquet(
                self._unreadable, f"{self.path}/unreadable", "fetch_date", interval
            ),
        ]

    def read(self) -> DataFrame:
        """Return the bronze rows ingested so far."""
        return self._spark.read.schema(self._bronze.schema).parquet(
            f"{self.path}/bronze"
        )

    def read_unreadable(self) -> DataFrame:
        """Return the malformed documents quarantined so far."""
        return self._spark.read.schema(self._unreadable.schema).parquet(
            f"{self.path}/unreadable"
        )
