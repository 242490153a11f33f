"""Read the Parquet tables delivered by a feed collector, using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources import feeds

_LISTING_METADATA_SCHEMA = "filename string, entry_pos int, fetched_at timestamp"
_ZONE_SCHEMA = (
    "zone_id string, name string, ride_allowed boolean, maximum_speed_kph bigint, "
    "boundary array<struct<lon: double, lat: double>>"
)

SCHEMAS = {
    "feed_payloads": (
        "fetch_id bigint, area_id string, feed string, fetched_at timestamp, payload string"
    ),
    "vehicle_reports": f"{feeds.VEHICLE_STATUS.columns_ddl}, fetched_at timestamp",
    "station_reports": f"{feeds.STATION_STATUS.columns_ddl}, fetched_at timestamp",
    "station_listings": f"{feeds.STATION_INFORMATION.columns_ddl}, {_LISTING_METADATA_SCHEMA}",
    "plan_listings": f"{feeds.PRICING_PLANS.columns_ddl}, {_LISTING_METADATA_SCHEMA}",
    "vehicle_type_listings": f"{feeds.VEHICLE_TYPES.columns_ddl}, {_LISTING_METADATA_SCHEMA}",
    "zone_listings": f"{_ZONE_SCHEMA}, {_LISTING_METADATA_SCHEMA}",
}

# By default a file stream ignores files over a week older than its newest, such as restored files.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table: str,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Read an input table as a stream that picks up files as they land.

    Without ``max_bytes_per_trigger``, each micro-batch reads all new files. Streams that rely on
    ``fetched_at`` order need this when processing a backlog, because its files are unordered.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        **UNLIMITED_FILE_AGE_OPTIONS
    )
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    # A file stream requires a directory or a glob pattern, so the braces turn the path into a glob.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")
