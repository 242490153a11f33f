"""Transform vehicle and station status reports into snapshots in local time.

The input has one row per feed entry, with the source field names. Unused columns are passed
through; persisted tables keep only the columns declared in their schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import clock
from fleetlens.functions.nested import total, format_type_counts
from fleetlens.settings import TIME_ZONE


def bronze_station_status(reports: DataFrame, time_zone: str = TIME_ZONE) -> DataFrame:
    """Add UTC timestamp, local time and local date columns to station reports."""
    return _with_report_times(reports, time_zone)


def bronze_vehicle_status(reports: DataFrame, time_zone: str = TIME_ZONE) -> DataFrame:
    """Add the report time columns to vehicle reports and rename ``bike_id`` to ``vehicle_id``."""
    return _with_report_times(reports, time_zone).withColumnRenamed(
        "bike_id", "vehicle_id"
    )


def fct_station_snapshots(bronze: DataFrame) -> DataFrame:
    """Return station availability at ``measured_at``, with parked vehicles summed across types."""
    return bronze.withColumnRenamed("reported_at_local", "measured_at").withColumn(
        "vehicles_parked", total(F.col("vehicle_types_available.count"))
    )


def fct_vehicle_snapshots(bronze: DataFrame) -> DataFrame:
    """Return vehicle telemetry at ``measured_at``, retaining duplicates and invalid values."""
    return bronze.withColumnRenamed("reported_at_local", "measured_at")


def station_snapshots(reports: DataFrame, time_zone: str = TIME_ZONE) -> DataFrame:
    """Build station snapshots directly from raw reports."""
    return fct_station_snapshots(bronze_station_status(reports, time_zone))


def vehicle_snapshots(reports: DataFrame, time_zone: str = TIME_ZONE) -> DataFrame:
    """Build vehicle snapshots directly from raw reports."""
    return fct_vehicle_snapshots(bronze_vehicle_status(reports, time_zone))


def with_type_counts_as_text(bronze: DataFrame) -> DataFrame:
    """Replace the array of vehicle counts by type with a ``type_counts`` string for flat exports."""
    nested_col = "vehicle_types_available"
    formatted = bronze.withColumn(nested_col, format_type_counts(nested_col))
    return formatted.withColumnRenamed(nested_col, "type_counts")


def measured_seconds(snapshots: DataFrame) -> Column:
    """Return ``measured_at`` as wall-clock seconds, aliased to ``local_s``.

    Snapshots built directly from reports still have the integer column that ``measured_at`` was
    derived from. Reusing it avoids two conversions per row.
    """
    if "local_s" in snapshots.columns:
        return F.col("local_s")
    return clock.timestamp_ntz_to_seconds("measured_at").alias("local_s")


def filter_timestamped(snapshots: DataFrame) -> DataFrame:
    """Drop snapshots with a null timestamp, avoiding the time zone conversion where possible."""
    timestamp_col = (
        "reported_at_utc" if "local_s" in snapshots.columns else "measured_at"
    )
    return snapshots.filter(f"{timestamp_col} IS NOT NULL")


def measured_hour(snapshots: DataFrame) -> Column:
    """Truncate ``measured_at`` to an ``hour`` grouping key in seconds; see ``hour_as_time``."""
    return clock.floor_to_multiple(measured_seconds(snapshots), clock.HOUR_S).alias(
        "hour"
    )


def hour_as_time(grouped: DataFrame) -> DataFrame:
    """Convert the wall-clock seconds from ``measured_hour`` to a timestamp after aggregation."""
    return grouped.withColumn("hour", clock.seconds_to_timestamp_ntz("hour"))


def _with_report_times(reports: DataFrame, time_zone: str) -> DataFrame:
    return (
        reports.withColumn("reported_at_utc", clock.instant("last_reported"))
        .withColumn("local_s", clock.to_local_seconds("reported_at_utc", time_zone))
        .withColumns(
            {
                "reported_at_local": clock.seconds_to_timestamp_ntz("local_s"),
                "dt": clock.seconds_to_date("local_s"),
            }
        )
    )
