"""Deduplication and versioning of station and plan listings from static feed snapshots.

The latest record is selected per key, so stations and plans missing from newer files are retained.
All values, including nulls, come from that single record.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.clock import DAY_S, MICROS_PER_S
from fleetlens.functions.nested import total
from fleetlens.operators.measures import Measure
from fleetlens.operators.relational import latest_per_key
from fleetlens.operators.runs import RunRule, collapse_runs, first_known
from fleetlens.operators.timeline import Timeline
from fleetlens.sources.feeds import STAMP_PATTERN


def latest_by_filename(listings: DataFrame, key: str) -> DataFrame:
    """Return the latest entry per key, ordered by file path and then entry position."""
    return latest_per_key(listings, [key], ["filename", "entry_pos"])


def snapshot_stamp_order() -> list[Column | str]:
    """Return sort keys that order listings by file name timestamp, regardless of directory."""
    return [
        F.regexp_extract("filename", STAMP_PATTERN, 0).alias("stamp"),
        "filename",
        "entry_pos",
    ]


def latest_by_snapshot_stamp(listings: DataFrame, key: str) -> DataFrame:
    """Return the latest entry per key by file name timestamp. Files without one rank lowest."""
    return latest_per_key(listings, [key], snapshot_stamp_order())


def latest_by_fetch_time(
    listings: DataFrame, key: str, document: str = "filename"
) -> DataFrame:
    """Return the most recently fetched entry per key, breaking ties by the ``document`` column."""
    return latest_per_key(listings, [key], ["fetched_at", document, "entry_pos"])


def station_attributes() -> list[Column]:
    """Return column expressions for a station listing's name, location and total capacity."""
    return [
        F.expr("name AS station_name"),
        F.expr("lat AS latitude"),
        F.expr("lon AS longitude"),
        total(F.map_values("vehicle_capacity")).alias("capacity"),
    ]


def current_stations(station_listings: DataFrame) -> DataFrame:
    """Return the latest record per station from listings with a ``filename`` column."""
    latest = latest_by_snapshot_stamp(station_listings, "station_id")
    return latest.select("station_id", *station_attributes())


def dim_stations(entries: DataFrame) -> DataFrame:
    """Return the latest record per station from raw document entries."""
    latest = latest_by_fetch_time(entries, "station_id", document="fetch_id")
    return latest.select("station_id", *station_attributes())


def normalize_plan_listings(plan_listings: DataFrame) -> DataFrame:
    """Rename plan listing columns to match the warehouse schema."""
    return plan_listings.withColumnsRenamed(
        {"name": "plan_name", "price": "unlock_price"}
    )


def get_current_plans(plan_listings: DataFrame) -> DataFrame:
    """Return the latest record per pricing plan from listings with a ``filename`` column."""
    return normalize_plan_listings(latest_by_filename(plan_listings, "plan_id"))


def bronze_pricing_plans(entries: DataFrame) -> DataFrame:
    """Return the latest record per pricing plan from raw document entries. Tiers stay nested."""
    return normalize_plan_listings(
        latest_by_fetch_time(entries, "plan_id", document="fetch_id")
    )


def station_history(station_listings: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each station.

    Each version is valid from its first listing until the next version starts. A new version
    starts whenever the name, location or capacity differs from the previous fetch, even if it
    reverts to earlier values. A station's absence from a file does not close its version.
    """
    fetches = (
        station_listings.filter("station_id IS NOT NULL")
        .groupBy("station_id", F.unix_micros("fetched_at").alias("fetched_us"))
        .agg(
            F.max_by(
                F.struct(*station_attributes()), F.struct("filename", "entry_pos")
            ).alias("listed")
        )
    )
    version_rule = RunRule(
        compared=["listed"],
        breaks=F.expr("listed != prev_listed"),
        measures={
            "attributes": Measure(F.col("listed"), first_known),
            "from_us": Measure(F.col("fetched_us"), F.min),
        },
    )
    day_us = DAY_S * MICROS_PER_S
    versions = collapse_runs(
        Timeline.by_value(fetches, ["station_id"], ["fetched_us"], day_us), version_rule
    )
    return (
        Timeline.by_value(versions, ["station_id"], ["from_us"], day_us)
        .walk(following=["from_us"], running={"version_no": F.lit(1)})
        .selectExpr(
            "station_id",
            "attributes.*",
            "version_no",
            "timestamp_micros(from_us) AS valid_from",
            "timestamp_micros(next_from_us) AS valid_to",
        )
    )
