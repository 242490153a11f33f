"""Build the flat input tables for collectors that deliver only raw documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.sources import feeds
from fleetlens.sources.archive import file_name
from fleetlens.sources.documents import flatten_entries, parse_documents
from fleetlens.sources.inputs import SCHEMAS

FEED_BY_TABLE = {
    "vehicle_reports": feeds.VEHICLE_STATUS,
    "station_reports": feeds.STATION_STATUS,
    "station_listings": feeds.STATION_INFORMATION,
    "plan_listings": feeds.PRICING_PLANS,
    "vehicle_type_listings": feeds.VEHICLE_TYPES,
    "zone_listings": feeds.GEOFENCING_ZONES,
}


def build_flat_table(documents: DataFrame, table: str) -> DataFrame:
    """Build an input table from its feed's documents, with one row per entry.

    When several documents share a file, ``entry_pos`` is cumulative across them, so entries from
    later documents sort after those from earlier ones.
    """
    feed = FEED_BY_TABLE[table]
    parsed_df = parse_documents(documents, feed).withColumn("filename", file_name())
    file_window = Window.partitionBy("filename").orderBy("fetched_at", "fetch_id")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    entry_offset = F.sum(F.array_size("entries")).over(preceding_window)
    # The status tables have no entry_pos, so Spark prunes the window and its shuffle for them.
    entries = flatten_entries(
        parsed_df.withColumn("skipped", entry_offset), "filename", "skipped"
    )
    entries = entries.withColumn(
        "entry_pos", F.expr("entry_pos + coalesce(skipped, 0)")
    )
    if feed == feeds.GEOFENCING_ZONES:
        entries = _convert_features_to_zones(entries)
    return entries.to(StructType.fromDDL(SCHEMAS[table]))


def _convert_features_to_zones(features: DataFrame) -> DataFrame:
    """Extract each GeoJSON feature's first rule and merge its multipolygon into a single ring.

    Multiple rings, whether parts or holes, are each closed and bridged to the first ring's first
    vertex. Bridge edges are traversed both ways, so they enclose no area under the even-odd rule.
    """
    anchor = "get(get(rings, 0), 0)"
    bridged_rings = f"flatten(transform(rings, ring -> concat(ring, array(get(ring, 0), {anchor}))))"
    vertices = f"if(size(rings) > 1, {bridged_rings}, get(rings, 0))"
    return features.withColumn("rings", F.flatten("geometry.coordinates")).selectExpr(
        "*",
        "id AS zone_id",
        "properties.name",
        "get(properties.rules, 0).ride_allowed AS ride_allowed",
        "get(properties.rules, 0).maximum_speed_kph AS maximum_speed_kph",
        f"transform({vertices}, c -> struct(get(c, 0) AS lon, get(c, 1) AS lat)) AS boundary",
    )
