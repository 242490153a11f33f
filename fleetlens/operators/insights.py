"""Dashboard and notebook queries over the station and fleet marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.relational import latest_per_key, top_k
from fleetlens.operators.timeline import Timeline


def get_latest_station_utilization(utilization: DataFrame) -> DataFrame:
    """Return each station's latest hourly row. A null hour is used only if there is no other."""
    return latest_per_key(utilization, ["station_id"], ["hour"])


def flag_empty_stations(utilization: DataFrame) -> DataFrame:
    """Add ``is_empty``, true only when mean availability is non-null and exactly 0."""
    return utilization.withColumn(
        "is_empty", F.col("avg_bikes_available").eqNullSafe(0.0)
    )


def build_station_status_map(utilization: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each listed station's latest hourly row with its name, location and empty flag."""
    locations = stations.select("station_id", "station_name", "latitude", "longitude")
    return flag_empty_stations(
        get_latest_station_utilization(utilization).join(locations, "station_id")
    )


def station_names(stations: DataFrame) -> DataFrame:
    """Return the distinct station names in code point order."""
    return resolve_station_ids(stations).select("station_name").orderBy("station_name")


def resolve_station_ids(stations: DataFrame, name: str | None = None) -> DataFrame:
    """Resolve each station name, or only ``name`` if given, to the lowest matching station id."""
    named_stations = stations.dropna(subset=["station_id", "station_name"])
    if name is not None:
        named_stations = named_stations.filter(F.col("station_name") == name)
    return named_stations.groupBy("station_name").agg(
        F.min("station_id").alias("station_id"), F.count("*").alias("stations")
    )


def build_station_picker(stations: DataFrame) -> DataFrame:
    """Return resolved names with their ``position`` in code point order, numbered in parallel."""
    names = Timeline.by_range(
        resolve_station_ids(stations), keys=[], order=["station_name"]
    )
    return names.walk(running={"position": F.lit(1)}).select(
        "station_name", "position", "station_id", "stations"
    )


def get_station_availability_series(
    utilization: DataFrame, stations: DataFrame, name: str | None = None
) -> DataFrame:
    """Return hourly utilization for all station names, or for one ``name`` sorted by hour."""
    series = (
        resolve_station_ids(stations, name)
        .join(utilization, "station_id")
        .select("station_name", *utilization.columns)
    )
    return series if name is None else series.orderBy(F.asc_nulls_last("hour"))


def rank_stations_by_empty_share(utilization: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` stations by mean hourly empty share, weighting all hours equally.

    Shares are compared to nine decimals so that floating-point summation order cannot break ties.
    """
    shares = utilization.groupBy("station_id").agg(
        F.avg("empty_share").alias("empty_share")
    )
    return top_k(
        shares, k, F.round("empty_share", 9).desc(), F.asc_nulls_last("station_id")
    )


def compute_weighted_fleet_battery(fleet_health: DataFrame) -> DataFrame:
    """Compute hourly fleet battery level and low-battery share, weighted by observation count.

    A vehicle type with no battery readings contributes zero but still counts in the denominator.
    """
    return (
        fleet_health.groupBy("hour")
        .agg(
            F.expr(
                "sum(coalesce(avg_battery_pct, 0) * observations) / sum(observations)"
            ).alias("fleet_avg_battery"),
            F.expr(
                "sum(low_battery_share * observations) / sum(observations) low_battery_share"
            ),
        )
        .orderBy(F.asc_nulls_last("hour"))
    )
