"""Trip revenue aggregations by hour, station and vehicle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import clock
from fleetlens.operators.flows import snap_trip_end
from fleetlens.settings import SNAP_RADIUS_M

# Spark SQL over the persisted mart. The hour is built from its components because date_trunc would
# convert the wall-clock time through the session time zone.
REVENUE_BY_CALENDAR_HOUR_SQL = """
    SELECT
        timestampadd(HOUR, hour(departed_at), CAST(date(departed_at) AS timestamp_ntz)) AS hour,
        sum(fare_pln) AS estimated_revenue
    FROM mart_trips_enriched
    GROUP BY ALL
    ORDER BY hour
"""


def summarize_trips(enriched_trips: DataFrame) -> DataFrame:
    """Return a single row with the mart's average duration, distance and fare and its row count."""
    return enriched_trips.agg(
        *(
            F.avg(name).alias(f"avg_{name}")
            for name in ("duration_min", "distance_m", "fare_pln")
        ),
        F.count("*").alias("trip_segments"),
    )


def compute_revenue_by_hour_of_day(enriched_trips: DataFrame) -> DataFrame:
    """Aggregate trip count and revenue by local departure hour (0 to 23) across all days."""
    return (
        enriched_trips.groupBy(F.hour("departed_at").cast("long").alias("hour_of_day"))
        .agg(F.count("*").alias("rides"), F.sum("fare_pln").alias("revenue_pln"))
        .orderBy("hour_of_day")
    )


def compute_daily_station_revenue(
    priced_trips: DataFrame, stations: DataFrame, radius_m: float = SNAP_RADIUS_M
) -> DataFrame:
    """Aggregate trip count and revenue by start station and day, with subtotals and a grand total.

    ``level`` identifies the grouping set. Trips with no start station within the radius, or with
    a null vehicle id, are grouped under a null station.
    """
    daily_revenue = (
        snap_trip_end(priced_trips, stations, "start", radius_m)
        .groupBy(
            F.expr("if(vehicle_id IS NULL, NULL, start_station_id) AS station_id"),
            F.expr("date(departed_at) AS dt"),
        )
        .agg(F.count("*").alias("rides"), F.sum("fare_pln").alias("revenue_pln"))
    )
    return (
        daily_revenue.cube("station_id", "dt")
        .agg(
            F.expr(
                "array('station_day', 'station', 'day', 'total')[grouping_id()] AS level"
            ),
            F.sum("rides").alias("rides"),
            F.sum("revenue_pln").alias("revenue_pln"),
        )
        .select("level", "station_id", "dt", "rides", "revenue_pln")
    )


def compute_daily_vehicle_usage(
    priced_trips: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Compute trips, minutes, distance, revenue and max idle time for each day a vehicle reported.

    Intraday idle times are computed per vehicle and day. The idle time before a day's first trip
    is derived from the daily aggregates, so no window partition holds a vehicle's full history.
    """
    daily_window = Window.partitionBy("vehicle_id", "dt").orderBy("departed_s")
    daily_totals = (
        priced_trips.filter("vehicle_id IS NOT NULL")
        .withColumns(
            {
                "dt": F.to_date("departed_at"),
                "departed_s": clock.timestamp_ntz_to_seconds("departed_at"),
                "arrived_s": clock.timestamp_ntz_to_seconds("arrived_at"),
            }
        )
        .withColumn(
            "wait_s", F.col("departed_s") - F.lag("arrived_s").over(daily_window)
        )
        .groupBy("vehicle_id", "dt")
        .agg(
            F.count("*").alias("trips"),
            F.sum("duration_min").alias("ride_minutes"),
            F.sum("distance_m").alias("distance_m"),
            F.sum("fare_pln").alias("revenue_pln"),
            F.max("wait_s").alias("longest_wait_s"),
            F.min("departed_s").alias("departed_s"),
            F.max("arrived_s").alias("arrived_s"),
        )
    )
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("dt")
    first_wait_s = F.col("departed_s") - F.lag("arrived_s").over(vehicle_window)
    usage = daily_totals.withColumn(
        "longest_wait_s", F.greatest("longest_wait_s", first_wait_s)
    )
    return (
        snapshots.select("vehicle_id", "dt")
        .distinct()
        .filter("vehicle_id IS NOT NULL AND dt IS NOT NULL")
        .join(usage.drop("departed_s", "arrived_s"), ["vehicle_id", "dt"], "left")
        .fillna(0, ["trips", "ride_minutes", "distance_m", "revenue_pln"])
    )
