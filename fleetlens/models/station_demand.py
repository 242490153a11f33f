"""Forecast hourly departures per station."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import clock
from fleetlens.sources.parquet import materialize

# Prior weight, in days, for shrinking weekday and weekend rates toward the mean over all days.
_PRIOR_DAYS = 0.5
# Prior weight, in departures, for shrinking a station's seasonality toward the network's.
_PRIOR_DEPARTURES = 12
_TIME_SLOT_KEYS = ("weekend", "day_part")


def forecast_station_demand(
    departures: DataFrame,
    history_from: datetime,
    forecast_from: datetime,
    horizon_hours: int = 48,
) -> DataFrame:
    """Return the hourly ``forecast`` and actual ``departures`` for each station with history.

    The forecast is the product of the network's rate for that weekday or weekend hour, the
    station's share of all departures, and the station's seasonal factor for that time slot. It
    uses only departures in ``[history_from, forecast_from)``. Both bounds must be on the hour.
    """
    forecast_end = forecast_from + timedelta(hours=horizon_hours)
    hour = clock.seconds_to_timestamp_ntz(
        clock.floor_to_multiple(
            clock.timestamp_ntz_to_seconds("departed_at"), clock.HOUR_S
        )
    )
    hourly_counts = materialize(
        departures.filter(
            F.col("departed_at") >= clock.timestamp_ntz_literal(history_from)
        )
        .filter(F.col("departed_at") < clock.timestamp_ntz_literal(forecast_end))
        .groupBy(F.col("start_station_id").alias("station_id"), hour.alias("hour"))
        .agg(F.count("*").alias("departures"))
    )
    is_history = F.col("hour") < clock.timestamp_ntz_literal(forecast_from)
    history = _with_calendar_features(hourly_counts.filter(is_history))
    calendar = _explode_hours(
        hourly_counts.sparkSession.range(1, numPartitions=1), history_from, forecast_end
    )

    total_departures = F.sum("departures")
    station_shares = (
        history.groupBy("station_id")
        .agg(total_departures.alias("station_total"))
        .withColumn(
            "share", F.col("station_total") / history.agg(total_departures).scalar()
        )
    )
    network_slot_totals = history.groupBy(*_TIME_SLOT_KEYS).agg(
        total_departures.alias("network_in_slot")
    )
    station_slot_totals = history.groupBy("station_id", *_TIME_SLOT_KEYS).agg(
        total_departures.alias("station_in_slot")
    )
    seasonal_factor = (F.col("station_in_slot") + _PRIOR_DEPARTURES) / (
        F.expr("share * network_in_slot") + _PRIOR_DEPARTURES
    )
    return (
        _explode_hours(station_shares, forecast_from, forecast_end)
        .join(
            _compute_network_seasonality(history, calendar, is_history),
            ["weekend", "hour_of_day"],
        )
        .join(network_slot_totals, list(_TIME_SLOT_KEYS), "left")
        .join(station_slot_totals, ["station_id", *_TIME_SLOT_KEYS], "left")
        .join(hourly_counts, ["station_id", "hour"], "left")
        .fillna(0, ["network_in_slot", "station_in_slot", "departures"])
        .withColumn("forecast", F.expr("network_rate * share") * seasonal_factor)
        .select("station_id", "hour", "departures", "forecast")
    )


def _compute_network_seasonality(
    history: DataFrame, calendar: DataFrame, is_history: Column
) -> DataFrame:
    """Return the smoothed network departure rate by day type and hour, counting empty hours."""
    hourly = history.groupBy("hour").agg(F.sum("departures").alias("departures"))
    hour_window = Window.partitionBy("hour_of_day")
    prior_rate = F.try_divide(
        F.sum("seen").over(hour_window), F.sum("days").over(hour_window)
    )
    smoothed_rate = (F.col("seen") + _PRIOR_DAYS * F.zeroifnull(prior_rate)) / (
        F.col("days") + _PRIOR_DAYS
    )
    return (
        calendar.join(hourly, "hour", "left")
        .groupBy("weekend", "hour_of_day")
        .agg(
            F.zeroifnull(F.sum("departures")).alias("seen"),
            F.count_if(is_history).alias("days"),
        )
        .select("weekend", "hour_of_day", smoothed_rate.alias("network_rate"))
    )


def _explode_hours(df: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Repeat each row for every ``hour`` in ``[start, end)`` and add calendar features."""
    num_hours = (end - start) // timedelta(hours=1)
    return (
        df.withColumn("hours_on", F.explode(F.sequence(F.lit(0), F.lit(num_hours - 1))))
        .withColumn(
            "hour",
            F.timestamp_add("HOUR", "hours_on", clock.timestamp_ntz_literal(start)),
        )
        .transform(_with_calendar_features)
    )


def _with_calendar_features(hourly: DataFrame) -> DataFrame:
    return hourly.withColumns(
        {
            "weekend": clock.is_weekend("hour"),
            "hour_of_day": F.hour("hour"),
            "day_part": F.expr("hour(hour) DIV 6"),
        }
    )
