"""Jobs that train a model, save it and score with it.

Predictive models train on data before ``Settings.holdout_from`` and are evaluated on the rest.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import clock
from fleetlens.models import battery_range, station_demand, station_profiles
from fleetlens.models.base import log_regression_metrics
from fleetlens.models.faulty_trackers import TelemetryBaseline, compute_fault_features
from fleetlens.models.station_dryness import (
    StationStockoutModel,
    build_stockout_features,
)
from fleetlens.models.trip_destination import TripDestinationModel
from fleetlens.models.trip_duration import TripDurationModel
from fleetlens.operators.trips import TRIP_KEY
from fleetlens.plans.run import Run
from fleetlens.settings import DEFAULTS, Settings
from fleetlens.sources.parquet import materialize


def range_from_battery_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit remaining range as a function of battery level for each vehicle type."""
    reports = Run(spark, data_dir, settings).table("vehicle_reports")
    return battery_range.fit_battery_range_model(reports, settings.low_battery)


def trip_duration_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train a trip duration model and log its error on the holdout set."""
    run = Run(spark, data_dir, settings)
    trips = materialize(run.trips.select(*TRIP_KEY, "duration_min", "distance_m"))
    is_holdout = _is_holdout("departed_at", settings)
    model = TripDurationModel.fit(trips.filter(~is_holdout)).save(
        run.output("models/trip_duration")
    )
    predictions = model.predict(trips.filter(is_holdout)).drop("distance_m")
    scored = run.store("predictions/trip_duration", predictions)
    log_regression_metrics(scored, "duration_min", "predicted_min")
    return scored


def trip_destination_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train a destination model and predict the top three stations for each holdout trip."""
    run = Run(spark, data_dir, settings)
    od_pairs = materialize(
        run.od_pairs.select(*TRIP_KEY, "start_station_id", "end_station_id")
    )
    is_holdout = _is_holdout("departed_at", settings)
    model = TripDestinationModel.fit(od_pairs.filter(~is_holdout))
    return model.save(run.output("models/trip_destination")).predict(
        od_pairs.filter(is_holdout)
    )


def station_dry_next_hour_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train a model of next-hour station stockout probability and log its holdout error."""
    run = Run(spark, data_dir, settings)
    features = materialize(
        build_stockout_features(run.utilization).filter("dry_next_hour IS NOT NULL")
    )
    training = features.filter(~_is_holdout("next_hour", settings))
    model = StationStockoutModel.fit(training).save(
        run.output("models/station_dryness")
    )
    predictions = model.predict(features.filter(_is_holdout("hour", settings)))
    scored = predictions.select("station_id", "hour", "dry_next_hour", "probability")
    log_regression_metrics(scored, "dry_next_hour", "probability")
    return scored


def station_demand_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write a two-day forecast of hourly departures per station and log its error."""
    run = Run(spark, data_dir, settings)
    forecast = station_demand.forecast_station_demand(
        run.departures, settings.history_from, settings.holdout_from
    )
    stored_forecast = run.store("predictions/station_demand", forecast)
    log_regression_metrics(stored_forecast, "departures", "forecast")
    return stored_forecast


def station_profile_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster stations by daily availability profile and store the cluster centroids."""
    run = Run(spark, data_dir, settings)
    profiles = station_profiles.build_daily_profiles(run.utilization)
    assignments, centroids = station_profiles.cluster_profiles(profiles)
    run.store("models/station_profiles", centroids)
    return assignments


def faulty_tracker_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank vehicles by tracker faults: over-reporting, stuck values, drift, jumps or clock skew."""
    run = Run(spark, data_dir, settings)
    features = materialize(
        compute_fault_features(run.table("vehicle_reports"), settings.trip_rules)
    )
    return (
        TelemetryBaseline.fit(features)
        .save(run.output("models/telemetry"))
        .rank(features)
    )


def _is_holdout(time_col: str, settings: Settings) -> Column:
    return F.col(time_col) >= clock.timestamp_ntz_literal(settings.holdout_from)
