"""Cluster stations by daily availability profile, such as home, work and leisure patterns."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.concurrency import run_concurrently
from fleetlens.operators.relational import top_k
from fleetlens.sources.parquet import materialize

_HOURS = range(24)


def build_daily_profiles(utilization: DataFrame) -> DataFrame:
    """Return each station's mean availability by hour of day, normalized by its peak.

    Stations that are missing an hour of the day, or never have a vehicle, are excluded.
    """
    hourly_means = (
        F.expr(f"avg(if(hour_of_day = {hour}, avg_bikes_available, NULL))")
        for hour in _HOURS
    )
    return (
        utilization.filter("station_id IS NOT NULL")
        .withColumn("hour_of_day", F.hour("hour"))
        .groupBy("station_id")
        .agg(F.array(*hourly_means).alias("means"))
        .selectExpr("*", "array_max(means) AS peak_avg_bikes")
        .filter("peak_avg_bikes > 0 AND forall(means, mean -> mean IS NOT NULL)")
        .selectExpr(
            "station_id",
            "peak_avg_bikes",
            "transform(means, mean -> mean / peak_avg_bikes) AS profile",
        )
    )


def cluster_profiles(
    profiles: DataFrame, k: int = 4, restarts: int = 6
) -> tuple[DataFrame, DataFrame]:
    """Split stations into at most ``k`` clusters, numbered from 0 by their lowest station id.

    K-means can converge to a poor local optimum, so it is run with several seeds and the model
    with the lowest training cost is used.

    Returns:
        The stations with their ``cluster``, its size and their ``distance`` from its centroid,
        and the clusters with their ``mean_profile``.
    """
    profiles = materialize(profiles)
    assignments = profiles.withColumn("prediction", F.lit(0))
    if not profiles.isEmpty():
        vectors = profiles.withColumn("features", array_to_vector("profile"))
        # The default solver fails if it finds fewer than k distinct initial centroids.
        estimators = (KMeans(k=k, seed=seed, solver="row") for seed in range(restarts))
        fit_tasks = (partial(estimator.fit, vectors) for estimator in estimators)
        models = run_concurrently(profiles.sparkSession, *fit_tasks)
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(vectors)

    cluster_stats = assignments.groupBy("prediction").agg(
        F.min("station_id").alias("lowest_id"),
        F.count("*").alias("cluster_size"),
        F.array(*(F.expr(f"avg(profile[{hour}])") for hour in _HOURS)).alias(
            "mean_profile"
        ),
    )
    clusters = materialize(
        top_k(cluster_stats, k, F.asc("lowest_id")).selectExpr(
            "*", "position - 1 AS cluster"
        )
    )
    squared_diffs_expr = (
        "zip_with(profile, mean_profile, (own, mean) -> pow(own - mean, 2))"
    )
    stations = assignments.join(clusters, "prediction").selectExpr(
        "station_id",
        "peak_avg_bikes",
        "cluster",
        "cluster_size",
        f"sqrt(aggregate({squared_diffs_expr}, 0D, (total, square) -> total + square)) AS distance",
    )
    return stations, clusters.select("cluster", "cluster_size", "mean_profile")
