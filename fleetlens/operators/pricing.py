"""Fare calculation for tiered per-minute pricing plans.

A tier charges its rate for every started interval from its start minute until the next tier
begins. The following billing rules may be unexpected, but are intentional:

* Minutes are counted inclusively, so a 4-minute trip is billed for 5 in a tier that starts at 0.
* A tier applies only once the trip duration exceeds its start minute.
* An interval that is null or below 1 is treated as 1, and a null rate results in no charge.
* The unlock price is stored on the tier rows, so an unknown plan, or one without tiers, costs 0.
* If a vehicle reports multiple plans at departure, the fare is the sum of their charges plus the
  minimum unlock price, and the trip mart contains one row per plan.
* Fares are not rounded, and currencies are not converted.

Tier joins have no broadcast hint. Spark auto-broadcasts the tiers when they are small enough.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import clock
from fleetlens.operators.asof import asof_join_versions
from fleetlens.operators.listings import normalize_plan_listings
from fleetlens.operators.measures import Measure
from fleetlens.operators.relational import latest_per_key
from fleetlens.operators.runs import RunRule, collapse_runs, first_known
from fleetlens.operators.snapshots import measured_seconds
from fleetlens.operators.timeline import MAX_SLICE_ROWS
from fleetlens.operators.trips import (
    IN_SERVICE,
    TRIP_COLUMNS,
    TRIP_KEY,
    filter_plausible_trips,
    movement_rule,
    select_observations,
    speed_kmh,
    build_vehicle_tracks,
)
from fleetlens.settings import TIME_ZONE, TripRules

DEPARTURE_PLANS = "departure_plans"

_TIER_ORDER = ("tier_start", "tier_interval", "tier_rate")


def explode_tiers(plans: DataFrame, keys: Sequence[str] = ("plan_id",)) -> DataFrame:
    """Explode plans into one row per tier, dropping plans with a null id or no tiers."""
    return (
        plans.filter("plan_id IS NOT NULL")
        .selectExpr(*keys, "unlock_price", "explode(per_min_pricing) AS tier")
        .selectExpr(
            *keys,
            "unlock_price",
            "tier.start AS tier_start",
            "tier.interval AS tier_interval",
            "tier.rate AS tier_rate",
        )
    )


def add_tier_bounds(tiers: DataFrame, keys: Sequence[str] = ("plan_id",)) -> DataFrame:
    """Add a 1-based ``tier_no`` per plan and ``tier_end``, the next tier's start (null if last)."""
    window = Window.partitionBy(*keys).orderBy(*map(F.asc_nulls_last, _TIER_ORDER))
    return tiers.select(
        *keys,
        F.row_number().over(window).cast("long").alias("tier_no"),
        "unlock_price",
        *_TIER_ORDER,
        F.lead("tier_start").over(window).alias("tier_end"),
    )


def build_plan_tiers(plans: DataFrame, keys: Sequence[str] = ("plan_id",)) -> DataFrame:
    """Build numbered tiers with bounds per plan, or per plan version given additional ``keys``."""
    return add_tier_bounds(explode_tiers(plans, keys), keys)


def get_reported_plans(snapshots: DataFrame) -> DataFrame:
    """Return the distinct plan ids, including null, per vehicle and local second."""
    return snapshots.select(
        "vehicle_id", measured_seconds(snapshots), "pricing_plan_id"
    ).distinct()


def build_segments_with_plans(
    snapshots: DataFrame, rule: RunRule, max_slice_rows: int = MAX_SLICE_ROWS
) -> DataFrame:
    """Build movement segments and collect their ``DEPARTURE_PLANS`` in a single pass.

    All reports in the departure second count, including disabled ones and those in other segments.
    """
    plans = Measure(F.col("pricing_plan_id"), lambda name: F.collect_set(F.array(name)))
    observations = select_observations(snapshots, "pricing_plan_id")
    tracks = build_vehicle_tracks(
        observations, ["vehicle_id"], max_slice_rows, {"plans": plans}
    )
    departure_plans = F.expr(
        f"if({IN_SERVICE} AND vehicle_id IS NOT NULL, flatten(plans), NULL)"
    )
    measures = {**rule.measures, DEPARTURE_PLANS: Measure(departure_plans, first_known)}
    return collapse_runs(tracks, replace(rule, measures=measures))


def build_trips_with_plans(
    snapshots: DataFrame,
    rules: TripRules = TripRules(),
    max_slice_rows: int = MAX_SLICE_ROWS,
) -> DataFrame:
    """Build trips with ``DEPARTURE_PLANS`` so that pricing does not rescan the snapshots."""
    segments = build_segments_with_plans(
        snapshots, movement_rule(rules.jitter_m), max_slice_rows
    )
    return filter_plausible_trips(segments, rules).select(
        *TRIP_COLUMNS, DEPARTURE_PLANS
    )


def attach_departure_plan(trips: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return one row per trip and plan reported by its vehicle at the exact departure second.

    ``snapshots`` is read only if ``trips`` lacks ``DEPARTURE_PLANS``, as persisted trips do.
    """
    keyed_trips = trips.withColumn(
        "local_s", clock.timestamp_ntz_to_seconds("departed_at")
    )
    if DEPARTURE_PLANS in trips.columns:
        trip_plans = keyed_trips.withColumn(
            "pricing_plan_id", F.explode_outer(DEPARTURE_PLANS)
        )
        return trip_plans.drop(DEPARTURE_PLANS)
    join_keys = ["vehicle_id", "local_s"]
    reports = snapshots.select(
        "vehicle_id", measured_seconds(snapshots), "pricing_plan_id"
    )
    plans = get_reported_plans(
        reports.join(keyed_trips.select(*join_keys), join_keys, "left_semi")
    )
    return keyed_trips.join(plans, join_keys, "left").select(
        *keyed_trips.columns, "pricing_plan_id"
    )


def join_trip_tiers(
    trip_plans: DataFrame, tiers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each trip to the tiers of its plan and compute the charge per tier."""
    return add_tier_charges(
        trip_plans.join(tiers, F.expr("pricing_plan_id = plan_id"), how)
    )


def add_tier_charges(trip_tiers: DataFrame) -> DataFrame:
    """Add each tier's billed minutes, billed intervals and charge for ``duration_min``."""
    last_minute = "least(duration_min, tier_end - 1)"
    return (
        trip_tiers.selectExpr(
            "*",
            f"if(tier_start < duration_min, {last_minute} - tier_start + 1, 0) billed_minutes",
        )
        .selectExpr(
            "*", "ceil(billed_minutes / greatest(tier_interval, 1)) AS billed_intervals"
        )
        .selectExpr("*", "coalesce(billed_intervals * tier_rate, 0) AS charge")
    )


def sum_tier_charges(trip_tiers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate tier charges by ``keys`` into ``fare_pln`` and a count of ``plans``."""
    return trip_tiers.groupBy(*keys).agg(
        F.expr("coalesce(min(unlock_price), 0) + sum(charge) AS fare_pln"),
        F.expr("count_if(tier_no IS NULL OR tier_no = 1) AS plans"),
    )


def attach_fare(trips: DataFrame, snapshots: DataFrame, tiers: DataFrame) -> DataFrame:
    """Return one row per trip with ``speed_kmh``, ``fare_pln`` and a count of ``plans``."""
    charges = join_trip_tiers(attach_departure_plan(trips, snapshots), tiers, "left")
    columns = trips.drop(DEPARTURE_PLANS).columns
    # Grouping by a superset of the plan join keys avoids another shuffle after that join.
    return sum_tier_charges(charges, ["local_s", *columns]).select(
        *columns, speed_kmh().alias("speed_kmh"), "fare_pln", "plans"
    )


def mart_trips_enriched(
    trips: DataFrame, snapshots: DataFrame, tiers: DataFrame
) -> DataFrame:
    """Enrich trips with speed and fare, returning one row per plan reported at departure."""
    priced = attach_fare(trips, snapshots, tiers)
    return priced.selectExpr("*", "explode(sequence(1, plans)) AS _copy").drop(
        "plans", "_copy"
    )


def compute_fare_breakdown(
    trips: DataFrame, snapshots: DataFrame, tiers: DataFrame
) -> DataFrame:
    """Break down each trip's charges by departure plan and tier."""
    trip_plans = attach_departure_plan(trips, snapshots)
    return join_trip_tiers(trip_plans, tiers).select(
        *TRIP_KEY,
        "pricing_plan_id",
        "tier_no",
        "duration_min",
        "unlock_price",
        "billed_minutes",
        "billed_intervals",
        "charge",
    )


def compute_fares_as_of(
    trips: DataFrame,
    snapshots: DataFrame,
    plan_listings: DataFrame,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Price each trip using the latest plan version published as of its departure.

    If multiple plans are reported at departure, the lowest id is used. The fare is null for trips
    that predate the first listing of their plan.
    """
    published_us = F.unix_micros(F.from_utc_timestamp("fetched_at", time_zone))
    versions = latest_per_key(
        normalize_plan_listings(plan_listings)
        .drop("description")
        .withColumn("local_us", published_us),
        ["plan_id", "local_us"],
        ["filename", "entry_pos"],
    )
    departures = (
        attach_departure_plan(trips, snapshots)
        .groupBy(*TRIP_KEY, "local_s", "duration_min")
        .agg(F.min("pricing_plan_id").alias("plan_id"))
        .withColumn("local_us", F.col("local_s") * clock.MICROS_PER_S)
    )
    joined = asof_join_versions(
        departures,
        versions.select("plan_id", "local_us", "fetched_at"),
        key="plan_id",
        time="local_us",
        width=clock.DAY_S * clock.MICROS_PER_S,
    ).withColumn("fetched_at", F.col("as_of.fetched_at"))

    version_key = ["plan_id", "fetched_at"]
    charges = add_tier_charges(
        joined.join(build_plan_tiers(versions, version_key), version_key, "left")
    )
    return sum_tier_charges(charges, [*TRIP_KEY, "local_s", *version_key]).selectExpr(
        *TRIP_KEY,
        "plan_id AS pricing_plan_id",
        "fetched_at AS plan_fetched_at",
        "if(fetched_at IS NULL, NULL, fare_pln) AS fare_pln",
    )


def simulate_revenue_by_plan(trips: DataFrame, tiers: DataFrame) -> DataFrame:
    """Simulate revenue per plan and hour of day, assuming all trips are priced under that plan.

    A plan's fare depends only on duration, so trips are pre-aggregated by hour and duration. The
    tiers are joined to that histogram, whose size does not scale with the number of trips.
    """
    duration_counts = trips.groupBy(
        F.hour("departed_at").cast("long").alias("hour_of_day"), "duration_min"
    ).agg(F.count("*").alias("rides"))
    hourly_tiers = tiers.selectExpr("*", "explode(sequence(0L, 23L)) AS hour_of_day")
    charges = add_tier_charges(duration_counts.join(hourly_tiers, "hour_of_day"))
    return (
        sum_tier_charges(charges, ["plan_id", "hour_of_day", "duration_min", "rides"])
        .groupBy("plan_id", "hour_of_day")
        .agg(
            F.sum("rides").alias("rides"),
            F.expr("sum(rides * fare_pln) AS revenue_pln"),
            F.max("fare_pln").alias("max_fare_pln"),
        )
    )
