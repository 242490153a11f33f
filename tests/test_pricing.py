"""Tests for the billing rules, using hand-computed fares."""

from fleetlens.operators import listings, pricing, trips
from fleetlens.operators.snapshots import vehicle_snapshots
from tests.builders import input_frame, listing, report, tiers
from tests.compare import assert_results_equal, collect_sorted_rows

TWO_TIERS = tiers((20, 1, 0.49), (0, 1, 0.99))

# Case name -> (pricing tiers, trip minutes, expected fare). Every plan has an unlock price of 1.99.
CASES = {
    "minutes are inclusive": (tiers((0, 1, 0.99)), 4, 6.94),
    "first tier is full": (TWO_TIERS, 19, 21.79),
    "nothing at a tier's start": (TWO_TIERS, 20, 21.79),
    "then two minutes at once": (TWO_TIERS, 21, 22.77),
    "started intervals count": (tiers((0, 5, 2.0)), 5, 5.99),
    "interval 0 acts as 1": (tiers((0, 0, 0.99)), 4, 6.94),
    "null interval acts as 1": (tiers((0, None, 0.99)), 4, 6.94),
    "null rate and start are free": (tiers((0, 1, None), (None, 1, 5.0)), 4, 1.99),
    "of equal starts the last bills": (tiers((0, 2, 1.0), (0, 1, 9.0)), 3, 3.99),
    "unlock price only": (tiers((5, 1, 0.99)), 4, 1.99),
    "no tiers, no unlock price": ([], 4, 0.0),
}


def ride(
    vehicle_id: str | None, plan_id: str | None, minutes: int, start: int = 0
) -> list[dict]:
    return [
        report(start, 0, bike_id=vehicle_id, pricing_plan_id=plan_id),
        report(
            start + 60 * minutes, 1_000, bike_id=vehicle_id, pricing_plan_id="ignored"
        ),
    ]


def build_inputs(spark, reports: list[dict], plans: list[dict]):
    snapshots = vehicle_snapshots(input_frame(spark, "vehicle_reports", reports))
    return (
        trips.fct_vehicle_trips(snapshots),
        snapshots,
        input_frame(spark, "plan_listings", plans),
    )


def compute_fares(spark, reports: list[dict], plans: list[dict]) -> list[tuple]:
    trips_df, snapshots, plan_listings = build_inputs(spark, reports, plans)
    current_tiers = pricing.build_plan_tiers(listings.get_current_plans(plan_listings))
    mart = pricing.mart_trips_enriched(trips_df, snapshots, current_tiers)
    # Trips with plans already attached must get the same fares, even when slices are split.
    for slice_rows in (1, 1_000):
        trips_with_plans = pricing.build_trips_with_plans(
            snapshots, max_slice_rows=slice_rows
        )
        assert_results_equal(
            pricing.mart_trips_enriched(trips_with_plans, snapshots, current_tiers),
            mart,
        )
    return [
        (vehicle_id, round(fare, 6))
        for vehicle_id, fare in collect_sorted_rows(mart, "vehicle_id", "fare_pln")
    ]


def test_fares_follow_pricing_tiers(spark):
    reports = [
        row
        for name, (_, minutes, _) in CASES.items()
        for row in ride(name, name, minutes)
    ]
    plans = [
        listing(0, position, plan_id=name, price=1.99, per_min_pricing=plan_tiers)
        for position, (name, (plan_tiers, _, _)) in enumerate(CASES.items())
    ]
    assert dict(compute_fares(spark, reports, plans)) == {
        name: case[2] for name, case in CASES.items()
    }


def test_unknown_plan_or_null_vehicle_id_has_zero_fare(spark):
    plans = [listing(0, plan_id="a", price=1.0, per_min_pricing=tiers((0, 1, 1.0)))]
    reports = ride("other case", "A", 4) + ride("no plan", None, 4) + ride(None, "a", 4)
    assert compute_fares(spark, reports, plans) == [
        ("no plan", 0),
        ("other case", 0),
        (None, 0),
    ]


def test_multiple_departure_plans_duplicate_trip_and_sum_tier_charges(spark):
    plans = [
        listing(0, 0, plan_id="a", price=3.0, per_min_pricing=tiers((0, 1, 1.0))),
        listing(0, 1, plan_id="b", price=2.0, per_min_pricing=tiers((0, 1, 0.1))),
    ]
    reports = ride("v", "a", 4) * 2 + ride("v", "b", 4) + ride("v", None, 4)
    assert compute_fares(spark, reports, plans) == [("v", 2 + 5 + 0.5)] * 3


def test_fare_includes_plans_from_all_reports_at_departure_timestamp(spark):
    rates = {"a": 1.0, "disabled": 10.0, "apart": 100.0}
    plans = [
        listing(
            0, position, plan_id=name, price=0.0, per_min_pricing=tiers((0, 9, rate))
        )
        for position, (name, rate) in enumerate(rates.items())
    ]
    departure_reports = [
        report(0, 0, pricing_plan_id="apart", lon=14.9999),
        report(0, 500, pricing_plan_id="disabled", is_disabled=True),
    ]
    assert (
        compute_fares(spark, ride("v", "a", 4) + departure_reports, plans)
        == [("v", 111.0)] * 3
    )


def test_fares_use_latest_plan_version_unless_computed_as_of_departure(spark):
    zero_rate_tiers = tiers((0, 1, 0.0))
    plans = [
        listing(0, plan_id="a", price=1.0, per_min_pricing=zero_rate_tiers),
        listing(600.5, plan_id="a", price=2.0, per_min_pricing=zero_rate_tiers),
        listing(900, plan_id="b"),
    ]
    start_times = {"before": -1, "on time": 0, "just early": 600, "years later": 10**8}
    reports = [
        row for name, start in start_times.items() for row in ride(name, "a", 4, start)
    ]
    assert dict(compute_fares(spark, reports, plans)) == dict.fromkeys(start_times, 2.0)

    as_of_fares = pricing.compute_fares_as_of(*build_inputs(spark, reports, plans))
    expected = {"before": None, "on time": 1.0, "just early": 1.0, "years later": 2.0}
    assert dict(collect_sorted_rows(as_of_fares, "vehicle_id", "fare_pln")) == expected
