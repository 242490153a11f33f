"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import trips
from fleetlens.operators.snapshots import vehicle_snapshots
from fleetlens.operators.timeline import SLICE
from fleetlens.plans.run import Run
from fleetlens.session import temporary_conf
from fleetlens.sources import feeds
from fleetlens.sources.documents import flatten_entries, parse_documents
from tests.compare import get_physical_plan


@pytest.fixture
def run(spark, sample_dir) -> Run:
    return Run(spark, sample_dir)


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall("ReadSchema: (.*)", plan)
    ]


def test_trips_use_one_pruned_scan_and_three_shuffles(run):
    plan = get_physical_plan(run.trips)
    assert get_scanned_columns(plan) == [
        {"bike_id", "last_reported", *trips.OBSERVATION_COLUMNS}
    ]
    assert count_shuffles(plan) == 3
    assert "Join" not in plan


def test_pricing_scans_and_deduplicates_reports_once(run):
    plan = get_physical_plan(run.enriched_trips)
    assert sum("bike_id" in columns for columns in get_scanned_columns(plan)) == 1
    [dedup_partitioning] = re.findall(
        r"hashpartitioning\(.*(?:plans|pricing_plan_id)#.*", plan
    )
    assert all(column in dedup_partitioning for column in trips.OBSERVATION_COLUMNS)


def test_station_mart_uses_one_pruned_scan_and_one_shuffle(run):
    plan = get_physical_plan(run.utilization)
    required_columns = {
        "station_id",
        "last_reported",
        "num_bikes_available",
        "is_renting",
    }
    assert get_scanned_columns(plan) == [required_columns]
    assert count_shuffles(plan) == 1


def test_snapping_and_pricing_prune_unused_listing_columns(run):
    scanned_columns = get_scanned_columns(
        get_physical_plan(run.flows_hourly) + get_physical_plan(run.enriched_trips)
    )
    assert not set.union(*scanned_columns) & {"name", "description", "vehicle_capacity"}


def test_feed_filter_is_pushed_down_and_documents_are_parsed_once(run):
    feed = feeds.VEHICLE_STATUS
    plan = get_physical_plan(
        flatten_entries(parse_documents(run.documents(feed), feed))
    )
    assert "EqualTo(feed,free_bike_status)" in plan
    assert plan.count("from_json(StructField(values") == 1


@pytest.mark.parametrize("frame", ["enriched_trips", "departures", "flows_hourly"])
def test_codegen_methods_stay_within_jit_size_limit(spark, run, capsys, frame):
    """The JVM does not JIT-compile methods over 8,000 bytes, so they run many times slower."""
    with temporary_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        getattr(run, frame).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= 8_000


def test_skewed_vehicle_key_is_split_across_many_slices(run):
    skewed_snapshots = vehicle_snapshots(
        run.table("vehicle_reports").withColumn("bike_id", F.lit("v"))
    )
    tracks = trips.build_vehicle_tracks(trips.select_observations(skewed_snapshots))
    slice_sizes = [row["count"] for row in tracks.rows.groupBy(SLICE).count().collect()]
    assert max(slice_sizes) < sum(slice_sizes) / 20
