"""Test full and incremental warehouse builds from raw documents, and their validation."""

import json
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from fleetlens.incremental.warehouse import LiveWarehouse
from fleetlens.plans.catalog import build_expected_sql
from fleetlens.plans.monitoring.jobs import warehouse_quality_checks
from fleetlens.plans.run import Run
from fleetlens.plans.warehouse import jobs
from fleetlens.settings import DEFAULTS
from fleetlens.sources import feeds, parquet
from fleetlens.sources.warehouse import TABLES, Warehouse
from tests.builders import HOME, NOON, at, offset, report, tiers, write_input
from tests.compare import (
    assert_results_equal,
    get_physical_plan,
    collect_sorted_rows,
    run_duckdb,
)
from tests.stops import stopped_at_commit

# Source feed for each flat input table, and the DuckDB types of the nested fields.
FLAT_TABLES = {
    "vehicle_reports": feeds.VEHICLE_STATUS,
    "station_reports": feeds.STATION_STATUS,
    "station_listings": feeds.STATION_INFORMATION,
    "plan_listings": feeds.PRICING_PLANS,
}
NESTED_TYPES = {
    "vehicle_types_available": "STRUCT(vehicle_type_id VARCHAR, count BIGINT)[]",
    "vehicle_capacity": "MAP(VARCHAR, BIGINT)",
    "per_min_pricing": 'STRUCT("start" BIGINT, "interval" BIGINT, rate DOUBLE)[]',
}


@pytest.fixture(scope="module")
def flattened_dir(messy_dir, tmp_path_factory) -> Path:
    """Flatten the messy documents into Parquet tables so the jobs' SQL can query them."""
    output_dir = tmp_path_factory.mktemp("flattened")
    for table, feed in FLAT_TABLES.items():
        select_list = ", ".join(
            (
                f"(entry -> '{name}')::{NESTED_TYPES[name]} AS {name}"
                if name in NESTED_TYPES
                else f"(entry ->> '{name}')::{dtype} AS {name}"
            )
            for name, dtype in feed.fields.items()
        )
        sql = f"""
            SELECT {select_list}, fetched_at, entry_pos,
                printf('%020d-%09d', epoch_us(fetched_at), fetch_id) AS filename
            FROM ({build_expected_sql("readable_entries")})
            WHERE feed = '{feed.name}'
        """
        pq.write_table(run_duckdb(sql, messy_dir), output_dir / f"{table}.parquet")
    (output_dir / "feed_payloads.parquet").symlink_to(
        f"{messy_dir}/feed_payloads.parquet"
    )
    return output_dir


@pytest.fixture(scope="module")
def rebuilt(spark, sample_dir, messy_dir, tmp_path_factory):
    """Rebuild an existing warehouse from the messy documents and return it with its counts."""
    settings = replace(DEFAULTS, output_root=str(tmp_path_factory.mktemp("warehouse")))
    jobs.build_warehouse(spark, sample_dir, settings)
    counts = collect_sorted_rows(jobs.build_warehouse(spark, messy_dir, settings))
    return Warehouse(spark, settings.output_root), counts


def test_date_filter_prunes_partitions(rebuilt):
    warehouse, _ = rebuilt
    single_day_df = warehouse.query_catalog(
        "SELECT * FROM fct_vehicle_snapshots WHERE dt = '2025-10-22'"
    )
    assert "PartitionFilters: [isnotnull(dt" in get_physical_plan(single_day_df)


def test_out_of_order_interrupted_and_replayed_loads_match_rebuild(
    spark, rebuilt, messy_dir, tmp_path
):
    payloads_df = Run(spark, messy_dir).table("feed_payloads")

    def load_batch(batch_id: int) -> None:
        batch_df = payloads_df.filter(F.pmod(F.xxhash64("fetch_id"), 2) == batch_id)
        LiveWarehouse(spark, str(tmp_path)).apply_load(str(batch_id), batch_df)

    load_batch(0)
    with stopped_at_commit(7):
        load_batch(1)
    for batch_id in (1, 0):
        load_batch(batch_id)
    live_warehouse = LiveWarehouse(spark, str(tmp_path))
    for table in TABLES:
        table_dfs = live_warehouse.read_table(table), rebuilt[0].read_table(table)
        json_columns = {
            name: F.to_json(name) for name, dtype in table_dfs[0].dtypes if "<" in dtype
        }
        assert_results_equal(*(df.withColumns(json_columns) for df in table_dfs))


def test_new_listing_files_update_historical_rides(spark, tmp_path):
    def write_feed_file(feed: feeds.Feed, day: int, *entries: dict) -> None:
        path = (
            tmp_path
            / f"raw/{feed.folder}/2025-10-{day}/{feed.name}_202510{day}T100000.json"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(json.dumps({"data": {feed.array: entries}}, default=str))

    def refresh_with_listings(
        day: int, price: float, north_m: float
    ) -> tuple[float, float]:
        plan = {
            "plan_id": "basic",
            "price": price,
            "per_min_pricing": tiers((0, 1, 0.0)),
        }
        station_coords = {"from": HOME, "to": offset(HOME, north_m, 0)}
        write_feed_file(feeds.PRICING_PLANS, day, plan)
        listings = (
            {"station_id": s, "lat": lat, "lon": lon}
            for s, (lat, lon) in station_coords.items()
        )
        write_feed_file(feeds.STATION_INFORMATION, day, *listings)
        settings = replace(DEFAULTS, output_root=str(tmp_path / "out"))
        result_df = jobs.refresh_warehouse(spark, str(tmp_path / "raw"), settings)
        totals = dict(collect_sorted_rows(result_df, "table_name", "control_total"))
        return totals["mart_trips_enriched"], totals["mart_station_od_flows_hourly"]

    write_feed_file(feeds.VEHICLE_STATUS, 22, report(0, 0), report(240, 1_000))
    assert refresh_with_listings(22, price=1.0, north_m=5_000) == (1.0, 0)
    assert refresh_with_listings(25, price=2.0, north_m=1_000) == (2.0, 1)


def test_job_cannot_overwrite_source_warehouse():
    with pytest.raises(ValueError, match="cannot write"):
        replace(
            DEFAULTS, warehouse_root="s3a://lake/fleet", output_root="s3a://lake/fleet/"
        )


@pytest.mark.parametrize("readable", [0, 1])
def test_unreadable_documents_are_counted(spark, tmp_path, readable):
    # The first three payloads are deliberately malformed; None represents a failed download.
    payloads = ["", '{"data": {"bikes": [{}', '{"error": 1}', None]
    payloads += ['{"data": {"bikes": [{"lat": "wrongly typed"}]}}'] * readable
    common_fields = {"area_id": "a", "feed": "free_bike_status", "fetched_at": at(NOON)}
    rows = [
        {"fetch_id": n, "payload": payload, **common_fields}
        for n, payload in enumerate(payloads)
    ]
    write_input(tmp_path, "feed_payloads", rows)
    build = Run(spark, str(tmp_path)).build
    assert build.bronze_vehicle_status().count() == readable
    assert build.counts == {
        "bronze_vehicle_status": {"documents": 3 + readable, "unreadable": 3}
    }
