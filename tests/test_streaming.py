"""Test that streaming results match batch results across micro-batches, restarts and replays."""

import json
import time
from dataclasses import replace
from pathlib import Path

import pytest

from fleetlens.incremental.latest import LatestVehicleState
from fleetlens.plans.run import Run
from fleetlens.sources import feeds, folders
from fleetlens.sources.inputs import stream_input
from fleetlens.streaming.alerts import EmptyStationAlerts
from fleetlens.streaming.bronze import SnapshotStream
from fleetlens.streaming.observations import TimelyObservations
from fleetlens.streaming.runner import await_all, stream_into
from fleetlens.streaming.trips import LiveTrips
from tests.builders import NOON, at, input_frame, report, write_input
from tests.compare import collect_sorted_rows
from tests.stops import stopped_at_commit

SOURCES = {
    "stream_vehicle_snapshots": "feed_payloads",
    "stream_station_snapshots": "feed_payloads",
    "stream_dedupe_observations": "vehicle_reports",
    "stream_station_utilization_hourly": "station_reports",
    "stream_fleet_health_hourly": "vehicle_reports",
    "stream_vehicle_trips": "vehicle_reports",
    "stream_latest_vehicle_state": "vehicle_reports",
    "stream_dry_station_alerts": "station_reports",
    "stream_low_battery_by_station": "vehicle_reports",
}


def uncommit_last_batch(root: Path) -> None:
    """Delete each stream's last checkpoint commit to simulate a crash between write and commit."""
    for commits_dir in root.rglob("commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_malformed_file_is_quarantined_without_failing_stream(spark, tmp_path):
    day_dir = tmp_path / "raw/free_bike_status/2025-10-22"
    day_dir.mkdir(parents=True)
    valid_json = json.dumps(
        {"data": {"bikes": [{"bike_id": "v", "last_reported": NOON}]}}
    )
    # The second file is deliberately truncated.
    for second, payload in enumerate([valid_json, valid_json[:-3], valid_json]):
        (day_dir / f"free_bike_status_20251022T10000{second}.json").write_text(payload)
        documents = folders.stream_feed(
            spark, str(tmp_path / "raw"), feeds.VEHICLE_STATUS
        )
        stream = SnapshotStream(documents, feeds.VEHICLE_STATUS, str(tmp_path / "out"))
        await_all(*stream.start())
    assert collect_sorted_rows(stream.read(), "vehicle_id") == [("v",), ("v",)]
    assert collect_sorted_rows(stream.read_unreadable(), "payload") == [
        (valid_json[:-3],)
    ]
    assert (tmp_path / "out/bronze/dt=2025-10-22").is_dir()


def test_observation_at_max_allowed_delay_is_retained(spark, tmp_path):
    for offsets in ([3_600, 3_601], [3_600], [-3_600, -3_601, 3_600]):
        reports = [report(seconds, 0, fetched_at=at(NOON)) for seconds in offsets]
        write_input(tmp_path, "vehicle_reports", reports)
        table = TimelyObservations(spark, str(tmp_path / "out"))
        await_all(
            stream_into(table, stream_input(spark, str(tmp_path), "vehicle_reports"))
        )
    assert collect_sorted_rows(table.read(), "reported_at_utc") == [
        (at(NOON - 3_600),),
        (at(NOON + 3_600),),
    ]
    assert collect_sorted_rows(table.read_set_aside(), "last_reported") == [
        (NOON - 3_601,),
        (NOON + 3_601,),
    ]


def test_alerts_are_stored_as_windows_close(spark, tmp_path):
    empty_station = {"station_id": "s", "is_renting": True, "num_bikes_available": 0}
    polls = [
        {**empty_station, "fetched_at": at(NOON + second)}
        for second in (0, 60, 4_000, 4_060)
    ]
    write_input(tmp_path, "station_reports", polls)
    alerts = EmptyStationAlerts(
        spark, str(tmp_path / "out"), length="1 hour", slide="1 hour"
    )
    await_all(
        stream_into(alerts, stream_input(spark, str(tmp_path), "station_reports"))
    )
    assert collect_sorted_rows(alerts.read_closed(), "window_start") == [(at(NOON),)]
    assert collect_sorted_rows(alerts.read(), "window_start") == [
        (at(NOON),),
        (at(NOON + 3_600),),
    ]

    late_polls = [{**poll, "station_id": "lagging"} for poll in polls[:2]]
    non_empty_poll = {**polls[0], "num_bikes_available": 1}
    write_input(tmp_path, "station_reports", [*late_polls, non_empty_poll])
    await_all(
        stream_into(alerts, stream_input(spark, str(tmp_path), "station_reports"))
    )
    assert collect_sorted_rows(alerts.read_closed(), "station_id", "window_start") == [
        ("lagging", at(NOON))
    ]


@pytest.mark.parametrize(("lateness_s", "rides", "late"), [(0, 0, 2), (7_200, 1, 0)])
def test_late_reports_are_quarantined_only_beyond_threshold(
    spark, tmp_path, lateness_s, rides, late
):
    live_trips = LiveTrips(spark, str(tmp_path), lateness_s=lateness_s)
    batches = [[report(3_600, 0, bike_id="ahead")], [report(0, 0), report(60, 200)]]
    for batch_id, reports in enumerate(batches):
        live_trips.apply_load(
            str(batch_id), input_frame(spark, "vehicle_reports", reports)
        )
    live_trips.finish()
    assert (live_trips.read().count(), live_trips.read_late().count()) == (rides, late)
    assert live_trips.rows_left_out() == {"untimely": 0, "late": late}


def write_vehicle_files(root: Path, *vehicle_ids: str) -> None:
    """Write one vehicle status JSON file per vehicle under the raw feed directory."""
    day_dir = root / "free_bike_status/2025-10-22"
    day_dir.mkdir(parents=True, exist_ok=True)
    for vehicle_id in vehicle_ids:
        bikes = [{"bike_id": vehicle_id, "last_reported": NOON}]
        (day_dir / f"{vehicle_id}.json").write_text(
            json.dumps({"data": {"bikes": bikes}})
        )


def test_running_file_stream_ingests_new_files_and_skips_deleted_files(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    output_dir = str(tmp_path / "out")
    write_vehicle_files(raw_dir, "early", "removed")
    watcher = Run(spark, str(raw_dir)).watcher
    stream = SnapshotStream(
        watcher.documents(feeds.VEHICLE_STATUS, output_dir),
        feeds.VEHICLE_STATUS,
        output_dir,
    )
    next(raw_dir.rglob("removed.json")).unlink()
    queries = [*stream.start("1 second"), *watcher.start("1 second")]
    try:
        for expected_count, vehicle_id in enumerate(["later", "latest"], 2):
            write_vehicle_files(raw_dir, vehicle_id)
            deadline = time.monotonic() + 60
            while (
                stream.read().count() < expected_count and time.monotonic() < deadline
            ):
                time.sleep(0.2)
    finally:
        for query in queries:
            query.stop()
    assert collect_sorted_rows(stream.read(), "vehicle_id") == [
        ("early",),
        ("later",),
        ("latest",),
    ]


def test_live_trips_stores_completed_rides_across_batch_failures(spark, tmp_path):
    batches = [
        ([report(0, 0), report(60, 200), report(60, 0, bike_id=None)], []),
        ([report(1_000, 2_000), report(100, 9_000, fetched_at=at(NOON + 1_005))], []),
        ([report(1_060, 2_001), report(900, 1_800, fetched_at=at(NOON + 1_065))], []),
        ([report(1_700, 3_001), report(30, 9_000)], [2_000]),
    ]
    live_trips = LiveTrips(spark, str(tmp_path), lateness_s=0)

    def read_stored_distances() -> list[int]:
        return [
            round(distance_m)
            for (distance_m,) in collect_sorted_rows(live_trips.read(), "distance_m")
        ]

    for batch_id, (reports, expected_distances) in enumerate(batches):
        batch_df = input_frame(spark, "vehicle_reports", reports)
        with stopped_at_commit(4 - batch_id):
            live_trips.apply_load(str(batch_id), batch_df)
        live_trips.apply_load(str(batch_id), batch_df)
        assert read_stored_distances() == expected_distances
    live_trips.finish()
    assert read_stored_distances() == [1_000, 2_000]
    assert live_trips.rows_left_out() == {"untimely": 2, "late": 1}


def test_stream_with_processing_time_trigger_stays_active(spark, tmp_path):
    write_input(tmp_path, "vehicle_reports", [report(60, 0)])
    table = LatestVehicleState(spark, str(tmp_path / "out"))
    query = stream_into(
        table, Run(spark, str(tmp_path)).stream("vehicle_reports"), "1 second"
    )
    try:
        query.processAllAvailable()
        write_input(
            tmp_path, "vehicle_reports", [report(0, 0), report(0, 0, bike_id="w")]
        )
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    latest_rows = collect_sorted_rows(table.read(), "vehicle_id", "reported_at_utc")
    assert latest_rows == [("v", at(NOON + 60)), ("w", at(NOON))]
