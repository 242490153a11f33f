"""Tests for the payload archive, the raw folder tree and schema drift."""

import json
import uuid
from datetime import date
from pathlib import Path

import pytest

from fleetlens.operators.drift import merge_by_field_name
from fleetlens.operators.listings import current_stations
from fleetlens.operators.zones import get_current_zones, join_points_to_zones
from fleetlens.sources import feeds, folders
from fleetlens.sources.documents import count_entries
from fleetlens.sources.flat_tables import build_flat_table
from fleetlens.sources.inputs import read_input
from tests.builders import NOON, at, frame, input_frame
from tests.compare import assert_results_equal, collect_records, collect_sorted_rows
from tests.traffic import task_results


def build_payloads_df(spark, *payloads: str | None, feed: str = "station_status"):
    source = {"area_id": "a", "feed": feed}
    rows = [
        {"fetch_id": n, "fetched_at": at(NOON + n * 40_000), "payload": text, **source}
        for n, text in enumerate(payloads)
    ]
    return input_frame(spark, "feed_payloads", rows)


def write_documents(
    root: Path, rel_path: str, array_field: str, *documents: list[dict]
) -> None:
    (root / rel_path).parent.mkdir(parents=True, exist_ok=True)
    (root / rel_path).write_text(
        "\n".join(json.dumps({"data": {array_field: d}}) for d in documents)
    )


@pytest.fixture(scope="module")
def messy_tree(spark, messy_dir, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("raw") / "a tree")
    folders.write_folders(read_input(spark, messy_dir, "feed_payloads"), root)
    return root


def test_write_folders_is_idempotent(spark, tmp_path):
    payloads = build_payloads_df(
        spark, '{"data":\r\n {"stations": [{}, {}]}}', "", None
    )
    assert [folders.write_folders(payloads, str(tmp_path)) for _ in range(2)] == [2, 2]
    assert sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.rglob("*.*")
    ) == [
        "a/station_status/2025-10-22/station_status_20251022T100000.json",
        "a/station_status/2025-10-22/station_status_20251022T210640.json",
    ]
    inventory = folders.build_folder_inventory(spark, str(tmp_path))
    assert collect_sorted_rows(inventory) == [
        ("a", "station_status", date(2025, 10, 22), 1, 2)
    ]


def test_backfilling_earlier_payload_creates_no_duplicates(spark, tmp_path):
    payloads = build_payloads_df(spark, *['{"data": {"stations": []}}'] * 3).selectExpr(
        "* EXCEPT (fetched_at)",
        f"timestamp_seconds({NOON} + 60 * fetch_id) AS fetched_at",
    )
    for batch in (payloads.filter("fetch_id > 0"), payloads):
        folders.write_folders(batch, str(tmp_path))
    scanned = folders.scan_feed(spark, str(tmp_path), feeds.STATION_STATUS)
    assert collect_sorted_rows(scanned, "fetched_at") == collect_sorted_rows(
        payloads, "fetched_at"
    )


def test_scan_supports_multiline_json(spark, tmp_path):
    document = {"data": {"stations": [{}, {}]}}
    indented = json.dumps(document, indent=2)
    # The last two files contain intentionally truncated JSON.
    texts = [
        indented,
        json.dumps(document, indent=0),
        indented[:-9],
        "{\n" + json.dumps(document),
    ]
    (tmp_path / "station_status").mkdir()
    for index, text in enumerate(texts):
        (tmp_path / f"station_status/{index}.json").write_text(text)
    scanned = folders.scan_feed(spark, str(tmp_path), feeds.STATION_STATUS)
    counts = collect_sorted_rows(
        count_entries(scanned, feeds.STATION_STATUS), "path", "entry_count"
    )
    assert [entry_count for _, entry_count in counts] == [2, 2, None, 2, None]


@pytest.fixture(scope="module")
def crowded_tree(tmp_path_factory) -> str:
    """Create a raw folder tree with 40 areas, 100 files per area and one station per file."""
    root = tmp_path_factory.mktemp("crowded")
    for index in range(4_000):
        rel_path = f"area{index % 40}/station_status/2025-10-22/{index}.json"
        write_documents(
            root,
            rel_path,
            "stations",
            [{"station_id": str(index), "last_reported": NOON}],
        )
    return str(root)


@pytest.fixture
def mounted(spark, tmp_path) -> str:
    """Mount the temporary folder with ViewFS and return a URI that only Spark can resolve."""
    mount_table = uuid.uuid4().hex
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./data"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    return f"viewfs://{mount_table}/data"


def test_inventory_does_not_collect_per_file_data_to_driver(spark, crowded_tree):
    with task_results(spark) as one_area_result_sizes:
        folders.build_folder_inventory(spark, f"{crowded_tree}/area0").collect()
    with task_results(spark) as all_areas_result_sizes:
        counts = collect_sorted_rows(
            folders.build_folder_inventory(spark, crowded_tree), "documents", "entries"
        )
    assert counts == [(100, 100)] * 40
    assert sum(all_areas_result_sizes) - sum(one_area_result_sizes) < 100 * 4_000


def test_scan_packs_many_files_into_each_partition(spark, crowded_tree):
    scanned = folders.scan_feed(spark, crowded_tree, feeds.STATION_STATUS)
    assert scanned.rdd.getNumPartitions() <= 4_000 / 200
    files = Path(crowded_tree).rglob("*.json")
    assert collect_sorted_rows(scanned, "path", "payload") == sorted(
        (f"file:{file}", file.read_text()) for file in files
    )


def test_file_uris_and_contents_match_spark_binary_file_source(spark, tmp_path):
    day_dir = tmp_path / "a tree/station_status/2025-10-22"
    day_dir.mkdir(parents=True)
    # The file contents are synthetic and intentionally invalid UTF-8.
    for name in (
        "plain",
        "a b+c",
        "100%",
        "%20",
        "ż\u00a0ó",
        "#?[1]{2}",
        "a=b&c;d,e'(f)~@!$",
    ):
        (day_dir / f"{name}.json").write_bytes(b"\xff\x00" + name.encode())
    actual = folders.read_feed_files(
        spark, str(tmp_path / "a tree"), feeds.STATION_STATUS
    )
    expected = spark.read.load(str(day_dir), "binaryFile")
    assert_results_equal(
        actual.selectExpr("uri", "hex(payload) AS content"),
        expected.selectExpr("_metadata.file_path AS uri", "hex(content) AS content"),
    )


def test_inventory_supports_hadoop_viewfs_paths(spark, tmp_path, mounted):
    write_documents(
        tmp_path, "a/station_status/2025-10-22/any.json", "stations", [{}], [{}, {}]
    )
    inventory = folders.build_folder_inventory(spark, mounted)
    assert collect_sorted_rows(inventory) == [
        ("a", "station_status", date(2025, 10, 22), 2, 3)
    ]


def test_documents_with_trailing_content_are_rejected(spark):
    valid_json = '{"data": {"stations": [{}]}}'
    # Each suffix is crafted to look like the remainder of an enclosing JSON wrapper.
    suffixes = [
        '],"x":[1',
        f'],"values":[{valid_json}',
        '],"complete":true}',
        f",{valid_json}",
        ",{}]}",
    ]
    payloads = build_payloads_df(
        spark, valid_json, *(valid_json + suffix for suffix in suffixes)
    )
    counts = collect_sorted_rows(
        count_entries(payloads, feeds.STATION_STATUS), "entry_count"
    )
    assert counts == [(1,)] + [(None,)] * len(suffixes)


def test_last_document_in_file_is_latest_version(spark, tmp_path):
    old = [{}, {"station_id": "s", "name": "old"}]
    new = [{"station_id": "s", "name": "new"}]
    rel_path = "static/2024-01-02/station_information_20240102T000000.json"
    write_documents(tmp_path, rel_path, "stations", old, new)
    documents = folders.scan_feed(spark, str(tmp_path), feeds.STATION_INFORMATION)
    stations = current_stations(build_flat_table(documents, "station_listings"))
    assert collect_sorted_rows(stations, "station_name") == [("new",), (None,)]


def test_non_object_array_elements_do_not_drop_other_entries(spark):
    documents = build_payloads_df(
        spark, '{"data": {"bikes": [{"bike_id": "x"}, 5, [{"a":1}], "t"]}}'
    )
    merged = merge_by_field_name(documents, feeds.VEHICLE_STATUS)
    expected = [("x", None), (None, "5"), (None, '[{"a":1}]'), (None, "t")]
    assert collect_sorted_rows(merged, "bike_id", "other_value") == expected


def test_scan_raises_on_missing_root(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        folders.scan_feed(spark, str(tmp_path / "mistyped"), feeds.VEHICLE_STATUS)


def test_multipolygon_zone_with_hole_preserves_geometry(spark):
    def build_square(west: int, south: int, side: int) -> list[list[int]]:
        east, north = west + side, south + side
        return [[west, south], [east, south], [east, north], [west, north]]

    feature = {
        "id": "z",
        "geometry": {
            "coordinates": [
                [build_square(0, 0, 6), build_square(2, 1, 2)],
                [build_square(9, 7, 3)],
            ]
        },
        "properties": {"name": "Park", "rules": [{"ride_allowed": False}]},
    }
    document = json.dumps(
        {"data": {"geofencing_zones": {"features": [feature, {"id": "bare"}]}}}
    )
    zone_listings = build_flat_table(
        build_payloads_df(spark, document, feed="geofencing_zones"), "zone_listings"
    )
    assert collect_sorted_rows(zone_listings, "zone_id", "name", "ride_allowed") == [
        ("bare", None, None),
        ("z", "Park", False),
    ]

    cells = [(x, y) for x in range(-1, 13) for y in range(-1, 11)]
    points = frame(
        spark, "lon double, lat double", [(x + 0.5, y + 0.4) for x, y in cells]
    )
    inside = collect_sorted_rows(
        join_points_to_zones(points, get_current_zones(zone_listings), "lat", "lon"),
        "lon",
        "lat",
    )
    assert [(int(lon), int(lat)) for lon, lat in inside] == [
        (x, y)
        for x, y in cells
        if (0 <= x < 6 and 0 <= y < 6 and not (2 <= x < 4 and 1 <= y < 3))
        or (9 <= x < 12 and 7 <= y < 10)
    ]


def test_entries_with_schema_drift_are_merged_by_field_name(spark):
    entries = [
        {"station_id": "a", "lat": 1.5, "vehicle_capacity": {"x": 2}},
        {
            "lat": 2,
            "virtual": True,
            "links": {"web": "w"},
            "station_id": "b",
            "name": None,
        },
        None,
    ]
    documents = build_payloads_df(
        spark, *(json.dumps({"data": {"stations": [e]}}) for e in entries)
    )
    merged = merge_by_field_name(
        documents, feeds.STATION_INFORMATION, promote=["virtual"]
    )
    columns = (
        "station_id",
        "lat",
        "vehicle_capacity",
        "virtual",
        "extra_fields",
        "null_fields",
    )
    assert [
        tuple(row[name] for name in columns) for row in collect_records(merged)
    ] == [
        ("a", 1.5, [("x", 2)], None, [], []),
        (
            "b",
            2.0,
            None,
            "true",
            [("virtual", "true"), ("links", '{"web":"w"}')],
            ["name"],
        ),
        (None,) * 6,
    ]
