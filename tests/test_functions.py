"""Tests for column expression helpers."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from fleetlens.functions import clock
from fleetlens.functions.geo import haversine_m
from fleetlens.functions.json_text import with_parsed_json
from fleetlens.functions.nested import total, format_type_counts
from tests.builders import frame
from tests.compare import collect_records, parse_utc


def evaluate(spark, ddl, rows, expression) -> list:
    result_df = frame(spark, ddl, rows).select(expression.alias("value"))
    return [row["value"] for row in collect_records(result_df)]


def test_local_time_handles_dst_transitions(spark):
    expected = {
        1711846740: datetime(2024, 3, 31, 1, 59),
        1711846800: datetime(2024, 3, 31, 3, 0),
        1729989000: datetime(2024, 10, 27, 2, 30),
        1729992600: datetime(2024, 10, 27, 2, 30),
        # This local time does not exist in the session time zone (DST gap).
        1710034200: datetime(2024, 3, 10, 2, 30),
        -3601: datetime(1969, 12, 31, 23, 59, 59),
        2**63 - 1: None,
        None: None,
    }
    local_time = clock.seconds_to_timestamp_ntz(
        clock.to_local_seconds(clock.instant("s"), "Europe/Warsaw")
    )
    assert evaluate(spark, "s bigint", [(s,) for s in expected], local_time) == list(
        expected.values()
    )


def test_dates_and_hours_round_down_before_unix_epoch(spark):
    rows = [(-1,), (0,), (86_399,)]
    expected_dates = [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 1)]
    assert (
        evaluate(spark, "s bigint", rows, clock.seconds_to_date("s")) == expected_dates
    )
    assert evaluate(spark, "s bigint", rows, clock.floor_to_multiple("s", 3_600)) == [
        -3_600,
        0,
        82_800,
    ]


def test_counts_minute_boundaries_crossed(spark):
    rows = [(59, 60), (0, 59), (-1, 0), (30, 150)]
    assert evaluate(
        spark, "a int, b int", rows, clock.count_minute_boundaries("a", "b")
    ) == [1, 0, 1, 2]


def test_formats_and_parses_utc_timestamps_at_second_precision(spark):
    rows = [(parse_utc("2025-10-22T00:04:05.999"),)]
    formatted = clock.format_utc_timestamp("t")
    assert evaluate(spark, "t timestamp", rows, formatted) == ["20251022T000405"]
    parsed = clock.parse_utc_timestamp(formatted)
    assert evaluate(spark, "t timestamp", rows, parsed) == [
        parse_utc("2025-10-22T00:04:05")
    ]


def test_haversine_handles_extreme_and_invalid_coordinates(spark):
    half_circumference_m = math.pi * 6_371_000
    expected = {
        (0, 0, 0, 1): half_circumference_m / 180,
        (0, 179.5, 0, -179.5): half_circumference_m / 180,
        (89, 0, 89, 180): half_circumference_m / 90,
        (12.3, 45.6, -12.3, -134.4): half_circumference_m,
        (1, 2, 1, 2): 0,
        (None, 2, 1, 2): None,
        (1, math.nan, 1, 2): None,
        (1, 2, math.inf, 2): None,
    }
    ddl = "a double, b double, c double, d double"
    distances = evaluate(spark, ddl, expected, haversine_m("a", "b", "c", "d"))
    assert distances == pytest.approx(list(expected.values()))


def test_total_skips_nulls(spark):
    rows = [(None,), ([],), ([None],), ([1, None, 2],), ([2**63 - 1, 1],)]
    assert evaluate(spark, "a array<bigint>", rows, total(F.col("a"))) == [
        0,
        0,
        0,
        3,
        None,
    ]


def test_format_type_counts_renders_null_fields_as_empty_strings(spark):
    ddl = "a array<struct<vehicle_type_id: string, count: bigint>>"
    rows = [(None,), ([],), ([("a", 2), ("b", None), (None, 1), None],)]
    assert evaluate(spark, ddl, rows, format_type_counts("a")) == [
        None,
        "",
        "a:2,b:,:1,:",
    ]


def test_parses_only_well_formed_json_objects(spark):
    # The malformed JSON strings are intentional.
    expected = {
        ' {"b": 2, "new": [{}], "a": 1} ': {"a": 1, "b": 2},
        '{"a": "wrongly typed", "b": 2}': {"a": None, "b": 2},
        "{}": {"a": None, "b": None},
        '{"a": 1, "b": 2': None,
        '{"a": 1} trailing': None,
        '{"a": 1}{"a": 2}': None,
        '{"a": 1},{"a": 2}': None,
        '{"a": 1}]}': None,
        '{"a": tru, "b": 2}': None,
        '{"a": 1,}': None,
        '{"a": NaN}': None,
        "{'a': 1}": None,
        '[{"a": 1}]': None,
        "null": None,
        "": None,
        None: None,
    }
    input_df = frame(spark, "text string", [(text,) for text in expected])
    parsed_df = with_parsed_json(
        input_df, F.col("text"), "struct<a: int, b: int>", "value"
    )
    assert {row["text"]: row["value"] for row in collect_records(parsed_df)} == expected
