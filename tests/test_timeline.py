"""Test sliced timelines, runs and as-of joins against naive per-key implementations."""

import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlens.operators.asof import asof_join_readings, asof_join_versions
from fleetlens.operators.measures import Measure
from fleetlens.operators.runs import RunRule, collapse_runs, first_known, last_known
from fleetlens.operators.timeline import SLICE, Timeline, cumulative_frame
from tests.builders import frame
from tests.compare import assert_results_equal, get_physical_plan, collect_sorted_rows

DDL = "key string, t bigint, state int, value int"


def generate_random_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            key,
            t,
            rng.choice([0, 0, 0, 1]) if key != "steady" else 0,
            rng.choice([None, 1, 2, 3]),
        )
        for key, count in [("busy", 300), ("steady", 60), (None, 40), ("once", 1)]
        for t in sorted(rng.sample(range(-200, 400), count))
    ]


def build_sliced_timeline(df, width: int | None) -> Timeline:
    if width is None:
        return Timeline.by_range(df, ["key"], ["t"])
    return Timeline.by_value(df, ["key"], ["t"], width)


@pytest.mark.parametrize("width", [1, 7, 1_000, None])
def test_walk_matches_window_partitioned_by_key(spark, width):
    df = frame(spark, DDL, generate_random_rows(1))
    state_changed = F.expr("if(state = prev_state, 0, 1)")
    actual_df = build_sliced_timeline(df, width).walk(
        previous=["state", "value"],
        following=["value"],
        running={"changes": state_changed},
    )
    window = Window.partitionBy("key").orderBy("t")
    expected_df = df.withColumns(
        {
            "prev_state": F.lag("state").over(window),
            "prev_value": F.lag("value").over(window),
            "next_value": F.lead("value").over(window),
        }
    ).withColumn("changes", F.sum(state_changed).over(cumulative_frame(window)))
    assert_results_equal(actual_df, expected_df)


@pytest.mark.parametrize("min_rows", [1, 2])
@pytest.mark.parametrize("width", [1, 7, 1_000])
def test_collapse_runs_matches_sequential_scan(spark, width, min_rows):
    rows = generate_random_rows(2)
    rule = RunRule(
        compared=["state"],
        breaks=F.expr("state != prev_state"),
        measures={
            "start": Measure(F.col("t"), F.min),
            "rows": Measure(F.lit(1), F.sum),
            "first": Measure(F.col("value"), first_known),
            "last": Measure(F.col("value"), last_known),
        },
        keep=F.col("rows") >= min_rows,
        keep_single_rows=min_rows == 1,
    )
    expected_rows = []
    for (key, _), run in groupby(rows, key=lambda row: (row[0], row[2])):
        run = list(run)
        non_null_values = [row[3] for row in run if row[3] is not None] or [None]
        if len(run) >= min_rows:
            expected_rows.append(
                (key, run[0][1], len(run), non_null_values[0], non_null_values[-1])
            )
    assert_results_equal(
        collapse_runs(build_sliced_timeline(frame(spark, DDL, rows), width), rule),
        frame(
            spark,
            "key string, start bigint, rows bigint, first int, last int",
            expected_rows,
        ),
    )


@pytest.mark.parametrize(("key", "t"), [("frozen", 1_761_127_205), (None, 0)])
def test_identical_timestamps_do_not_create_oversized_slice(spark, key, t):
    skewed_rows = [(key, t, 0, value) for value in range(3_000)]
    df = frame(
        spark, DDL, skewed_rows * 2 + [(key, t - 3_600, 0, 0), (key, t + 3_600, 0, 0)]
    )
    timeline = Timeline.of_distinct(df, ["key"], ["t", "value"], max_slice_rows=500)
    slice_ids = [
        row[-1] for row in collect_sorted_rows(timeline.rows, "t", "value", SLICE)
    ]
    assert len(slice_ids) == 3_002
    assert slice_ids == sorted(slice_ids)
    assert max(len(list(group)) for _, group in groupby(slice_ids)) <= 500


def test_duplicate_rows_do_not_trigger_slice_splitting(spark):
    df = frame(spark, DDL, [("copied", 0, 0, 0)] * 3_000)
    timeline = Timeline.of_distinct(df, ["key"], ["t", "value"], max_slice_rows=500)
    assert "Union" not in get_physical_plan(timeline.rows)


@pytest.mark.parametrize("max_age", [0, 9, None])
def test_asof_joins_match_brute_force_search(spark, max_age):
    history_rows = [row for row in generate_random_rows(3) if row[0] is not None]
    keys = ["busy", "steady", "once", "unknown", None]
    events = [(key, t) for key in keys for t in range(-250, 600, 3)]
    join_inputs = frame(spark, "key string, t bigint", events), frame(
        spark, DDL, history_rows
    )
    if max_age is None:
        joined_df = asof_join_versions(*join_inputs, "key", "t", width=16)
    else:
        joined_df = asof_join_readings(*join_inputs, "key", "t", max_age)

    def find_asof_timestamp(key: str, t: int) -> int | None:
        candidates = [row[1] for row in history_rows if row[0] == key and row[1] <= t]
        return max(
            (ts for ts in candidates if max_age is None or t - ts <= max_age),
            default=None,
        )

    expected_rows = [(key, t, find_asof_timestamp(key, t)) for key, t in events]
    assert_results_equal(
        joined_df.selectExpr("key", "t", "as_of.t AS matched"),
        frame(spark, "key string, t bigint, matched bigint", expected_rows),
    )
