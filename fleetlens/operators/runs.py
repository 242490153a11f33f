"""Gaps and islands: collapse runs of consecutive rows into one row each.

Runs are first detected within each slice of a ``Timeline``. Only the first and last run of a
slice can cross a slice boundary, so only those are compared per key and merged. Runs of any
length are therefore aggregated in parallel, and the input rows are shuffled once.

The output flags boundary runs (``is_first``, ``is_last``) so they can be merged again. This allows
persisted days and streaming micro-batches to be combined without rescanning their input rows.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from fleetlens.functions.logic import holds
from fleetlens.operators.measures import Measure, build_agg_exprs
from fleetlens.operators.timeline import SLICE, Timeline, cumulative_frame


def first_known(name: str) -> Column:
    """Aggregate a measure to its earliest non-null value."""
    return F.expr(f"min_by({name}, if({name} IS NULL, NULL, _seq))")


def last_known(name: str) -> Column:
    """Aggregate a measure to its latest non-null value."""
    return F.expr(f"max_by({name}, if({name} IS NULL, NULL, _seq))")


@dataclass(frozen=True)
class RunRule:
    """Configuration for grouping rows into runs and aggregating them.

    Attributes:
        compared: The columns referenced by ``breaks``.
        breaks: True when a row starts a new run. Can reference the keys, the row's compared columns
            and those of the previous row as ``prev_<column>``. Null is treated as false.
        measures: The aggregations to compute, by output column name.
        keep: A filter on the measures. Complete runs that fail it are dropped early.
        keep_single_rows: If false, complete single-row runs are dropped before aggregation.
        bridge: A hook for measures that depend on the gap between two partial runs, such as path
            length. Takes the partial runs and a window partitioned by run; returns them updated.
    """

    compared: Sequence[str]
    breaks: Column
    measures: Mapping[str, Measure]
    keep: Column | None = None
    keep_single_rows: bool = True
    bridge: Callable[[DataFrame, WindowSpec], DataFrame] | None = None


def collapse_runs(timeline: Timeline, rule: RunRule) -> DataFrame:
    """Return the keys and measures of each run that satisfies ``rule.keep``."""
    runs = collapse_partial_runs(timeline, rule)
    filtered_runs = runs if rule.keep is None else runs.filter(rule.keep)
    return filtered_runs.select(*timeline.keys, *rule.measures)


def collapse_partial_runs(timeline: Timeline, rule: RunRule) -> DataFrame:
    """Aggregate the runs of a partial timeline so they can be merged with earlier or later data.

    Each key's first and last runs are flagged and always retained. Every run includes the compared
    columns of its first row, and those of its last row as ``last_<column>``.
    """
    df, partition_cols = timeline.lanes()
    window = Window.partitionBy(*partition_cols).orderBy(*timeline.sort_order)
    numbered = _number_runs(
        df, window, rule.breaks, {name: name for name in rule.compared}
    )
    if not rule.keep_single_rows:
        numbered = numbered.filter("NOT (_opens AND _next_opens IS TRUE AND _seq > 1)")
    parts = numbered.withColumns(
        {
            **{f"last_{name}": F.col(name) for name in rule.compared},
            **{name: measure.value for name, measure in rule.measures.items()},
        }
    )
    return merge_partial_runs(
        _combine_parts(parts, partition_cols, rule), timeline.keys, SLICE, rule
    )


def merge_partial_runs(
    runs: DataFrame, keys: Sequence[str], slice_col: str, rule: RunRule
) -> DataFrame:
    """Merge the boundary runs of consecutive slices into runs over the whole timeline.

    ``slice_col`` is a non-null column that orders the slices, such as their date.
    """
    # Boundary runs share one window partition per key (null _lane). Complete runs pass through in
    # one partition per slice, which limits skew and avoids evaluating the input twice.
    df = runs.withColumn("_lane", F.expr(f"if(is_first OR is_last, NULL, {slice_col})"))
    partition_cols = [*keys, "_lane"]
    window = Window.partitionBy(*partition_cols).orderBy(slice_col, "is_last")
    is_new_run = ~F.col("is_first") | rule.breaks
    parts = _number_runs(
        df, window, is_new_run, {name: f"last_{name}" for name in rule.compared}
    )
    return _combine_parts(parts, partition_cols, rule, has_ends="_lane IS NULL").drop(
        "_lane"
    )


def _number_runs(
    parts: DataFrame,
    window: WindowSpec,
    is_new_run: Column,
    lag_sources: Mapping[str, str],
) -> DataFrame:
    lag_cols = {
        f"prev_{name}": F.lag(source).over(window)
        for name, source in lag_sources.items()
    }
    return (
        parts.withColumns({"_seq": F.row_number().over(window), **lag_cols})
        .withColumn("_opens", F.expr("_seq = 1") | holds(is_new_run))
        .withColumns(
            {
                "_run": F.count_if("_opens").over(cumulative_frame(window)),
                "_next_opens": F.lead("_opens").over(window),
            }
        )
    )


def _combine_parts(
    parts: DataFrame,
    partition_cols: Sequence[str],
    rule: RunRule,
    has_ends: str = "true",
) -> DataFrame:
    if rule.bridge:
        parts = rule.bridge(
            parts, Window.partitionBy(*partition_cols, "_run").orderBy("_seq")
        )
    runs = parts.groupBy(*partition_cols, "_run").agg(
        F.expr(f"{has_ends} AND min(_seq) = 1 AS is_first"),
        F.expr(f"{has_ends} AND bool_or(_next_opens IS NULL) AS is_last"),
        *(F.expr(f"min_by({name}, _seq) AS {name}") for name in rule.compared),
        *(
            F.expr(f"max_by(last_{name}, _seq) AS last_{name}")
            for name in rule.compared
        ),
        *build_agg_exprs(rule.measures),
    )
    if rule.keep is not None:
        runs = runs.filter(F.expr("is_first OR is_last") | rule.keep)
    return runs.drop("_run")
