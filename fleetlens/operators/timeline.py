"""Skew-resistant window operations over the ordered rows of each key.

A window partitioned by vehicle sends every row of a high-volume tracker to a single task. A
``Timeline`` splits each key's ordered rows into *slices*, one hour long by default, and runs the
window per slice. A second window per key reads only the first and last row of each slice to
resolve values that cross slice boundaries. The results equal those of a plain per-key window.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from fleetlens.functions.clock import HOUR_S
from fleetlens.operators.measures import Measure, build_agg_exprs
from fleetlens.operators.relational import join_null_safe
from fleetlens.sources.parquet import materialize

SLICE = "_slice"
LANE_HASH = "_hash"
MAX_SLICE_ROWS = 2_000_000

_SAMPLED_ROWS_PER_FULL_SLICE = 200


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the window with a frame from its first row to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class Timeline:
    """Rows grouped by ``keys``, sorted by ``order`` (ascending, nulls last) and split into slices.

    ``order`` must uniquely identify a row within its key. ``rows`` has a ``SLICE`` column that is
    non-decreasing in that order. Null keys are treated as a separate group.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def by_value(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        width: int = HOUR_S,
    ) -> "Timeline":
        """Slice the first order column, which must be an integer, into buckets of ``width``.

        With one row per key and value, no slice has more than ``width`` rows.
        """
        return cls(
            df.selectExpr("*", f"floor({order[0]} / {width}) AS {SLICE}"), keys, order
        )

    @classmethod
    def by_range(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Timeline":
        """Range-partition into slices of similar size. Works for any order, but costs a shuffle."""
        return cls(
            _split_into_ranges(df.withColumn(SLICE, F.lit(0)), keys, order), keys, order
        )

    @classmethod
    def of_distinct(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        max_slice_rows: int = MAX_SLICE_ROWS,
        per_second: Mapping[str, Measure] | None = None,
    ) -> "Timeline":
        """Deduplicate rows and slice them hourly on the first order column, given in seconds.

        Time alone does not bound slice size: a frozen clock can put any number of distinct rows
        into one second. The input is therefore sampled first, and slices with more than about
        ``max_slice_rows`` distinct rows are split further by range partitioning.

        ``per_second`` adds columns aggregated over all rows with the same key and second.
        They share the timeline's shuffle and sort, which a join with the input would repeat.
        """
        per_second = per_second or {}
        measure_cols = (
            measure.value.alias(name) for name, measure in per_second.items()
        )
        projected = df.select(*keys, *order, *measure_cols)
        slice_key = [*keys, SLICE]
        deduped = cls.by_value(projected.distinct(), keys, order)
        sizes = _find_skewed_slices(
            cls.by_value(projected, keys, order).rows, slice_key, max_slice_rows
        )
        if not sizes.num_rows:
            return deduped._measured_per_second(per_second)

        num_partitions = math.ceil(4 * sum(sizes["_rows"].to_pylist()) / max_slice_rows)
        skewed_slices = df.sparkSession.createDataFrame(sizes)
        base_slice_id = F.col(SLICE) * num_partitions
        non_skewed, skewed = (
            join_null_safe(deduped.rows, skewed_slices, slice_key, how).withColumn(
                SLICE, base_slice_id
            )
            for how in ("left_anti", "left_semi")
        )
        if per_second:
            non_skewed = (
                cls(non_skewed, keys, order)
                ._measured_per_second(per_second)
                .rows.drop(LANE_HASH)
            )
            group_keys = [*keys, order[0]]
            aggregated = skewed.groupBy(*group_keys).agg(*build_agg_exprs(per_second))
            skewed = join_null_safe(
                skewed.drop(*per_second).distinct(), aggregated, group_keys, "inner"
            )
        return cls(
            non_skewed.unionByName(
                _split_into_ranges(skewed, keys, order, num_partitions)
            ),
            keys,
            order,
        )

    def lanes(self) -> tuple[DataFrame, list[str]]:
        """Return the rows and the partition columns for a per-slice window.

        Prefixing the keys with a hash lets the sort resolve most comparisons on a single number.
        """
        partition_cols = [LANE_HASH, *self.keys, SLICE]
        if LANE_HASH in self.rows.columns:
            return self.rows, partition_cols
        return (
            self.rows.withColumn(LANE_HASH, F.xxhash64(*self.keys, SLICE)),
            partition_cols,
        )

    @property
    def sort_order(self) -> list[Column]:
        """Sort expressions for the order columns, ascending with nulls last."""
        return [F.asc_nulls_last(name) for name in self.order]

    def walk(
        self,
        previous: Sequence[str] = (),
        following: Sequence[str] = (),
        running: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add lag, lead and running-sum columns per key.

        Args:
            previous: Columns to lag by one row, added as ``prev_<column>``.
            following: Columns to lead by one row, added as ``next_<column>``.
            running: New columns, each the sum of a non-null expression over the key's rows up
                to and including the current row. An expression may use the ``prev_`` columns.
        """
        running = running or {}
        value_cols = [
            name
            for name in self.rows.columns
            if name not in (*self.keys, SLICE, LANE_HASH)
        ]
        lag_cols = {f"prev_{name}": name for name in previous}
        lead_cols = {f"next_{name}": name for name in following}

        # Null keys compare equal inside a struct, so the final join is a plain equi-join that
        # reuses the window's shuffle and sort. The hash prefix makes that sort cheap.
        keyed = self.rows.select(
            F.xxhash64(*self.keys, SLICE).alias("_hash"),
            F.struct(*self.keys, SLICE).alias("_lane"),
            *value_cols,
        )
        windowed = self._walk_within_slices(keyed, lag_cols, lead_cols, running)
        carryover = self._carry_across_slices(windowed, lag_cols, lead_cols, running)
        return windowed.join(carryover, ["_hash", "_lane"]).selectExpr(
            *(f"_lane.{key}" for key in self.keys),
            *value_cols,
            *(f"if(_is_first, _carried.{name}, {name}) AS {name}" for name in lag_cols),
            *(f"if(_is_last, _carried.{name}, {name}) AS {name}" for name in lead_cols),
            *(f"_carried.{name} + {name} AS {name}" for name in running),
        )

    def _measured_per_second(self, measures: Mapping[str, Measure]) -> "Timeline":
        """Aggregate the measures per second and deduplicate rows that differed only in them."""
        if not measures:
            return self
        df, partition_cols = self.lanes()
        window = Window.partitionBy(*partition_cols).orderBy(*self.sort_order)
        per_second_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(self.sort_order[0])
            .rangeBetween(0, 0)
        )
        aggregated = (
            df.withColumn(
                "_leads", F.rank().over(window) == F.row_number().over(window)
            )
            .withColumns(
                {
                    name: m.combine(name).over(per_second_window)
                    for name, m in measures.items()
                }
            )
            .filter("_leads")
        )
        return Timeline(aggregated.drop("_leads"), self.keys, self.order)

    def _walk_within_slices(
        self,
        df: DataFrame,
        lag_cols: Mapping[str, str],
        lead_cols: Mapping[str, str],
        running: Mapping[str, Column],
    ) -> DataFrame:
        """Compute lags, leads and running sums per slice. Sums exclude the slice's first row."""
        # The other columns never affect the order. Including them stops the optimizer from pruning
        # the two uses of this window differently, so both share one scan and one shuffle.
        other_cols = [
            name for name in df.columns if name not in ("_hash", "_lane", *self.order)
        ]
        window = Window.partitionBy("_hash", "_lane").orderBy(
            *self.sort_order, *other_cols
        )
        lag_lead_exprs = {
            "_is_first": F.lag(F.lit(False), 1, True).over(window),
            "_is_last": F.lead(F.lit(False), 1, True).over(window),
            **{name: F.lag(source).over(window) for name, source in lag_cols.items()},
            **{name: F.lead(source).over(window) for name, source in lead_cols.items()},
        }
        running_sums = {
            name: F.sum(F.when(F.col("_is_first"), 0).otherwise(expr)).over(
                cumulative_frame(window)
            )
            for name, expr in running.items()
        }
        return df.withColumns(lag_lead_exprs).withColumns(running_sums)

    def _carry_across_slices(
        self,
        windowed: DataFrame,
        lag_cols: Mapping[str, str],
        lead_cols: Mapping[str, str],
        running: Mapping[str, Column],
    ) -> DataFrame:
        """Return each slice's boundary lag/lead values and running sums through its first row."""
        is_first = F.col("_is_first")
        is_last = F.col("_is_last")
        window = Window.partitionBy(*(f"_lane.{key}" for key in self.keys)).orderBy(
            F.asc_nulls_last(f"_lane.{SLICE}"), "_is_last"
        )

        def lead_from_next_slice(source: str) -> Column:
            lead_1 = F.lead(source).over(window)
            lead_2 = F.lead(source, 2).over(window)
            return F.when(is_last, lead_1).otherwise(lead_2)

        lag_lead_exprs = {
            **{name: F.lag(source).over(window) for name, source in lag_cols.items()},
            **{
                name: lead_from_next_slice(source) for name, source in lead_cols.items()
            },
        }
        running_sums = {
            name: F.sum(F.when(is_first, expr).otherwise(F.col(name))).over(
                cumulative_frame(window)
            )
            for name, expr in running.items()
        }
        return (
            windowed.filter(is_first | is_last)
            .withColumns(lag_lead_exprs)
            .withColumns(running_sums)
            .filter(is_first)
            .select(
                "_hash",
                "_lane",
                F.struct(*lag_cols, *lead_cols, *running).alias("_carried"),
            )
        )


def _find_skewed_slices(
    df: DataFrame, slice_key: Sequence[str], max_slice_rows: int
) -> pa.Table:
    """Sample the input and return the oversized slices with their estimated distinct row counts.

    The result has at most one row per ``max_slice_rows`` input rows. Sampling is hash-based, so
    duplicates count once. It only affects partitioning, never which rows are processed.
    """
    sample_modulus = max(1, max_slice_rows // _SAMPLED_ROWS_PER_FULL_SLICE)
    sizes = (
        df.select(*slice_key, F.xxhash64(*df.columns).alias("_row"))
        .filter(F.col("_row") % sample_modulus == 0)
        .groupBy(*slice_key)
        .agg((F.approx_count_distinct("_row", 0.1) * sample_modulus).alias("_rows"))
    )
    return sizes.filter(F.col("_rows") > max_slice_rows).toArrow()


def _split_into_ranges(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Range-partition the rows and add each row's partition ID to its slice ID.

    Spark resamples the range bounds on every evaluation, so the result is materialized.
    """
    partition_args = [num_partitions] if num_partitions else []
    partitioned = df.repartitionByRange(
        *partition_args, *map(F.asc_nulls_last, [*keys, *order])
    )
    return materialize(
        partitioned.withColumn(SLICE, F.col(SLICE) + F.spark_partition_id())
    )
