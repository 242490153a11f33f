"""Aggregates with mergeable partial results.

The same definition works for batch jobs, timeline slices and streaming micro-batches.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame


class Measure(NamedTuple):
    """A metric defined by a per-row ``value`` and a ``combine`` aggregate function.

    ``combine`` is applied to both row values and partial results, so a count must be a sum of ones.
    """

    value: Column
    combine: Callable[[str], Column]


def build_agg_exprs(measures: Mapping[str, Measure]) -> list[Column]:
    """Build an aggregate expression for each measure over the column of the same name."""
    return [measure.combine(name).alias(name) for name, measure in measures.items()]


def aggregate(
    df: DataFrame, keys: Sequence[Column | str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Group by ``keys`` and compute the measures for each group."""
    value_exprs = {name: measure.value for name, measure in measures.items()}
    return df.withColumns(value_exprs).groupBy(*keys).agg(*build_agg_exprs(measures))
