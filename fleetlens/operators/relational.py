"""Small relational building blocks shared by the other operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(frames: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Stack frames by column name, optionally filling the columns that one lacks with nulls."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), frames)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """An equi-join in which null keys equal each other. The key columns are those of ``left``."""
    renamed = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {other}" for key, other in renamed.items())
    )
    return left.join(right.withColumnsRenamed(renamed), condition, how).drop(
        *renamed.values()
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Each key's whole row with the greatest ``order``. Nulls rank lowest; null keys form a group.

    This is an aggregate, so every task forwards one row per key, however often the key repeats.
    """
    # One aggregate per column, so that columns which nothing uses are not even read.
    winners = (
        F.expr(f"max_by({c}, _order) AS {c}") for c in rows.columns if c not in keys
    )
    return rows.withColumn("_order", F.struct(*order)).groupBy(*keys).agg(*winners)


def top_k(rows: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows under ``order``, numbered from 1 in a leading ``position`` column.

    Each task keeps its own best ``k``, and only the ``k`` winners reach the numbering window.
    """
    position = F.row_number().over(Window.orderBy(*order)).cast("long")
    return rows.orderBy(*order).limit(k).select(position.alias("position"), "*")
