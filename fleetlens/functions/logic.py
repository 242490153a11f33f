"""Predicates and ratios that treat null as false."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def holds(condition: Column | str) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def share(condition: Column | str) -> Column:
    """Aggregate the fraction of rows that meet a condition, counting nulls in the denominator."""
    return F.try_divide(F.count_if(condition), F.count("*"))
