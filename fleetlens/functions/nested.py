"""Expressions for nested arrays and maps in feed records."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(counts: Column) -> Column:
    """Sum an integer array's non-null elements. Return 0 if there are none, or null on overflow."""
    non_null_counts = F.coalesce(F.array_compact(counts), F.array())
    return F.aggregate(
        non_null_counts, F.lit(0).cast("long"), lambda acc, x: F.try_add(acc, x)
    )


def format_type_counts(vehicle_types: Column | str) -> Column:
    """Format a station's vehicle counts by type as ``'scooter:2,bike:'``, leaving nulls blank."""

    def format_entry(entry: Column) -> Column:
        return F.concat_ws(
            "", entry["vehicle_type_id"], F.lit(":"), entry["count"].cast("string")
        )

    return F.array_join(F.transform(vehicle_types, format_entry), ",")
