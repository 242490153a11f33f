"""A calendar of each vehicle's reporting days, used to limit recomputation when a day changes.

A vehicle-day is *closed* if a new movement group starts within it. No trip spans such a day, so
changes on other days can affect only its first or last group. The calendar stores a row only
when a vehicle's state differs from the previous day, so it does not grow while vehicles report
every day.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetlens.operators.relational import union_all
from fleetlens.operators.timeline import cumulative_frame

COLUMNS = ("vehicle_id", "day", "state")


def get_day_states(groups_df: DataFrame) -> DataFrame:
    """Classify each vehicle-day as ``'closed'`` or ``'open'`` from its partial movement groups."""
    states_df = groups_df.filter("is_last").withColumn(
        "state", F.expr("if(is_first, 'open', 'closed')")
    )
    return states_df.select(*COLUMNS)


def apply_day_changes(calendar_df: DataFrame, changed_days_df: DataFrame) -> DataFrame:
    """Upsert day states into the calendar, with a row flagged ``changed`` for each updated day.

    A row's ``state`` is effective from its ``day`` until the vehicle's next row.
    """
    boundary_dfs = [
        calendar_df.withColumnRenamed("state", "old"),
        changed_days_df.selectExpr(
            "vehicle_id", "stack(2, day, state, day + 1, NULL) AS (day, new)"
        ),
    ]
    grouped_days = union_all(boundary_dfs, fill_missing=True).groupBy(
        "vehicle_id", "day"
    )
    old_state = F.last("old", ignorenulls=True).over(
        cumulative_frame(_vehicle_day_window())
    )
    return grouped_days.agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    ).select(
        "vehicle_id",
        "day",
        F.coalesce("new", old_state, F.lit("absent")).alias("state"),
        F.isnotnull("new").alias("changed"),
    )


def compact_calendar(calendar_df: DataFrame) -> DataFrame:
    """Drop calendar rows that repeat the vehicle's previous state."""
    is_repeat = F.lag("state").over(_vehicle_day_window()).eqNullSafe(F.col("state"))
    return (
        calendar_df.withColumn("repeats", is_repeat)
        .filter("NOT repeats")
        .select(*COLUMNS)
    )


def find_affected_groups(calendar_df: DataFrame) -> DataFrame:
    """Find the movement groups that changed days may affect, keyed by ``day`` and ``place``.

    For each vehicle, an affected range (``stretch``) runs from the last group of the nearest
    preceding closed day to the first group of the nearest following closed day.
    """
    is_boundary = F.expr("state = 'closed' AND NOT changed")
    boundary_ranges_sql = """array(
        struct(fences - 1 AS stretch, day AS from_day, day AS to_day, array('first') AS places),
        struct(fences AS stretch, to_day AS from_day, to_day, array('last') AS places))"""
    full_range_sql = """array(struct(
        fences AS stretch, day AS from_day, to_day, array('first', 'inside', 'last') AS places))"""
    has_change = F.bool_or("changed").over(Window.partitionBy("vehicle_id", "stretch"))
    return (
        calendar_df.withColumn("to_day", F.lead("day").over(_vehicle_day_window()) - 1)
        .withColumns(
            {
                "is_fence": is_boundary,
                "fences": F.count_if(is_boundary).over(
                    cumulative_frame(_vehicle_day_window())
                ),
            }
        )
        .filter("state != 'absent'")
        .selectExpr(
            "vehicle_id",
            "changed",
            f"inline(if(is_fence, {boundary_ranges_sql}, {full_range_sql}))",
        )
        .withColumn("has_change", has_change)
        .filter("has_change")
        .selectExpr("*", "explode(sequence(from_day, to_day)) AS day")
        .selectExpr("vehicle_id", "day", "explode(places) AS place", "stretch")
    )


def _vehicle_day_window() -> WindowSpec:
    return Window.partitionBy("vehicle_id").orderBy("day")
