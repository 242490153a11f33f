"""Detect continuous periods during which a condition is true for a station or vehicle."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import clock
from fleetlens.operators.measures import Measure
from fleetlens.operators.runs import RunRule, collapse_runs
from fleetlens.operators.timeline import Timeline


def find_periods(
    reports: DataFrame, key: str, condition: Column, measures: Mapping[str, Measure]
) -> DataFrame:
    """Return one row per maximal run of a key's reports that satisfy a non-null condition.

    ``reports`` must have one row per key and ``last_reported``. ``started_at`` and ``last_at`` are
    the timestamps of a period's first and last report. ``ended_at`` is the timestamp of the next
    report, or null if the period is ongoing. ``duration_s`` is measured to ``ended_at``, falling
    back to ``last_at``. Additional ``measures`` also include the report that ends the period.
    """
    matching_time_s = F.expr("if(holds, last_reported, NULL)")
    rule = RunRule(
        compared=["holds"],
        breaks=F.expr("NOT prev_holds"),
        measures={
            "started_s": Measure(matching_time_s, F.min),
            "last_s": Measure(matching_time_s, F.max),
            "ended_s": Measure(F.expr("if(holds, NULL, last_reported)"), F.max),
            **measures,
        },
        keep=F.isnotnull("started_s"),
        keep_single_rows=False,
    )
    timeline = Timeline.by_value(
        reports.withColumn("holds", condition), [key], ["last_reported"]
    )
    return collapse_runs(timeline, rule).select(
        key,
        clock.instant("started_s").alias("started_at"),
        clock.instant("last_s").alias("last_at"),
        clock.instant("ended_s").alias("ended_at"),
        F.expr("coalesce(ended_s, last_s) - started_s AS duration_s"),
        *measures,
    )
