"""As-of joins: match each event with the latest row for its key at or before its time.

Both sides must use the same names for the join key and integer time columns, and the right side
must be unique on them. Every event is kept, with its match in the ``as_of`` struct (null if
unmatched). Both joins partition by key and time bucket to spread skewed keys over many tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.timeline import Timeline, cumulative_frame

_BUCKET_WIDTH_FACTOR = 4


def asof_join_readings(
    events: DataFrame, readings: DataFrame, key: str, time: str, max_age: int
) -> DataFrame:
    """Match each event with the latest reading at most ``max_age`` old. Both sides may be large.

    Events and readings are unioned and sorted, and readings near the end of a time bucket are
    replicated into the next one. This avoids join fan-out, however dense the readings are.
    """
    width = _BUCKET_WIDTH_FACTOR * max(max_age, 1)
    buckets_expr = (
        f"sequence(floor({time} / {width}), floor(({time} + {max_age}) / {width}))"
    )
    bucketed_readings = readings.selectExpr(
        key,
        time,
        "struct(*) AS as_of",
        f"explode({buckets_expr}) AS _stretch",
        "false AS _is_event",
    )
    bucketed_events = events.selectExpr(
        "*", f"floor({time} / {width}) AS _stretch", "true AS _is_event"
    )
    window = Window.partitionBy(key, "_stretch").orderBy(time, "_is_event")
    return (
        bucketed_events.unionByName(bucketed_readings, allowMissingColumns=True)
        .withColumn(
            "as_of", F.last("as_of", ignorenulls=True).over(cumulative_frame(window))
        )
        .filter("_is_event")
        .selectExpr(
            *events.columns,
            f"if({time} - as_of.{time} <= {max_age}, as_of, NULL) as_of",
        )
    )


def asof_join_versions(
    events: DataFrame, versions: DataFrame, key: str, time: str, width: int
) -> DataFrame:
    """Match each event with the version in effect. Versions stay valid until superseded.

    Each version is replicated into every time bucket of size ``width`` that it overlaps. Events
    after a key's latest version use that version's bucket. Events are only joined, never sorted,
    so they are not shuffled as long as the versions are small enough for Spark to broadcast.
    """
    version_structs = versions.selectExpr(
        f"{key} AS _key", f"{time} AS _from", "struct(*) AS as_of"
    )
    buckets_expr = f"sequence(floor(_from / {width}), floor(coalesce(next__from, _from) / {width}))"
    validity_periods = (
        Timeline.by_value(version_structs, ["_key"], ["_from"], width)
        .walk(following=["_from"])
        .selectExpr("*", f"explode({buckets_expr}) AS _stretch")
    )
    latest_times = versions.groupBy(key).agg(F.max(time).alias("_newest"))
    join_condition = F.expr(
        f"{key} = _key AND floor(least({time}, _newest) / {width}) = _stretch "
        f"AND _from <= {time} AND (next__from IS NULL OR {time} < next__from)"
    )
    joined = events.join(latest_times, key, "left").join(
        validity_periods, join_condition, "left"
    )
    return joined.select(*events.columns, "as_of")
