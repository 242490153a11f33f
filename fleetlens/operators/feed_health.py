"""Completeness and freshness metrics for the collected feeds."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import clock
from fleetlens.functions.json_text import with_parsed_json
from fleetlens.operators.relational import join_null_safe, union_all
from fleetlens.operators.timeline import Timeline


def compute_daily_feed_health(payloads: DataFrame) -> DataFrame:
    """Summarize fetch outcomes, unchanged payloads and the longest gap per area, feed and UTC day.

    A fetch is ``good`` if its payload is valid JSON with an object under ``data``. Payloads are
    compared by SHA-256 digest to avoid shuffling the full text.
    """
    fetches = with_parsed_json(
        payloads, F.col("payload"), "struct<data: struct<>>", "document"
    ).selectExpr(
        "area_id",
        "feed",
        "CASE WHEN payload IS NULL THEN 'failed' WHEN document.data IS NULL THEN 'unreadable' "
        "ELSE 'good' END AS outcome",
        "unix_micros(fetched_at) AS fetched_us",
        "fetch_id",
        "unhex(sha2(payload, 256)) AS digest",
    )
    lagged_fetches = Timeline.by_value(
        fetches,
        keys=["area_id", "feed", "outcome"],
        order=["fetched_us", "fetch_id"],
        width=clock.HOUR_S * clock.MICROS_PER_S,
    ).walk(previous=["fetched_us", "digest"])
    fetch_date = clock.utc_date(F.timestamp_micros("fetched_us")).alias("fetch_date")
    longest_gap_us = F.expr(
        "max(fetched_us - prev_fetched_us) FILTER (WHERE outcome = 'good')"
    )
    return lagged_fetches.groupBy("area_id", "feed", fetch_date).agg(
        F.count("*").alias("fetches"),
        F.expr("count_if(outcome = 'failed') AS failed"),
        F.expr("count_if(outcome = 'unreadable') AS unreadable"),
        F.expr("count_if(outcome = 'good') AS good"),
        F.expr("count_if(outcome = 'good' AND digest = prev_digest) AS unchanged"),
        (longest_gap_us / clock.MICROS_PER_S).alias("longest_gap_s"),
    )


def compute_hourly_staleness(
    reports_by_table: Mapping[str, DataFrame], stale_after_s: int = 600
) -> DataFrame:
    """Summarize report age at fetch time per table and UTC hour, with exact percentiles.

    Percentiles are derived from a cumulative histogram of ages, which avoids sorting or
    buffering all of an hour's reports.
    """
    keys = ["table_name", "fetch_hour"]
    histogram = (
        union_all(
            df.select(
                F.lit(table_name).alias("table_name"),
                clock.utc_hour("fetched_at").alias("fetch_hour"),
                F.expr(
                    "try_subtract(unix_seconds(fetched_at), last_reported) AS age_s"
                ),
            )
            for table_name, df in reports_by_table.items()
        )
        .groupBy(*keys, "age_s")
        .agg(F.count("*").alias("n"))
    )
    counts = histogram.groupBy(*keys).agg(
        F.sum("n").alias("reports"),
        F.expr("sum(if(age_s IS NULL, n, 0)) AS undated"),
        F.expr("sum(if(age_s < 0, n, 0)) AS ahead"),
        F.expr(f"sum(if(age_s > {stale_after_s}, n, 0)) AS stale"),
    )
    cumulative = Timeline.by_value(histogram, keys, ["age_s"]).walk(
        running={"up_to_here": F.col("n")}
    )

    def percentile(percent: int) -> Column:
        return F.expr(
            f"min(if(100 * up_to_here >= {percent} * (reports - undated), age_s, NULL))"
        )

    return (
        join_null_safe(cumulative, counts, keys, "inner")
        .groupBy(*counts.columns)
        .agg(percentile(50).alias("median_age_s"), percentile(95).alias("p95_age_s"))
    )
