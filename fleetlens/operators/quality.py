"""Data quality checks for tables and quarantine rules for invalid vehicle reports."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.relational import union_all
from fleetlens.operators.vehicles import has_plausible_position

log = logging.getLogger(__name__)

ACCEPTED = "accepted"


class Check(NamedTuple):
    """A ``"not_null"`` or ``"unique"`` constraint on a table column."""

    table: str
    column: str
    rule: str


WAREHOUSE_CHECKS = (
    Check("bronze_station_status", "station_id", "not_null"),
    Check("bronze_station_status", "reported_at_local", "not_null"),
    Check("bronze_vehicle_status", "vehicle_id", "not_null"),
    Check("dim_stations", "station_id", "not_null"),
    Check("dim_stations", "station_id", "unique"),
    Check("fct_vehicle_trips", "vehicle_id", "not_null"),
    Check("fct_vehicle_trips", "departed_at", "not_null"),
)


def check_not_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls as ``violations`` per ``column_name`` in a single scan."""
    null_counts = rows.agg(
        *(F.count_if(F.isnull(name)).alias(name) for name in columns)
    )
    return null_counts.unpivot([], list(columns), "column_name", "violations")


def check_unique(rows: DataFrame, *keys: str) -> DataFrame:
    """Return duplicate keys with their row count, ``n_records``, ignoring keys containing nulls."""
    return (
        rows.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("n_records"))
        .filter("n_records > 1")
    )


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Run all checks without failing fast, returning ``violations`` and ``passed`` for each."""
    columns_by_rule: dict[tuple[str, str], list[str]] = {}
    for check in checks:
        if check.rule not in _RULES:
            raise ValueError(
                f"unknown rule {check.rule!r}; known rules are {sorted(_RULES)}"
            )
        if check.table not in tables:
            raise ValueError(f"there is no table {check.table!r} to check")
        columns_by_rule.setdefault((check.table, check.rule), []).append(check.column)
    return union_all(
        _RULES[rule](tables[table], columns).select(
            F.lit(table).alias("table_name"),
            "column_name",
            F.lit(rule).alias("check_name"),
            "violations",
            F.expr("violations = 0 AS passed"),
        )
        for (table, rule), columns in columns_by_rule.items()
    )


def log_check_results(results: DataFrame) -> bool:
    """Log the failed checks from ``run_checks`` and return whether all checks passed."""
    failures = results.filter("NOT passed").drop("passed").collect()
    for table, column, rule, violations in failures:
        log.warning(
            "%s.%s fails %s with %d violations", table, column, rule, violations
        )
    log.info("%d checks failed", len(failures))
    return not failures


def find_duplicate_feed_keys(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Find ids duplicated within a poll. ``tables`` maps names to (DataFrame, id column) pairs."""
    entries = union_all(
        df.select(
            F.lit(name).alias("table_name"),
            F.col(id_col).alias("entity_id"),
            "fetched_at",
        )
        for name, (df, id_col) in tables.items()
    )
    return check_unique(entries, "table_name", "entity_id", "fetched_at")


def classify_report() -> Column:
    """Return the first matching rejection reason for a vehicle report, or ``ACCEPTED``."""
    return (
        F.when(F.expr("bike_id IS NULL OR bike_id = ''"), "no_vehicle")
        .when(F.expr("last_reported IS NULL OR last_reported <= 0"), "no_time")
        .when(F.expr("last_reported > unix_seconds(fetched_at)"), "future_time")
        .when(F.expr("lat IS NULL OR lon IS NULL"), "no_position")
        .when(~has_plausible_position(), "bad_position")
        .when(F.expr("current_fuel_percent NOT BETWEEN 0 AND 1"), "bad_battery")
        .otherwise(ACCEPTED)
    )


def _count_duplicate_keys(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return union_all(
        check_unique(rows, name).agg(
            F.lit(name).alias("column_name"), F.count("*").alias("violations")
        )
        for name in columns
    )


_RULES = {"not_null": check_not_null, "unique": _count_duplicate_keys}
