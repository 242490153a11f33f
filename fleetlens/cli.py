"""The command line: list jobs, run one, or query the stored tables."""

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from fleetlens.operators.quality import WAREHOUSE_CHECKS, log_check_results, run_checks
from fleetlens.plans.catalog import discover_jobs
from fleetlens.session import build_session
from fleetlens.settings import DEFAULTS, Settings, SpeedRules, TripRules
from fleetlens.sources.parquet import materialize, write_parquet
from fleetlens.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fleetlens").setLevel(logging.INFO)
    if options.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:36}{job.__doc__.splitlines()[0]}")
        return 0
    handler = {"run": _run, "sql": _run_sql, "check": _run_checks}[options.command]
    return handler(spark or build_session(options.master), options)


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    settings = Settings(
        time_zone=options.time_zone,
        trip_rules=TripRules(
            options.jitter_m, options.min_trip_m, options.min_speed_kmh
        ),
        speed_rules=SpeedRules(
            options.min_span_s, options.max_span_s, options.max_speed_kmh
        ),
        snap_radius_m=options.snap_radius_m,
        low_battery=options.low_battery,
        history_from=options.history_from,
        holdout_from=options.holdout_from,
        output_root=options.output_root,
        warehouse_root=options.warehouse_root,
        stream_interval=options.stream_interval,
        lateness_s=options.lateness_s,
        station_name=options.station_name,
    )
    result_df = discover_jobs()[options.job](spark, options.data_dir, settings)
    if options.save:
        result_df = write_parquet(result_df, options.save, mode="error")
    result_df.show(options.rows, truncate=False)
    has_failed_checks = (
        "passed" in result_df.columns and not result_df.filter("NOT passed").isEmpty()
    )
    return int(has_failed_checks)


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> int:
    Warehouse(spark, options.root).query_catalog(options.text).show(
        options.rows, truncate=False
    )
    return 0


def _run_checks(spark: SparkSession, options: argparse.Namespace) -> int:
    results_df = materialize(
        run_checks(Warehouse(spark, options.root).read_all(), WAREHOUSE_CHECKS)
    )
    results_df.show(truncate=False)
    return 0 if log_check_results(results_df) else 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetlens", description=__doc__)
    parser.add_argument("--master", help="the Spark master, if not set by spark-submit")
    parser.add_argument(
        "--rows", type=int, default=20, help="the number of rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run = subparsers.add_parser(
        "run", help="run a job; exit with 1 if it reports a failed check"
    )
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument("data_dir", help="a folder of input tables, or a raw folder tree")
    run.add_argument("--output-root", help="where the job keeps its tables")
    run.add_argument("--warehouse-root", help="a built warehouse to read tables from")
    run.add_argument(
        "--stream-interval", help="keep a stream running, e.g. '60 seconds'"
    )
    run.add_argument("--save", help="a new folder for the job's result, as Parquet")
    run.add_argument("--station-name", help="the one station whose series is wanted")
    run.add_argument("--lateness-s", type=int, default=DEFAULTS.lateness_s)
    run.add_argument("--time-zone", default=DEFAULTS.time_zone)
    run.add_argument("--jitter-m", type=float, default=DEFAULTS.trip_rules.jitter_m)
    run.add_argument("--min-trip-m", type=float, default=DEFAULTS.trip_rules.min_trip_m)
    run.add_argument(
        "--min-speed-kmh", type=float, default=DEFAULTS.trip_rules.min_speed_kmh
    )
    run.add_argument("--min-span-s", type=int, default=DEFAULTS.speed_rules.min_span_s)
    run.add_argument("--max-span-s", type=int, default=DEFAULTS.speed_rules.max_span_s)
    run.add_argument(
        "--max-speed-kmh", type=float, default=DEFAULTS.speed_rules.max_speed_kmh
    )
    run.add_argument("--snap-radius-m", type=float, default=DEFAULTS.snap_radius_m)
    run.add_argument("--low-battery", type=float, default=DEFAULTS.low_battery)
    run.add_argument(
        "--history-from", type=datetime.fromisoformat, default=DEFAULTS.history_from
    )
    run.add_argument(
        "--holdout-from", type=datetime.fromisoformat, default=DEFAULTS.holdout_from
    )

    sql = subparsers.add_parser("sql", help="run SQL against a warehouse's tables")
    sql.add_argument("root", help="the output root of the warehouse")
    sql.add_argument("text", help="the statement")

    check = subparsers.add_parser(
        "check", help="check a warehouse; exit with 1 if a check fails"
    )
    check.add_argument("root", help="the output root of the warehouse")
    return parser
