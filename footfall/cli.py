"""Command-line interface. Cluster settings come from spark-submit, and scheduling is left to the caller."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall import catalog
from footfall.ingest.loading import REJECTED_LINES
from footfall.plans.build import publish_check_reports
from footfall.plans.daily_batch import STEPS, run_daily_batch
from footfall.plans.refresh import (
    backfill_fact,
    apply_rule_corrections,
    diff_fact_snapshots,
    refresh_fact,
)
from footfall.quality.verdict import (
    MODEL_CHECK_REPORT,
    SOURCE_CHECK_REPORT,
    describe_failed_checks,
)
from footfall.runtime.session import build_session
from footfall.schemas import (
    CAPACITY_UPDATES,
    PARTNER_CAPACITY_UPDATES,
    POLICY_UPDATES,
    REGISTER_FEED,
)
from footfall.sources.export import ExportRejectedError
from footfall.sources.run_lock import RunInProgressError, exclusive_run
from footfall.sources.tables import read_table
from footfall.sources.warehouse import Snapshot, Warehouse

# Exit codes, in addition to Python's 1 for an unhandled error and 2 for invalid arguments.
EXIT_SUCCESS = 0
EXIT_CHECKS_FAILED = 3
EXIT_EXPORT_REJECTED = 4
EXIT_RUN_IN_PROGRESS = 5

# Maps query parameters to the `run` flags that set them. Only some queries accept these.
_QUERY_OPTIONS = {
    "output_dir": "--warehouse",
    "every": "--every",
    "holdout_from": "--holdout-from",
}

_Command = Callable[[SparkSession, argparse.Namespace], int]


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.name == "list":
        print(
            "\n".join(
                f"{name:32} {catalog.get_query_description(name)}"
                for name in catalog.QUERIES
            )
        )
        return EXIT_SUCCESS
    if options.name == "run":
        for parameter in _query_arguments(options):
            if not catalog.accepts_parameter(options.query, parameter):
                parser.error(
                    f"{options.query} does not take {_QUERY_OPTIONS[parameter]}"
                )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    try:
        return options.command(build_session(), options)
    except (ExportRejectedError, RunInProgressError) as error:
        print(error, file=sys.stderr)
        return (
            EXIT_EXPORT_REJECTED
            if isinstance(error, ExportRejectedError)
            else EXIT_RUN_IN_PROGRESS
        )


def _cmd_daily(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load a CSV export, rebuild every table and run the checks. Resumes an interrupted run."""
    snapshot = run_daily_batch(
        spark, options.export, options.warehouse, options.strict, options.stop_after
    )
    print(f"published version {snapshot.version}")
    rejected_counts = (
        snapshot.read(REJECTED_LINES).groupBy("file_name", "reason").count()
    )
    for file_name, reason, count in sorted(rejected_counts.collect()):
        print(f"REJECTED {count} lines of {file_name}: {reason}")
    return (
        _report_check_results(snapshot)
        if options.stop_after == STEPS[-1]
        else EXIT_SUCCESS
    )


def _cmd_refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Merge new events and capacity corrections, and rebuild the affected days of the fact table."""
    warehouse = Warehouse(spark, options.warehouse)
    feed, updates = (
        read_table(spark, options.changes, table)
        for table in (REGISTER_FEED, CAPACITY_UPDATES)
    )
    rebuilt_days = refresh_fact(warehouse, feed, updates)
    print(
        f"published version {warehouse.snapshot().version}, with {len(rebuilt_days)} days rebuilt"
    )
    return EXIT_SUCCESS


def _cmd_correct(spark: SparkSession, options: argparse.Namespace) -> int:
    """Apply policy and partner capacity corrections, and rebuild the affected days of the fact table."""
    warehouse = Warehouse(spark, options.warehouse)
    updates = (
        read_table(spark, options.changes, table)
        for table in (POLICY_UPDATES, PARTNER_CAPACITY_UPDATES)
    )
    rebuilt_days = apply_rule_corrections(warehouse, *updates)
    print(
        f"published version {warehouse.snapshot().version}, with {len(rebuilt_days)} days rebuilt"
    )
    return EXIT_SUCCESS


def _cmd_register_tables(spark: SparkSession, options: argparse.Namespace) -> int:
    """Register the tables as raw.*, staging.* and analytics.* in Spark's catalog. Later runs keep them up to date."""
    warehouse = Warehouse(spark, options.warehouse)
    with exclusive_run(warehouse):
        warehouse.publish_names()
    return EXIT_SUCCESS


def _cmd_backfill(spark: SparkSession, options: argparse.Namespace) -> int:
    """Backfill the fact table for a range of local dates, leaving other dates unchanged."""
    warehouse = Warehouse(spark, options.warehouse)
    updates = (
        read_table(spark, options.changes, CAPACITY_UPDATES)
        if options.changes
        else None
    )
    backfill_fact(warehouse, options.first, options.last, updates)
    print(f"published version {warehouse.snapshot().version}")
    return EXIT_SUCCESS


def _cmd_check(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run all source and business checks on the published tables, and publish their reports."""
    warehouse = Warehouse(spark, options.warehouse)
    with exclusive_run(warehouse), warehouse.transaction() as transaction:
        publish_check_reports(transaction)
    return _report_check_results(transaction)


def _cmd_diff(spark: SparkSession, options: argparse.Namespace) -> int:
    """Show the fact rows that were removed or added since an earlier version."""
    warehouse = Warehouse(spark, options.warehouse)
    return _output_result(
        diff_fact_snapshots(warehouse.snapshot(options.since), warehouse.snapshot()),
        options,
    )


def _cmd_sql(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a Spark SQL statement on the published tables."""
    Warehouse(spark, options.warehouse).snapshot(options.version).create_views()
    return _output_result(spark.sql(options.statement), options)


def _cmd_list_unused(spark: SparkSession, options: argparse.Namespace) -> int:
    """List unused folders left by old versions or interrupted runs. Nothing is deleted."""
    for folder in Warehouse(spark, options.warehouse).unused_folders(options.keep):
        print(folder)
    return EXIT_SUCCESS


def _cmd_run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run one query, report or stream by name."""
    return _output_result(
        catalog.QUERIES[options.query](
            spark, options.input, **_query_arguments(options)
        ),
        options,
    )


def _query_arguments(options: argparse.Namespace) -> dict[str, object]:
    return {
        parameter: value
        for parameter in _QUERY_OPTIONS
        if (value := getattr(options, parameter))
    }


def _output_result(result: DataFrame, options: argparse.Namespace) -> int:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.show, truncate=False)
    return EXIT_SUCCESS


def _report_check_results(snapshot: Snapshot) -> int:
    failures = describe_failed_checks(
        snapshot.read(SOURCE_CHECK_REPORT)
    ) + describe_failed_checks(snapshot.read(MODEL_CHECK_REPORT))
    print("\n".join(f"FAILED {line}" for line in failures) or "all checks passed")
    return EXIT_CHECKS_FAILED if failures else EXIT_SUCCESS


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="footfall", description="Daily venue usage against capacity, on Spark."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="COMMAND")

    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="the folder of published tables"
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder",
    )
    output_parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="rows to print without --save",
    )

    def add_command(
        name: str, command: _Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    daily = add_command("daily", _cmd_daily, warehouse_parser)
    daily.add_argument(
        "--export", required=True, help="the folder with the four CSV files"
    )
    daily.add_argument(
        "--strict", action="store_true", help="load nothing if any line is bad"
    )
    daily.add_argument("--stop-after", choices=STEPS, default=STEPS[-1])

    refresh = add_command("refresh", _cmd_refresh, warehouse_parser)
    refresh.add_argument(
        "--changes",
        required=True,
        help=f"the folder with {REGISTER_FEED} and {CAPACITY_UPDATES}",
    )

    correct = add_command("correct", _cmd_correct, warehouse_parser)
    changes_help = f"the folder with {POLICY_UPDATES} and {PARTNER_CAPACITY_UPDATES}"
    correct.add_argument("--changes", required=True, help=changes_help)

    backfill = add_command("backfill", _cmd_backfill, warehouse_parser)
    backfill.add_argument(
        "--first", required=True, type=date.fromisoformat, metavar="DATE"
    )
    backfill.add_argument(
        "--last", required=True, type=date.fromisoformat, metavar="DATE"
    )
    backfill.add_argument(
        "--changes", help=f"a folder with {CAPACITY_UPDATES} to apply first"
    )

    add_command("check", _cmd_check, warehouse_parser)
    add_command("names", _cmd_register_tables, warehouse_parser)
    add_command("diff", _cmd_diff, warehouse_parser, output_parser).add_argument(
        "--since", required=True, type=int, metavar="VERSION"
    )

    sql = add_command("sql", _cmd_sql, warehouse_parser, output_parser)
    sql.add_argument("statement")
    sql.add_argument("--version", type=int, help="an earlier version to read")

    add_command("unused", _cmd_list_unused, warehouse_parser).add_argument(
        "--keep", required=True, type=int, metavar="VERSIONS"
    )

    run = add_command("run", _cmd_run, output_parser)
    run.add_argument(
        "query",
        choices=catalog.QUERIES,
        metavar="QUERY",
        help="one of the names that `list` prints",
    )
    run.add_argument(
        "--input", required=True, help="a warehouse, or a folder of input tables"
    )
    run.add_argument(
        "--warehouse",
        dest="output_dir",
        help="where a query that publishes tables keeps them",
    )
    run.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep a stream running, for example every '1 minute'",
    )
    run.add_argument(
        "--holdout-from",
        type=date.fromisoformat,
        metavar="DATE",
        help="where a model stops learning",
    )

    subparsers.add_parser("list", help="List the queries, reports and streams.")
    return parser
