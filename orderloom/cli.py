"""Command-line interface: ``python -m orderloom <command>``. Exits with 1 if the job fails."""

import argparse
import importlib
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.backfill import run_backfill
from orderloom.plans.batch import DATABASE_LAYERS, RunOptions, RunResult, run_from_csv
from orderloom.plans.incremental import FEEDS, run_incremental
from orderloom.plans.summaries import run_statuses
from orderloom.quality.checks import NULL_THRESHOLD_PCT
from orderloom.reports.refresh import refresh_reports, sql_report, standard_reports
from orderloom.reports.user_sql import try_run_sql_file
from orderloom.runtime import build_session
from orderloom.sources.extracts import Extracts
from orderloom.sources.landed import read_landing_folder
from orderloom.storage import maintenance
from orderloom.storage.database import BATCH_SIZE
from orderloom.storage.store import TableStore
from orderloom.streaming import ingest, orphans, shipments, totals
from orderloom.warehouse.star import StoredStar

QUERY_PACKAGES = (
    "sources",
    "cleaning",
    "quality",
    "warehouse",
    "reports",
    "plans",
    "analytics",
    "models",
    "streaming",
)
STREAM_JOBS = {
    "order_files": ingest.order_file_ingest,
    "item_cleaning": ingest.item_cleaning,
    "order_upsert": ingest.order_upsert,
    "daily_revenue": totals.daily_revenue,
    "status_counts": totals.status_counts,
    "null_ids": totals.null_id_monitor,
    "orphan_items": orphans.orphan_item_watch,
    "stalled_shipments": shipments.stalled_shipment_watch,
}
PASSWORD_ENV_VAR = "ORDERLOOM_DATABASE_PASSWORD"
_PUBLISH_HELP = "also publish each report as a plain Parquet folder under this one"
_OUTPUT_HELP = "a new folder for the result; by default it is previewed"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:36}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    return 0 if args.handler(spark, args) else 1


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"orderloom.{name}.queries") for name in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orderloom", description="Marketplace order ETL on Spark"
    )
    parser.add_argument("--master", help="Spark master, when not run by spark-submit")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, requires_target: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        if requires_target:
            subparser.add_argument(
                "--target", required=True, help="root folder of the stored tables"
            )
        return subparser

    run = add_command("run", _run)
    run.add_argument(
        "--data-dir", required=True, help="folder with the <dataset>.csv extracts"
    )
    _add_run_options(run)

    backfill = add_command("backfill", _backfill)
    backfill.add_argument(
        "--landing-dir", required=True, help="holds <file_id>/<dataset>.csv"
    )
    _add_run_options(backfill)

    incremental = add_command("incremental", _incremental)
    incremental.add_argument(
        "--data-dir", required=True, help="folder with Parquet extracts"
    )
    incremental.add_argument(
        "--cutoff", type=datetime.fromisoformat, help="leave later rows"
    )
    incremental.add_argument(
        "--feeds-only", action="store_true", help="keep products and sellers"
    )
    incremental.add_argument(
        "--holidays", help="Parquet table with a holiday_date column"
    )

    report = add_command("report", _report)
    report.add_argument(
        "names", nargs="*", help="the reports; by default the four standard ones"
    )
    report.add_argument("--as-of", type=date.fromisoformat, default=date.today())
    report.add_argument(
        "--changed-only", action="store_true", help="skip unchanged months"
    )
    report.add_argument(
        "--sql-dir", help="take the named reports from <name>.sql in this folder"
    )
    report.add_argument(
        "--key", action="append", default=[], help="a SQL report's key column"
    )
    report.add_argument("--publish-to", help=_PUBLISH_HELP)

    sql = add_command("sql", _sql)
    sql.add_argument("file", help="one query over raw.*, warehouse.* and metrics.*")
    sql.add_argument("--output", help=_OUTPUT_HELP)

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "inputs", nargs="+", help="watched folders; for orphan_items: items, orders"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    maintain = add_command("maintain", _maintain)
    maintain.add_argument("tables", nargs="+", help="names such as raw.orders")
    maintain.add_argument(
        "--compact", action="store_true", help="first merge their small files"
    )

    query = add_command("query", _query, requires_target=False)
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("--data-dir", required=True, help="folder with Parquet extracts")
    query.add_argument("--output", help=_OUTPUT_HELP)

    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--holidays", help="Parquet table with a holiday_date column")
    add(
        "--as-of",
        type=date.fromisoformat,
        help="end of the daily report's look-back; default today",
    )
    add("--skip-quality", action="store_true", help="do not run the quality checks")
    add(
        "--fail-on-quality",
        action="store_true",
        help="publish nothing if a check fails",
    )
    add(
        "--null-threshold",
        type=float,
        default=NULL_THRESHOLD_PCT,
        help="tolerated nulls, in percent",
    )
    add("--database-url", help="JDBC address of a database to copy tables to")
    add(
        "--database-user",
        help=f"its user; the password is taken from ${PASSWORD_ENV_VAR}",
    )
    add(
        "--database-layers",
        nargs="+",
        default=DATABASE_LAYERS,
        help="the layers to copy",
    )
    add("--batch-size", type=int, default=BATCH_SIZE, help="rows per database batch")
    add("--publish-to", help=_PUBLISH_HELP)
    add("--run-id", help="give a restart the same id to skip the tables that are done")


def _run_options(args: argparse.Namespace) -> dict:
    return {
        "as_of": args.as_of,
        "skip_quality_checks": args.skip_quality,
        "fail_on_quality": args.fail_on_quality,
        "null_threshold_pct": args.null_threshold,
        "database_url": args.database_url,
        "database_user": args.database_user,
        "database_password": os.environ.get(PASSWORD_ENV_VAR),
        "database_layers": tuple(args.database_layers),
        "batch_size": args.batch_size,
        "publish_to": args.publish_to,
        "run_id": args.run_id,
    }


def _run(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run the batch job from six CSV extracts to the reports."""
    holidays_df = _holidays(spark, args)
    result = run_from_csv(
        spark, args.data_dir, args.target, holidays_df, **_run_options(args)
    )
    return _print_run_summary(spark, result)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run the batch job over many small CSV files in a landing directory."""
    store = TableStore(spark, args.target)
    files_df = read_landing_folder(spark, args.landing_dir)
    options = RunOptions(**_run_options(args))
    return _print_run_summary(
        spark, run_backfill(store, files_df, _holidays(spark, args), options)
    )


def _incremental(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Merge the rows that have landed since the last run into the warehouse."""
    store = TableStore(spark, args.target)
    extracts = Extracts(spark, args.data_dir)
    datasets = {name: extracts[name] for name in FEEDS} if args.feeds_only else extracts
    new_row_counts = run_incremental(
        store, datasets, datetime.now(), args.cutoff, _holidays(spark, args)
    )
    for name, row_count in new_row_counts.items():
        print(f"{name}: {row_count} new rows")
    return True


def _report(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Refresh reports from the stored warehouse."""
    store = TableStore(spark, args.target)
    reports = standard_reports(args.as_of, datetime.now())
    if args.sql_dir:
        reports = {
            name: sql_report(args.sql_dir, name, args.key) for name in args.names
        }
    names = args.names or None
    outcomes = refresh_reports(
        store, reports, names, args.changed_only, args.publish_to
    )
    for name, outcome in outcomes.items():
        print(f"{name}: {outcome.status}, {outcome.error or f'{outcome.rows} rows'}")
    return all(outcome.succeeded for outcome in outcomes.values())


def _stream(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a streaming job that processes new files in the input directories."""
    store = TableStore(spark, args.target)
    if args.job == "order_files":
        inputs = [
            read_landing_folder(spark, folder, as_stream=True) for folder in args.inputs
        ]
    else:
        inputs = [
            spark.readStream.schema(spark.read.parquet(folder).schema).parquet(folder)
            for folder in args.inputs
        ]
    if args.job == "daily_revenue":
        inputs.append(totals.item_totals(StoredStar(store).fact_order_items))
    STREAM_JOBS[args.job](*inputs).run(store, args.every)
    return True


def _maintain(spark: SparkSession, args: argparse.Namespace) -> bool:
    """List directories the tables no longer reference. Stop the tables' writers first."""
    store = TableStore(spark, args.target)
    for table in [maintenance.stored_table(store, name) for name in args.tables]:
        if args.compact:
            maintenance.compact(store, table)
        for folder in maintenance.unused_folders(store, table):
            print(folder)
    return True


def _query(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a built-in query."""
    return _output_result(discover_queries()[args.name](spark, args.data_dir), args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a SQL file on the stored tables."""
    outcome, result_df = try_run_sql_file(TableStore(spark, args.target), args.file)
    return outcome.succeeded and _output_result(result_df, args)


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> bool:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)
    return True


def _holidays(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    return spark.read.parquet(args.holidays) if args.holidays else None


def _print_run_summary(spark: SparkSession, result: RunResult) -> bool:
    run_statuses(spark, result).show(100, truncate=80)
    return result.success
