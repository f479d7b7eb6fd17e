"""Subcommands for jobs that run to completion."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from isotherm.cli.arguments import add_command, add_multi_line_option, instant
from isotherm.cli.questions import print_rows
from isotherm.plans.batch.run import run_batch
from isotherm.plans.history import requests
from isotherm.plans.history.revisions import RevisableHistory
from isotherm.plans.history.store import read_history
from isotherm.plans.logs.store import RETENTION_HOURS, LogStore
from isotherm.plans.polls.store import compact_and_report, poll_history
from isotherm.sources.landed import read_landed, read_table
from isotherm.sources.readings import read_readings
from isotherm.streaming.runtime import StreamSettings
from isotherm.streaming.shipping import ship_logs

EXIT_PARTIAL_FAILURE = 1
_READINGS_HELP = (
    "monthly readings: CSV with a header line, or a path that ends in .parquet"
)


def add_commands(subparsers) -> None:
    batch = add_command(subparsers, "batch", _handle_batch)
    batch.add_argument("--readings", required=True, help=_READINGS_HELP)
    batch.add_argument("--responses", help="the landed forecast answers")
    batch.add_argument("--places", help="the watched places")
    batch.add_argument(
        "--no-current", action="store_true", help="leave out the current weather"
    )
    batch.add_argument(
        "--output", required=True, help="folder for history, snapshot and reports"
    )
    add_multi_line_option(batch)
    batch.set_defaults(run=_handle_batch)

    revise = add_command(subparsers, "revise", _handle_revise)
    revise.add_argument("--start-from", metavar="READINGS", help=_READINGS_HELP)
    revise.add_argument("--revisions", help="a delivery of corrected and late readings")
    revise.add_argument(
        "--output", required=True, help="folder for the readings and the history"
    )
    add_multi_line_option(revise)
    revise.set_defaults(run=_handle_revise)

    serve = add_command(subparsers, "serve", _handle_serve)
    serve.add_argument(
        "--tables-dir", required=True, help="holds query_requests and role_limits"
    )
    serve.add_argument("--store", required=True, help="the stored history")
    serve.add_argument(
        "--output", required=True, help="new folder for answers and refusals"
    )
    serve.set_defaults(run=_handle_serve)

    retention = add_command(subparsers, "retention", _handle_retention)
    retention.add_argument("--store", required=True, help="the log store")
    retention.add_argument("--hours", type=int, default=RETENTION_HOURS)
    retention.add_argument(
        "--as-of", type=instant, help="by default the newest entry's time"
    )
    retention.set_defaults(run=_handle_retention)

    compact = add_command(subparsers, "compact", _handle_compact)
    compact.add_argument("--store", required=True, help="the poll history")
    compact.set_defaults(run=_handle_compact)

    ship = add_command(subparsers, "ship", _handle_ship)
    ship.add_argument(
        "--log-files", required=True, help="folder or pattern of the files to follow"
    )
    ship.add_argument(
        "--pattern", required=True, help="count the messages that match this"
    )
    ship.add_argument(
        "--output", required=True, help="folder for the log store and the counts"
    )
    ship.add_argument(
        "--checkpoints", required=True, help="shared folder for the progress"
    )
    ship.set_defaults(run=_handle_ship)


def _handle_batch(spark: SparkSession, args: Namespace) -> int:
    """Rebuild the history, the current-weather snapshot and their reports."""
    paths = args.readings, args.output, args.responses, args.places
    result = run_batch(spark, *paths, not args.no_current, args.multi_line)
    print_rows(result.summary(spark))
    return EXIT_PARTIAL_FAILURE if result.current_failure else 0


def _handle_revise(spark: SparkSession, args: Namespace) -> None:
    """Merge corrected and late-arriving readings into the history, after an initial load."""
    if not (args.start_from or args.revisions):
        raise ValueError("give --start-from, --revisions or both")
    store = RevisableHistory(spark, f"{args.output}/readings", f"{args.output}/history")
    if args.start_from:
        store.load(read_readings(spark, args.start_from, args.multi_line))
    if args.revisions:
        store.merge(read_landed(spark, args.revisions, "temperature_revisions"))


def _handle_serve(spark: SparkSession, args: Namespace) -> None:
    """Process all pending requests to the history service."""
    pending_requests = read_table(spark, args.tables_dir, "query_requests")
    role_limits = read_table(spark, args.tables_dir, "role_limits")
    history = read_history(spark, args.store)
    outputs = {
        "data": requests.build_city_responses(pending_requests, role_limits, history),
        "search": requests.build_search_responses(
            pending_requests, role_limits, history
        ),
        "stats": requests.build_stats_responses(pending_requests, role_limits, history),
        "refused": requests.get_rejected_requests(pending_requests),
    }
    for name, df in outputs.items():
        df.write.parquet(f"{args.output}/{name}")


def _handle_retention(spark: SparkSession, args: Namespace) -> None:
    """Expire old log entries, and report which were deleted and which are only hidden."""
    print_rows(
        LogStore(spark, args.store).enforce_retention(args.hours, args.as_of).report
    )


def _handle_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the poll history's closed daily partitions. Run only while no stream writes to it."""
    print_rows(compact_and_report(poll_history(spark, args.store)))


def _handle_ship(spark: SparkSession, args: Namespace) -> None:
    """Ingest lines appended to log files, expire old entries and count matching messages."""
    ship_logs(
        spark,
        args.log_files,
        StreamSettings(args.output, args.checkpoints),
        args.pattern,
    )
