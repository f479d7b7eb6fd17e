"""Subcommands that query a store or compute a result from the landed tables."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.cli.arguments import (
    add_command,
    add_options_from_signature,
    get_option_kwargs,
    instant,
)
from isotherm.operators.ranking import with_row_number
from isotherm.plans.current import serving as current
from isotherm.plans.current.snapshot import read_snapshot
from isotherm.plans.history import requests, trends
from isotherm.plans.history import serving as history
from isotherm.plans.history.store import read_history
from isotherm.plans.logs import metrics, search
from isotherm.plans.logs.store import LogStore
from isotherm.plans.polls import store as polls
from isotherm.results import discover_queries
from isotherm.sources.defaults import default_role_limits


class Store(NamedTuple):
    read: Callable[[SparkSession, Namespace], DataFrame]
    questions: Mapping[str, Callable[..., DataFrame]]


STORES = {
    "history": Store(
        lambda spark, args: read_history(spark, args.store),
        {
            "city": history.rows_of_city,
            "year": history.rows_of_year,
            "country": history.rows_of_country,
            "search": history.search_cities,
            "catalog": history.catalog,
            "stats": history.city_stats,
            "anomalies": history.strongest_anomalies,
            "warming": trends.warming_and_cooling,
            "hemispheres": history.hemisphere_summary,
            "bands": history.band_summary,
            "latest": history.latest_year,
            "recent-years": history.recent_years,
            "recent-summary": history.recent_summary,
            "recent-anomalies": history.recent_anomalies,
            "periods": history.period_comparison,
        },
    ),
    "current": Store(
        lambda spark, args: read_snapshot(spark, args.store),
        {
            "conditions": current.by_location,
            "anomalies": current.anomalies,
            "hemispheres": current.by_hemisphere,
            "bands": current.by_band,
            "locations": current.locations,
        },
    ),
    "polls": Store(
        lambda spark, args: polls.read_poll_history(spark, args.store),
        {
            "latest": polls.newest_records,
            "trends": polls.trends,
            "series": polls.series,
        },
    ),
    "logs": Store(
        lambda spark, args: LogStore(spark, args.store).read_period(
            args.start, args.end
        ),
        {
            "find": search.find_entries,
            "slow": search.slow_requests,
            "audit": search.user_audit,
            "errors": search.recent_errors,
            "traces": search.traces,
            "trace": search.trace_lines,
            "labels": metrics.label_values,
            "volume": metrics.counts_per_window,
            "series": metrics.series_count,
            "rate": metrics.sliding_rate,
            "users": metrics.user_activity,
            "countries": metrics.country_requests,
            "error-ratio": metrics.error_ratio,
            "top-errors": metrics.top_errors,
            "latency": metrics.latency,
            "latency-estimates": metrics.latency_estimates,
            "clients": metrics.distinct_clients,
            "day-over-day": metrics.day_over_day,
            "silences": metrics.silences,
        },
    ),
}

# Leading sort keys, when present in a result. The other columns break ties from left to right.
_ORDERING_COLUMNS = ("list_name", "kind", "request_id", "row_no")


def add_commands(subparsers) -> None:
    for store_name, store in STORES.items():
        parser = subparsers.add_parser(
            store_name, help=f"Ask the {store_name} store a question."
        )
        query_subparsers = parser.add_subparsers(required=True, metavar="QUESTION")
        for name, query in store.questions.items():
            command = _add_query_command(query_subparsers, name, query)
            command.add_argument(
                "--store", required=True, help="the folder of the stored table"
            )
            if store_name == "logs":
                command.add_argument(
                    "--start", type=instant, help="read no earlier entry"
                )
                command.add_argument("--end", type=instant, help="read no later entry")
            command.add_argument(
                "--role", help="cut the answer to the rows this role may get"
            )
            command.set_defaults(run=_handle_ask, read=store.read)

    parser = subparsers.add_parser(
        "compute", help="Compute a result from the landed tables."
    )
    compute_subparsers = parser.add_subparsers(required=True, metavar="RESULT")
    for name, compute_query in discover_queries().items():
        _add_query_command(compute_subparsers, name, compute_query).set_defaults(
            run=_compute
        )


def print_rows(df: DataFrame) -> None:
    """Print each row as a JSON line, fetching one partition at a time."""
    json_col = F.to_json(
        F.struct("*"), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )
    for (line,) in (
        df.orderBy(*_get_sort_columns(df)).select(json_col).toLocalIterator()
    ):
        print(line)


def _get_sort_columns(df: DataFrame) -> list[Column]:
    leading_cols = [name for name in _ORDERING_COLUMNS if name in df.columns]
    return [F.col(name) for name in dict.fromkeys(leading_cols + df.columns)]


def _add_query_command(subparsers, name: str, question: Callable[..., DataFrame]):
    command = add_command(subparsers, name, question)
    add_options_from_signature(command, question)
    command.add_argument(
        "--output", help="write Parquet to this new folder instead of printing"
    )
    command.set_defaults(question=question)
    return command


def _handle_ask(spark: SparkSession, args: Namespace) -> None:
    result_df = args.question(
        args.read(spark, args), **get_option_kwargs(args, args.question)
    )
    if args.role:
        ranked_df = (
            result_df
            if "row_no" in result_df.columns
            else with_row_number(result_df, _get_sort_columns(result_df))
        )
        capped_df = requests.apply_role_cap(
            ranked_df, args.role, default_role_limits(spark)
        )
        result_df = capped_df.select(*result_df.columns)
    _write_or_print_rows(result_df, args)


def _compute(spark: SparkSession, args: Namespace) -> None:
    _write_or_print_rows(
        args.question(spark, **get_option_kwargs(args, args.question)), args
    )


def _write_or_print_rows(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        print_rows(df)
