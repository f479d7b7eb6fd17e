"""Subcommand that runs streaming jobs until they are stopped."""

from __future__ import annotations

import os
import signal
import threading
from argparse import Namespace
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from isotherm.cli.arguments import add_command, add_multi_line_option
from isotherm.operators.nearest import SiteIndex
from isotherm.plans.history.yearly import compute_yearly_means
from isotherm.plans.polls.scoring import build_baseline_index
from isotherm.sources import files
from isotherm.sources.defaults import default_places
from isotherm.sources.forecast_service import HttpForecastService
from isotherm.sources.landed import read_table, stream_table, table_path
from isotherm.sources.readings import read_readings
from isotherm.streaming import (
    episodes,
    forecasts,
    logs,
    messages,
    outlook,
    pairing,
    polls,
    silence,
)
from isotherm.streaming.runtime import StreamSettings, run_until_stopped

API_KEY_ENV_VAR = "FORECAST_API_KEY"

# Maps each job to its start function and the inputs passed before the settings argument.
# Upstream jobs must be listed before the jobs that consume their output.
JOBS: dict[str, tuple[Callable[..., StreamingQuery], list[str]]] = {
    "forecast-fetch": (forecasts.start_forecast_fetch, ["places", "service"]),
    "poll-source": (forecasts.start_poll_source, ["forecast_responses", "places"]),
    "outlook": (outlook.start_forecast_outlook, ["forecast_responses", "places"]),
    "poll-etl": (messages.start_poll_etl, ["messages", "cities"]),
    "message-parse": (messages.start_message_parse, ["messages"]),
    "round-counts": (messages.start_round_counts, ["messages", "cities"]),
    "poll-dedupe": (polls.start_poll_dedupe, ["polls"]),
    "current-upsert": (polls.start_current_upsert, ["polls"]),
    "hourly-weather": (polls.start_hourly_weather, ["polls"]),
    "anomaly-episodes": (episodes.start_anomaly_episodes, ["polls", "cities"]),
    "log-landing": (logs.start_log_landing, ["session", "log_files"]),
    "log-ingest": (logs.start_log_ingest, ["service_logs"]),
    "log-levels": (logs.start_log_levels, ["service_logs"]),
    "log-alerts": (logs.start_log_alerts, ["service_logs"]),
    "silence-alert": (silence.start_silence_alert, ["service_logs"]),
    "request-pairing": (pairing.start_request_pairing, ["service_logs"]),
}


def add_commands(subparsers) -> None:
    stream = add_command(subparsers, "stream", _handle_stream)
    stream.add_argument(
        "jobs", nargs="+", choices=JOBS, metavar="JOB", help=", ".join(JOBS)
    )
    stream.add_argument(
        "--tables-dir", help="the landed tables; by default the output folder"
    )
    stream.add_argument("--output", required=True, help="folder for the jobs' tables")
    stream.add_argument(
        "--checkpoints", required=True, help="shared folder for their progress"
    )
    stream.add_argument(
        "--drain", action="store_true", help="stop when all input is worked off"
    )
    stream.add_argument("--interval", type=float, help="seconds between micro-batches")
    stream.add_argument(
        "--readings", help="CSV or Parquet for the baselines, if not landed"
    )
    stream.add_argument("--log-files", help="folder or pattern of the files to land")
    stream.add_argument(
        "--url", help=f"the forecast service; its key is in ${API_KEY_ENV_VAR}"
    )
    add_multi_line_option(stream)
    stream.set_defaults(run=_handle_stream)


def _handle_stream(spark: SparkSession, args: Namespace) -> None:
    """Run one or more streaming jobs. Ctrl-C stops them; a restart resumes from the checkpoints."""
    with _stop_on_signal() as stop_event, ExitStack() as cleanup:
        queries = []
        for query in _start_streaming_queries(spark, args):
            cleanup.callback(query.stop)
            queries.append(query)
            if args.drain:
                run_until_stopped(query, stop=stop_event)
            if stop_event.is_set():
                return
        run_until_stopped(*queries, stop=stop_event)


@contextmanager
def _stop_on_signal() -> Iterator[threading.Event]:
    """Set an event on SIGINT or SIGTERM. Raising instead would break an in-flight Spark call."""
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _start_streaming_queries(
    spark: SparkSession, args: Namespace
) -> Iterator[StreamingQuery]:
    settings = StreamSettings(args.output, args.checkpoints, args.drain)
    tables_dir = args.tables_dir or args.output
    interval_kwargs = (
        {} if args.interval is None else {"interval_seconds": args.interval}
    )

    def load_places() -> DataFrame:
        if files.exists(spark, table_path(tables_dir, "watched_places")):
            return read_table(spark, tables_dir, "watched_places")
        return default_places(spark)

    def read_message_stream() -> DataFrame:
        if "poll-source" in args.jobs:
            return forecasts.poll_records_as_messages(spark, settings)
        return stream_table(spark, tables_dir, "poll_messages")

    def read_poll_stream() -> DataFrame:
        if "poll-source" in args.jobs:
            return forecasts.poll_records_as_polls(spark, settings)
        return stream_table(spark, tables_dir, "weather_polls")

    @cache
    def get_city_index() -> SiteIndex:
        path = args.readings or table_path(tables_dir, "city_temperatures")
        return build_baseline_index(
            compute_yearly_means(read_readings(spark, path, args.multi_line))
        )

    def create_forecast_service() -> HttpForecastService:
        return HttpForecastService(
            _require_option(args.url, "--url"), os.environ.get(API_KEY_ENV_VAR, "")
        )

    input_factories = {
        "session": lambda: spark,
        "places": lambda: load_places,
        "polls": read_poll_stream,
        "messages": read_message_stream,
        "cities": get_city_index,
        "service": create_forecast_service,
        "log_files": lambda: _require_option(args.log_files, "--log-files"),
    }
    for job, (start_query, input_names) in JOBS.items():
        if job in args.jobs:
            inputs = [
                (
                    input_factories[name]()
                    if name in input_factories
                    else stream_table(spark, tables_dir, name)
                )
                for name in input_names
            ]
            yield start_query(*inputs, settings, **interval_kwargs)


def _require_option(value: str | None, option: str) -> str:
    if not value:
        raise ValueError(f"these jobs need {option}")
    return value
