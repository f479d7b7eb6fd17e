"""Join each logged request to its response or failure, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.functions.clock import (
    SECONDS_PER_MINUTE,
    add_seconds,
    utc_date,
    window_start,
)
from isotherm.plans.logs.entries import parse_log_lines
from isotherm.schemas import (
    DATE,
    BOOLEAN,
    TIMESTAMP,
    INT,
    LONG,
    DOUBLE,
    STRING,
    build_schema,
)
from isotherm.sources.table import ParquetTable
from isotherm.streaming import runtime
from isotherm.streaming.runtime import REFRESH_INTERVAL_SECONDS, StreamSettings

MAX_WAIT_SECONDS = SECONDS_PER_MINUTE

_OUTCOME_SCHEMA = build_schema(status_code=INT, error_type=STRING, duration_ms=DOUBLE)
_CALL_EVENT_SCHEMA = build_schema(
    _OUTCOME_SCHEMA,
    event_time=TIMESTAMP,
    trace_id=STRING,
    path=STRING,
    is_request=BOOLEAN,
)
_PAIR_KEY = ["request_entry_id", "outcome_entry_id"]
_PAIR_SCHEMA = build_schema(
    _OUTCOME_SCHEMA, request_entry_id=LONG, outcome_entry_id=LONG, day=DATE
)


def start_request_pairing(
    lines: DataFrame,
    settings: StreamSettings,
    interval_seconds: float = REFRESH_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Store deduplicated requests and outcomes, and append each pair once both sides arrive."""
    event_store = _call_event_store(lines.sparkSession, settings)
    table = _pairs_table(lines.sparkSession, settings)
    appender = runtime.IdempotentAppender(table, _PAIR_KEY)

    def append_pairs(new_events: DataFrame, batch_id: int) -> None:
        time_bounds = [
            add_seconds(F.col("event_time"), sign * MAX_WAIT_SECONDS)
            for sign in (-1, 1)
        ]
        days = new_events.select(
            F.explode(F.array(*map(utc_date, time_bounds))).alias("day")
        )
        candidates = event_store.table.read().filter(
            event_store.table.partitions_of(days)
        )
        prior_events = candidates.filter(F.col("batch_id") < batch_id).join(
            new_events, "trace_id", "left_semi"
        )
        prior_events = prior_events.select(*new_events.columns)
        appender.append(
            _join_requests_to_outcomes(
                new_events, new_events.union(prior_events)
            ).union(_join_requests_to_outcomes(prior_events, new_events))
        )

    events = (
        parse_log_lines(lines, "trace_id", "path", "client_ip", *_OUTCOME_SCHEMA.names)
        .dropna(subset=["event_time", "trace_id"])
        .dropna(how="all", subset=["client_ip", "status_code", "error_type"])
        .withColumn("is_request", F.col("client_ip").isNotNull())
        .select("entry_id", *_CALL_EVENT_SCHEMA.names)
    )
    maintenance_tasks = [lambda _: table.compact()]
    return runtime.for_each_deduplicated_batch(
        events,
        event_store,
        append_pairs,
        "request_pairing",
        settings,
        interval_seconds,
        maintenance_tasks,
    )


def read_paired_requests(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    """Return all requests left-joined to their outcomes.

    Unmatched requests are identified at read time rather than in the stream, because an outcome
    may still arrive late.
    """
    requests = _select_requests(_call_event_store(spark, settings).table.read())
    return requests.join(
        _pairs_table(spark, settings).read(), "request_entry_id", "left"
    ).select(*_PAIR_KEY, "trace_id", "requested_at", "path", *_OUTCOME_SCHEMA.names)


def _select_requests(events: DataFrame) -> DataFrame:
    return events.filter("is_request").select(
        F.col("entry_id").alias("request_entry_id"),
        "trace_id",
        F.col("event_time").alias("requested_at"),
        "path",
    )


def _join_requests_to_outcomes(
    request_events: DataFrame, outcome_events: DataFrame
) -> DataFrame:
    """Join on trace ID and minute window; the window limits skew from heavily reused trace IDs."""
    request_time = F.col("requested_at")
    outcome_time = F.col("event_time")
    deadline = add_seconds(request_time, MAX_WAIT_SECONDS)
    minutes = F.array(
        *(window_start(ts, MAX_WAIT_SECONDS) for ts in (request_time, deadline))
    )
    requests = _select_requests(request_events).withColumn("minute", F.explode(minutes))
    outcomes = outcome_events.filter(~F.col("is_request")).withColumns(
        {
            "outcome_entry_id": F.col("entry_id"),
            "minute": window_start(outcome_time, MAX_WAIT_SECONDS),
        }
    )
    pairs = requests.join(outcomes, ["trace_id", "minute"]).filter(
        outcome_time.between(request_time, deadline)
    )
    return pairs.withColumn("day", utc_date(request_time)).select(*_PAIR_SCHEMA.names)


def _call_event_store(
    spark: SparkSession, settings: StreamSettings
) -> runtime.DeduplicationStore:
    path = settings.output("call_events")
    return runtime.DeduplicationStore(
        spark, path, "entry_id", "event_time", _CALL_EVENT_SCHEMA
    )


def _pairs_table(spark: SparkSession, settings: StreamSettings) -> ParquetTable:
    return ParquetTable(spark, settings.output("call_pairs"), _PAIR_SCHEMA, ("day",))
