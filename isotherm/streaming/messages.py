"""Streaming jobs that consume the poll message queue. Each message holds one poll round's records."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from isotherm.functions.clock import utc_date
from isotherm.operators.nearest import SiteIndex
from isotherm.plans.polls.records import parse_message_lines
from isotherm.plans.polls.scoring import score_polls
from isotherm.plans.polls.store import (
    RECORD_ID_SCHEMA,
    compact_closed_days,
    poll_history,
)
from isotherm.schemas import (
    DATE,
    BOOLEAN,
    TIMESTAMP,
    LONG,
    POLL_VALUES_SCHEMA,
    build_schema,
)
from isotherm.sources.scratch import cached
from isotherm.sources.table import ParquetTable
from isotherm.streaming import runtime
from isotherm.streaming.runtime import POLL_INTERVAL_SECONDS, StreamSettings

log = logging.getLogger(__name__)

_MESSAGE_LINE_SCHEMA = build_schema(
    RECORD_ID_SCHEMA,
    build_schema(is_valid=BOOLEAN, forecast_time=TIMESTAMP, poll_time=TIMESTAMP),
    POLL_VALUES_SCHEMA,
)
_MESSAGE_COUNTS_SCHEMA = build_schema(
    message_id=LONG, queued_at=TIMESTAMP, total_count=LONG, anomaly_count=LONG
)


class BatchCounts(NamedTuple):
    batch_id: int
    total_count: int
    anomaly_count: int


def message_lines_table(spark: SparkSession, settings: StreamSettings) -> ParquetTable:
    return _day_partitioned_table(
        spark, settings.output("message_lines"), _MESSAGE_LINE_SCHEMA
    )


def poll_history_table(spark: SparkSession, settings: StreamSettings) -> ParquetTable:
    return poll_history(spark, settings.output("poll_history"))


def round_counts_table(spark: SparkSession, settings: StreamSettings) -> ParquetTable:
    return _day_partitioned_table(
        spark, settings.output("round_counts"), _MESSAGE_COUNTS_SCHEMA
    )


def log_counts(counts: BatchCounts) -> None:
    log.info("batch %d: %d records, %d of them anomalies", *counts)


def start_message_parse(
    messages: DataFrame,
    settings: StreamSettings,
    interval_seconds: float = POLL_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Parse messages into typed records and flag malformed lines."""
    table = message_lines_table(messages.sparkSession, settings)
    appender = runtime.IdempotentAppender(table, RECORD_ID_SCHEMA.names)

    def write_parsed_lines(batch_df: DataFrame, _: int) -> None:
        appender.append(_with_queue_day(parse_message_lines(batch_df)))

    maintenance = [lambda _: table.compact()]
    return _start_message_stream(
        messages,
        write_parsed_lines,
        "message_parse",
        settings,
        interval_seconds,
        maintenance,
    )


def start_poll_etl(
    messages: DataFrame,
    cities: SiteIndex,
    settings: StreamSettings,
    interval_seconds: float = POLL_INTERVAL_SECONDS,
    report: Callable[[BatchCounts], None] = log_counts,
) -> StreamingQuery:
    """Score every record against its nearest city and append it to the poll history.

    ``cities`` is built once, before the stream starts. Each batch's counts are passed to ``report``.
    """
    table = poll_history_table(messages.sparkSession, settings)
    appender = runtime.IdempotentAppender(table, RECORD_ID_SCHEMA.names)

    def write_scored_polls(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            score_polls(_parse_valid_records(batch_df), cities, RECORD_ID_SCHEMA.names)
        ) as scored_polls:
            counts = BatchCounts(
                batch_id, *scored_polls.agg(*_count_aggregates()).first()
            )
            if counts.total_count:
                appender.append(scored_polls)
                report(counts)

    maintenance = [lambda _: compact_closed_days(table)]
    return _start_message_stream(
        messages,
        write_scored_polls,
        "poll_etl",
        settings,
        interval_seconds,
        maintenance,
    )


def start_round_counts(
    messages: DataFrame,
    cities: SiteIndex,
    settings: StreamSettings,
    interval_seconds: float = POLL_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Count each poll round's records and anomalies. A message never spans two batches."""
    table = round_counts_table(messages.sparkSession, settings)
    appender = runtime.IdempotentAppender(table, ["message_id"])
    message_key = ["message_id", "queued_at"]

    def write_round_counts(batch_df: DataFrame, _: int) -> None:
        scored_polls = score_polls(_parse_valid_records(batch_df), cities, message_key)
        appender.append(
            _with_queue_day(
                scored_polls.groupBy(*message_key).agg(*_count_aggregates())
            )
        )

    maintenance = [lambda _: table.compact()]
    return _start_message_stream(
        messages,
        write_round_counts,
        "round_counts",
        settings,
        interval_seconds,
        maintenance,
    )


def _start_message_stream(
    messages: DataFrame,
    handler: runtime.BatchHandler,
    job_name: str,
    settings: StreamSettings,
    interval_seconds: float,
    maintenance: runtime.MaintenanceTasks,
) -> StreamingQuery:
    dedup_store = runtime.DeduplicationStore(
        messages.sparkSession, settings.memory(job_name), "message_id", "queued_at"
    )
    return runtime.for_each_deduplicated_batch(
        messages,
        dedup_store,
        handler,
        job_name,
        settings,
        interval_seconds,
        maintenance,
    )


def _day_partitioned_table(
    spark: SparkSession, path: str, schema: StructType
) -> ParquetTable:
    return ParquetTable(
        spark, path, build_schema(schema, day=DATE), ("day",), sort_by=("message_id",)
    )


def _with_queue_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", utc_date(F.col("queued_at")))


def _parse_valid_records(messages: DataFrame) -> DataFrame:
    return parse_message_lines(messages).filter("is_valid")


def _count_aggregates() -> list[Column]:
    return [
        F.count("*").alias("total_count"),
        F.count_if("is_anomaly").alias("anomaly_count"),
    ]
