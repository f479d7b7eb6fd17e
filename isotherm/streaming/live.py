"""The end-to-end live pipeline, from forecast responses to all tables derived from polls."""

from __future__ import annotations

import threading
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.operators.nearest import SiteIndex
from isotherm.streaming import episodes, forecasts, messages, polls
from isotherm.streaming.runtime import (
    POLL_INTERVAL_SECONDS,
    StreamSettings,
    run_until_stopped,
)


def run_live_weather(
    responses: DataFrame,
    places: forecasts.PlacesSource,
    cities: SiteIndex,
    settings: StreamSettings,
    interval_seconds: float = POLL_INTERVAL_SECONDS,
    stop_event: threading.Event | None = None,
) -> None:
    """Convert forecast responses to polls and maintain the downstream tables.

    Updates the poll history, forecast steps, current conditions, hourly weather and episodes.
    Runs until ``stop_event`` is set, a query fails or, in drain mode, all responses are processed.
    All queries are stopped on exit, and each resumes from its own checkpoint on the next run.
    """
    spark = responses.sparkSession
    message_stream = forecasts.poll_records_as_messages(spark, settings)
    poll_stream = forecasts.poll_records_as_polls(spark, settings)
    consumers = [
        (messages.start_poll_etl, message_stream, cities),
        (polls.start_poll_dedupe, poll_stream),
        (polls.start_current_upsert, poll_stream),
        (polls.start_hourly_weather, poll_stream),
        (episodes.start_anomaly_episodes, poll_stream, cities),
    ]
    with ExitStack() as cleanup:
        queries = [
            forecasts.start_poll_source(responses, places, settings, interval_seconds)
        ]
        cleanup.callback(queries[0].stop)
        if settings.drain:
            run_until_stopped(queries[0], stop=stop_event)
        for start_query, *inputs in consumers:
            queries.append(start_query(*inputs, settings, interval_seconds))
            cleanup.callback(queries[-1].stop)
        run_until_stopped(*queries, stop=stop_event)


def read_live_summary(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    """Return each named location's per-table metrics, latest poll and that poll's z-score."""
    history = messages.poll_history_table(spark, settings).read()
    scores = history.selectExpr(
        "message_id AS poll_id", "city", "country", "temperature_zscore"
    )
    summary = (
        polls.newest_polls_table(spark, settings).read().join(scores, "poll_id", "left")
    )
    row_count = F.count("*")
    table_metrics = [
        (history, {"num_polls": row_count, "num_anomalies": F.count_if("is_anomaly")}),
        (polls.forecast_steps_table(spark, settings).read(), {"num_steps": row_count}),
        (
            polls.read_hourly_weather(spark, settings),
            {"num_hours": row_count, "max_hourly_temp": F.max("avg_temp")},
        ),
        (episodes.read_episodes(spark, settings), {"num_episodes": row_count}),
    ]
    for df, metrics in table_metrics:
        totals = df.groupBy("location_name").agg(
            *(expr.alias(name) for name, expr in metrics.items())
        )
        summary = summary.join(totals, "location_name", "left")
    count_columns = [
        "num_polls",
        "num_anomalies",
        "num_steps",
        "num_hours",
        "num_episodes",
    ]
    latest_poll_columns = ["poll_time", "temperature_celsius", *scores.columns[1:]]
    return summary.fillna(0, count_columns).select(
        "location_name", *count_columns, "max_hourly_temp", *latest_poll_columns
    )
