"""Queries that run each streaming job over all available input and read back its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotherm.plans.polls import store
from isotherm.plans.polls.queries import city_index
from isotherm.sources.landed import read_table, stream_table
from isotherm.sources.scratch import ScratchDir
from isotherm.streaming import (
    episodes,
    forecasts,
    live,
    logs,
    messages,
    outlook,
    pairing,
    polls,
    silence,
)
from isotherm.streaming.runtime import StreamSettings, run_until_stopped


def stream_poll_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return poll records built from the forecast response stream."""
    settings = single_run_settings(spark)
    responses = stream_table(spark, tables_dir, "forecast_responses")
    places = read_table(spark, tables_dir, "watched_places")
    run_until_stopped(forecasts.start_poll_source(responses, places, settings))
    return forecasts.read_poll_records(spark, settings)


def live_weather_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run forecast responses through the full live pipeline and return metrics per location."""
    settings = single_run_settings(spark)
    responses = stream_table(spark, tables_dir, "forecast_responses")
    places = read_table(spark, tables_dir, "watched_places")
    live.run_live_weather(responses, places, city_index(spark, tables_dir), settings)
    return live.read_live_summary(spark, settings)


def stream_forecast_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the daily outlook per watched place, using the latest forecast for each step."""
    settings = single_run_settings(spark)
    responses = stream_table(spark, tables_dir, "forecast_responses")
    places = read_table(spark, tables_dir, "watched_places")
    run_until_stopped(outlook.start_forecast_outlook(responses, places, settings))
    return outlook.outlook_table(spark, settings).read()


def stream_message_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse queued message lines into typed records, flagging malformed lines."""
    settings = single_run_settings(spark)
    message_stream = stream_table(spark, tables_dir, "poll_messages")
    run_until_stopped(messages.start_message_parse(message_stream, settings))
    return messages.message_lines_table(spark, settings).read().drop("day")


def stream_poll_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the poll history, with each queued record scored against its nearest city."""
    settings = single_run_settings(spark)
    message_stream = stream_table(spark, tables_dir, "poll_messages")
    run_until_stopped(
        messages.start_poll_etl(message_stream, city_index(spark, tables_dir), settings)
    )
    return messages.poll_history_table(spark, settings).read()


def stream_history_latest(
    spark: SparkSession, tables_dir: str, text: str | None = None, limit: int = 100
) -> DataFrame:
    """Return the latest records from the poll history written by the streaming ETL job."""
    return store.newest_records(stream_poll_etl(spark, tables_dir), text, limit)


def stream_history_trends(
    spark: SparkSession, tables_dir: str, location: str | None = None, hours: int = 24
) -> DataFrame:
    """Return each location's trends over the last ``hours`` from the streamed poll history."""
    return store.trends(stream_poll_etl(spark, tables_dir), location, hours)


def stream_round_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of anomalous records in each poll round."""
    settings = single_run_settings(spark)
    message_stream = stream_table(spark, tables_dir, "poll_messages")
    run_until_stopped(
        messages.start_round_counts(
            message_stream, city_index(spark, tables_dir), settings
        )
    )
    return messages.round_counts_table(spark, settings).read().drop("day")


def stream_poll_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return polls deduplicated by location and forecast step."""
    settings = single_run_settings(spark)
    poll_stream = stream_table(spark, tables_dir, "weather_polls")
    run_until_stopped(polls.start_poll_dedupe(poll_stream, settings))
    return polls.forecast_steps_table(spark, settings).read().drop("day")


def stream_current_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest conditions for each location."""
    settings = single_run_settings(spark)
    poll_stream = stream_table(spark, tables_dir, "weather_polls")
    run_until_stopped(polls.start_current_upsert(poll_stream, settings))
    return polls.newest_polls_table(spark, settings).read()


def stream_hourly_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return hourly temperature, wind and pressure metrics for each location."""
    settings = single_run_settings(spark)
    poll_stream = stream_table(spark, tables_dir, "weather_polls")
    run_until_stopped(polls.start_hourly_weather(poll_stream, settings))
    return polls.read_hourly_weather(spark, settings)


def stream_anomaly_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return temperature anomalies grouped into hot and cold episodes per location."""
    settings = single_run_settings(spark)
    poll_stream = stream_table(spark, tables_dir, "weather_polls")
    cities = city_index(spark, tables_dir)
    run_until_stopped(episodes.start_anomaly_episodes(poll_stream, cities, settings))
    return episodes.read_episodes(spark, settings)


def log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest all raw log lines and return the contents of the log store."""
    settings = single_run_settings(spark)
    lines = stream_table(spark, tables_dir, "service_logs")
    run_until_stopped(logs.start_log_ingest(lines, settings))
    return logs.log_store(spark, settings).read()


def stream_log_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return log counts per service and level in five-minute windows."""
    settings = single_run_settings(spark)
    lines = stream_table(spark, tables_dir, "service_logs")
    run_until_stopped(logs.start_log_levels(lines, settings))
    return logs.level_counts_table(spark, settings).read()


def stream_log_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return alerts for high error ratios, critical entries and traffic spikes."""
    settings = single_run_settings(spark)
    lines = stream_table(spark, tables_dir, "service_logs")
    run_until_stopped(logs.start_log_alerts(lines, settings))
    return logs.read_alerts(spark, settings)


def stream_silence_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return raised and cleared notices for services that stop logging for over two minutes."""
    settings = single_run_settings(spark)
    lines = stream_table(spark, tables_dir, "service_logs")
    run_until_stopped(silence.start_silence_alert(lines, settings))
    return silence.read_silence_notices(spark, settings)


def stream_request_pairing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each logged request with its response or failure, including unmatched requests."""
    settings = single_run_settings(spark)
    lines = stream_table(spark, tables_dir, "service_logs")
    run_until_stopped(pairing.start_request_pairing(lines, settings))
    return pairing.read_paired_requests(spark, settings)


def single_run_settings(spark: SparkSession) -> StreamSettings:
    """Return settings for a single ``availableNow`` run that writes to a new scratch directory."""
    scratch = ScratchDir(spark, "stream")
    return StreamSettings(
        scratch.path("output"), scratch.path("checkpoints"), drain=True
    )
