"""Tests for stream startup, metrics and shutdown, using synthetic logs and forecast responses."""

import time
from dataclasses import replace
from datetime import datetime, timezone
from functools import partial
from unittest.mock import Mock

import pytest

from isotherm.plans.polls.queries import city_index
from isotherm.sources.defaults import PLACES, default_places
from isotherm.sources.landed import read_table, stream_table
from isotherm.streaming import forecasts, live, messages, silence
from isotherm.streaming.runtime import StreamSettings, run_until_stopped
from tests import odd_rows
from tests.streaming.support import make_drain_settings, delete_last_commit
from tests.support import assert_rows_equal, write_landing_file


@pytest.mark.parametrize(
    "folders", [("", "checkpoints"), ("output", ""), ("same", "same/")]
)
def test_settings_reject_invalid_directories(folders):
    with pytest.raises(ValueError):
        StreamSettings(*folders)


def test_one_failure_stops_all_streams():
    running_query, failing_query = Mock(), Mock()
    running_query.awaitTermination.return_value = False
    failing_query.awaitTermination.side_effect = OSError
    with pytest.raises(OSError):
        run_until_stopped(running_query, failing_query)
    running_query.stop.assert_called_once()


def test_keyboard_interrupt_stops_query_and_propagates():
    query = Mock(**{"awaitTermination.side_effect": KeyboardInterrupt})
    with pytest.raises(KeyboardInterrupt):
        run_until_stopped(query)
    query.stop.assert_called_once()


def test_reports_counts_for_each_non_empty_batch(spark, odd_dir, tmp_path):
    non_empty_message, *_, empty_message = odd_rows.build_tables()["poll_messages"][:6]
    write_landing_file(tmp_path, "poll_messages", [non_empty_message])
    write_landing_file(tmp_path, "poll_messages", [empty_message])
    messages_df = stream_table(spark, str(tmp_path), "poll_messages", files_per_batch=1)
    reports = []
    cities = city_index(spark, odd_dir)
    settings = make_drain_settings(tmp_path)
    run_until_stopped(
        messages.start_poll_etl(messages_df, cities, settings, report=reports.append)
    )
    assert [(counts.total_count, counts.anomaly_count) for counts in reports] == [
        (3, 1)
    ]


def test_each_fetch_is_written_to_poll_history_exactly_once(spark, odd_dir, tmp_path):
    settings = make_drain_settings(tmp_path)
    places = default_places(spark)
    body = odd_rows.make_forecast_body()

    def run_fetch():
        query = forecasts.start_forecast_fetch(
            places, lambda lat, lon: (200, body), settings
        )
        run_until_stopped(query)

    run_fetch()
    run_fetch()
    delete_last_commit(settings)
    run_fetch()
    landed_df = read_table(spark, settings.output_dir, "forecast_responses")
    num_cycles, remainder = divmod(landed_df.count(), len(PLACES))
    assert num_cycles >= 2 and not remainder
    assert landed_df.select("response_id").distinct().count() == landed_df.count()

    responses_df = stream_table(spark, settings.output_dir, "forecast_responses")
    run_until_stopped(forecasts.start_poll_source(responses_df, places, settings))
    messages_df = forecasts.poll_records_as_messages(spark, settings)
    run_until_stopped(
        messages.start_poll_etl(messages_df, city_index(spark, odd_dir), settings)
    )
    scored_df = (
        messages.poll_history_table(spark, settings).read().filter("temperature > 16")
    )
    assert_rows_equal(
        scored_df.groupBy("location_name").count(),
        [(name, num_cycles) for name, *_ in PLACES],
    )


def test_place_added_mid_stream_propagates_through_live_pipeline(
    spark, odd_dir, tmp_path
):
    def add_watched_place(place_id, name):
        place = {"place_id": place_id, "place_name": name, "lat": 32.0, "lon": 91.0}
        write_landing_file(tmp_path, "watched_places", [place])

    def wait_until_fetched(place_id):
        deadline = time.monotonic() + 120
        while (
            read_responses().filter(f"place_id = {place_id}").isEmpty()
            and time.monotonic() < deadline
        ):
            fetch_query.awaitTermination(0.5)

    settings = make_drain_settings(tmp_path)
    body = odd_rows.make_forecast_body(temp_surface=[333.15])
    read_places = partial(read_table, spark, str(tmp_path), "watched_places")
    read_responses = partial(
        read_table, spark, settings.output_dir, "forecast_responses", missing_ok=True
    )
    add_watched_place(1, "Old")
    live_settings = replace(settings, drain=False)
    fetch_query = forecasts.start_forecast_fetch(
        read_places, lambda lat, lon: (200, body), live_settings, 0.5
    )
    try:
        wait_until_fetched(1)
        add_watched_place(2, "New")
        wait_until_fetched(2)
    finally:
        fetch_query.stop()

    responses_df = stream_table(spark, settings.output_dir, "forecast_responses")
    live.run_live_weather(
        responses_df, read_places, city_index(spark, odd_dir), settings
    )
    summary_df = live.read_live_summary(spark, settings)
    assert (
        summary_df.groupBy().sum("num_anomalies").first()[0] == read_responses().count()
    )
    metrics_df = summary_df.select(
        "location_name", "num_steps", "num_episodes", "max_hourly_temp"
    )
    assert_rows_equal(metrics_df, [("Old", 1, 1, 60.0), ("New", 1, 1, 60.0)])


def test_live_silence_alert_fires_without_new_log_lines(spark, tmp_path):
    now = (datetime.now(timezone.utc) - odd_rows.START).total_seconds()
    future_line = odd_rows.make_log_line(2, now + 10**7, service="wrong clock")
    write_landing_file(
        tmp_path, "service_logs", [odd_rows.make_log_line(1, now), future_line]
    )
    settings = replace(make_drain_settings(tmp_path), drain=False)
    read_notices = partial(silence.read_silence_notices, spark, settings)
    logs_df = stream_table(spark, str(tmp_path), "service_logs")
    query = silence.start_silence_alert(
        logs_df, settings, interval_seconds=0.5, limit_seconds=2
    )
    try:
        deadline = time.monotonic() + 60
        while read_notices().isEmpty() and time.monotonic() < deadline:
            query.awaitTermination(1)
    finally:
        query.stop()
    assert_rows_equal(
        read_notices().select("service", "notice"), [("query-api", "raised")]
    )
