"""Tests for late data that arrives after a result has been written. All log lines are synthetic."""

from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from isotherm.plans.polls.queries import city_index
from isotherm.sources.landed import stream_table
from isotherm.streaming import episodes, logs, pairing, silence
from isotherm.streaming.runtime import run_until_stopped
from tests.odd_rows import START, make_log_line, make_poll
from tests.streaming.support import make_drain_settings
from tests.support import (
    assert_rows_equal,
    write_landing_file,
    run_reference_sql,
    to_sorted_tuples,
)


def timestamp_at(seconds):
    return START + timedelta(seconds=seconds)


@pytest.fixture
def deliver(spark, tmp_path):
    def write_and_process(table, rows, start_query, *args):
        write_landing_file(tmp_path, table, rows)
        query = start_query(stream_table(spark, str(tmp_path), table), *args)
        run_until_stopped(query)
        return query

    return write_and_process


def test_late_poll_merges_two_episodes_across_midnight(
    spark, odd_dir, tmp_path, deliver
):
    settings = make_drain_settings(tmp_path)
    job = episodes.start_anomaly_episodes, city_index(spark, odd_dir), settings
    deliver(
        "weather_polls",
        [make_poll(1, -3600, "Port", 50.0), make_poll(2, 3600, "Port", 50.0)],
        *job,
    )
    assert episodes.read_episodes(spark, settings).count() == 2

    deliver(
        "weather_polls",
        [make_poll(3, 0, "Port", 60.0), make_poll(2, 3600, "Port", 50.0)],
        *job,
    )
    actual_df = episodes.read_episodes(spark, settings).drop("peak_zscore")
    assert_rows_equal(
        actual_df, [("Port", "hot", timestamp_at(-3600), timestamp_at(3600), 3)]
    )


def test_late_entries_retract_an_alert(spark, tmp_path, deliver):
    settings = make_drain_settings(tmp_path)
    deliver(
        "service_logs",
        [make_log_line(0, 0, level="ERROR")],
        logs.start_log_alerts,
        settings,
    )
    assert_rows_equal(
        logs.read_alerts(spark, settings), [("error_ratio", "query-api", START, 1.0)]
    )

    deliver(
        "service_logs",
        [make_log_line(i, i) for i in range(1, 20)],
        logs.start_log_alerts,
        settings,
    )
    assert logs.read_alerts(spark, settings).isEmpty()


def test_row_two_days_late_is_counted_once_without_streaming_state(
    spark, tmp_path, deliver
):
    settings = make_drain_settings(tmp_path)
    offset_seconds = 2 * 86_400
    job = logs.start_log_levels, settings
    deliver(
        "service_logs",
        [*(make_log_line(i, i) for i in range(50)), make_log_line(50, offset_seconds)],
        *job,
    )
    query = deliver(
        "service_logs", [make_log_line(0, 0), *[make_log_line(51, 1)] * 3000], *job
    )

    counts = (
        logs.level_counts_table(spark, settings)
        .read()
        .select("window_start", "entry_count")
    )
    assert_rows_equal(
        counts, [(timestamp_at(0), 51), (timestamp_at(offset_seconds), 1)]
    )
    assert not query.lastProgress.stateOperators


def test_scheduled_compaction_runs_on_empty_batch(spark, tmp_path, deliver):
    settings = make_drain_settings(tmp_path, compact_every=2)
    for rows in [[make_log_line(0, 0)], [make_log_line(1, 1)], []]:
        deliver("service_logs", rows, logs.start_log_levels, settings)
    assert_rows_equal(
        spark.read.parquet(settings.output("level_counts")).select("entry_count"),
        [(2,)],
    )


def test_request_arriving_after_its_outcome_is_paired_across_midnight(
    spark, tmp_path, deliver
):
    job = pairing.start_request_pairing, make_drain_settings(tmp_path)
    outcomes = [
        make_log_line(i, 20 + 10 * i, trace_id="t", status_code=200) for i in range(3)
    ]
    deliver("service_logs", outcomes, *job)
    query = deliver(
        "service_logs",
        [make_log_line(9, -30, trace_id="t", client_ip="192.0.2.1")],
        *job,
    )
    pairs = pairing.read_paired_requests(spark, job[1])
    assert_rows_equal(
        pairs.select("request_entry_id", "outcome_entry_id"), [(9, 0), (9, 1)]
    )
    assert not query.lastProgress.stateOperators


def test_ingest_preserves_very_long_service_name(spark, tmp_path, deliver):
    settings = make_drain_settings(tmp_path)
    deliver(
        "service_logs",
        [make_log_line(0, 0, service="s" * 300)],
        logs.start_log_ingest,
        settings,
    )
    assert_rows_equal(
        logs.log_store(spark, settings).read().select("service"), [("s" * 300,)]
    )


def test_silence_alert_is_raised_during_inactivity_and_cleared_once(
    spark, tmp_path, deliver
):
    settings = make_drain_settings(tmp_path)
    steady_lines = [make_log_line(i, 60 * i, service="steady") for i in range(1, 9)]
    raised = ("quiet", "raised", timestamp_at(130), timestamp_at(10))

    lines = [make_log_line(0, 10, service="quiet"), *steady_lines[:3]]
    deliver("service_logs", lines, silence.start_silence_alert, settings)
    assert_rows_equal(silence.read_silence_notices(spark, settings), [raised])

    lines = [
        *steady_lines[3:],
        make_log_line(9, 400, service="quiet"),
        make_log_line(10, 410, service="quiet"),
    ]
    deliver("service_logs", lines, silence.start_silence_alert, settings)
    cleared = ("quiet", "cleared", timestamp_at(400), timestamp_at(10))
    assert_rows_equal(silence.read_silence_notices(spark, settings), [raised, cleared])


@pytest.mark.parametrize(
    "batching", ["one file", "as they came", "interleaved", "newest first"]
)
def test_final_silence_notices_do_not_depend_on_batching(
    spark, tables_dir, tmp_path, batching
):
    expected = []
    for service, start, end, _, is_open in to_sorted_tuples(
        run_reference_sql("log_silences", tables_dir)
    ):
        expected.append((service, "raised", start + timedelta(minutes=2), start))
        if not is_open:
            expected.append((service, "cleared", end, start))
    lines = pq.read_table(f"{tables_dir}/service_logs.parquet")
    row_indices = np.arange(len(lines))
    batches_by_strategy = {
        "one file": [row_indices],
        "as they came": np.array_split(row_indices, 8),
        "interleaved": [row_indices[::2], row_indices[1::2]],
        "newest first": np.array_split(row_indices, 3)[::-1],
    }
    for batch_indices in batches_by_strategy[batching]:
        write_landing_file(tmp_path, "service_logs", lines.take(batch_indices))
    settings = make_drain_settings(tmp_path, compact_every=5)
    stream = stream_table(spark, str(tmp_path), "service_logs", files_per_batch=1)
    run_until_stopped(silence.start_silence_alert(stream, settings))
    assert_rows_equal(silence.read_silence_notices(spark, settings), expected)
