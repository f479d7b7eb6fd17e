"""Run each job on edge-case rows in random order over several batches, with a restart in between.

The batch replayed after the restart also triggers compaction of the job's table.
"""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from isotherm.plans.polls.queries import city_index
from isotherm.sources.landed import read_table, stream_table
from isotherm.streaming import (
    episodes,
    forecasts,
    logs,
    messages,
    outlook,
    pairing,
    polls,
)
from isotherm.streaming.runtime import run_until_stopped
from tests import odd_rows
from tests.streaming.support import make_drain_settings, delete_last_commit
from tests.support import (
    assert_rows_equal,
    write_landing_file,
    run_reference_sql,
    to_sorted_tuples,
)


def make_table_reader(table_factory):
    return lambda spark, settings: table_factory(spark, settings).read().drop("day")


# Result name -> (source table, start function, static inputs, result reader).
JOBS = {
    "stream_poll_source": (
        "forecast_responses",
        forecasts.start_poll_source,
        ["places"],
        forecasts.read_poll_records,
    ),
    "stream_forecast_outlook": (
        "forecast_responses",
        outlook.start_forecast_outlook,
        ["places"],
        make_table_reader(outlook.outlook_table),
    ),
    "stream_message_parse": (
        "poll_messages",
        messages.start_message_parse,
        [],
        make_table_reader(messages.message_lines_table),
    ),
    "stream_poll_etl": (
        "poll_messages",
        messages.start_poll_etl,
        ["cities"],
        make_table_reader(messages.poll_history_table),
    ),
    "stream_round_counts": (
        "poll_messages",
        messages.start_round_counts,
        ["cities"],
        make_table_reader(messages.round_counts_table),
    ),
    "stream_poll_dedupe": (
        "weather_polls",
        polls.start_poll_dedupe,
        [],
        make_table_reader(polls.forecast_steps_table),
    ),
    "stream_current_upsert": (
        "weather_polls",
        polls.start_current_upsert,
        [],
        make_table_reader(polls.newest_polls_table),
    ),
    "stream_hourly_weather": (
        "weather_polls",
        polls.start_hourly_weather,
        [],
        polls.read_hourly_weather,
    ),
    "stream_anomaly_episodes": (
        "weather_polls",
        episodes.start_anomaly_episodes,
        ["cities"],
        episodes.read_episodes,
    ),
    "log_ingest": (
        "service_logs",
        logs.start_log_ingest,
        [],
        make_table_reader(logs.log_store),
    ),
    "stream_log_levels": (
        "service_logs",
        logs.start_log_levels,
        [],
        make_table_reader(logs.level_counts_table),
    ),
    "stream_log_alerts": ("service_logs", logs.start_log_alerts, [], logs.read_alerts),
    "stream_request_pairing": (
        "service_logs",
        pairing.start_request_pairing,
        [],
        pairing.read_paired_requests,
    ),
}


@pytest.fixture(scope="module")
def runs(spark, odd_dir, tmp_path_factory):
    """Map each job name to a future that resolves to its settings once all input is processed."""
    static_inputs = {
        "places": read_table(spark, odd_dir, "watched_places"),
        "cities": city_index(spark, odd_dir),
    }

    def run_with_restart(name, base_dir):
        table, start_query, input_names, _ = JOBS[name]
        settings = make_drain_settings(base_dir, compact_every=2)
        rows = odd_rows.build_tables()[table]
        random.Random(11).shuffle(rows)

        def write_and_process(*batches):
            for batch in batches:
                write_landing_file(base_dir, table, batch)
            stream = stream_table(spark, str(base_dir), table, files_per_batch=1)
            run_until_stopped(
                start_query(stream, *map(static_inputs.get, input_names), settings)
            )

        write_and_process([], rows[0::3], rows[1::3])
        delete_last_commit(settings)
        write_and_process(rows[2::3])
        return settings

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_with_restart, name, tmp_path_factory.mktemp(name))
            for name in JOBS
        }


def result(spark, runs, name):
    *_, read_result = JOBS[name]
    return read_result(spark, runs[name].result())


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name != "stream_poll_dedupe"]
)
def test_no_rows_are_lost_or_duplicated(spark, runs, odd_dir, name):
    assert_rows_equal(result(spark, runs, name), run_reference_sql(name, odd_dir))


def test_deduplication_keeps_one_intact_poll_per_forecast_step(spark, runs, odd_dir):
    output_rows = to_sorted_tuples(result(spark, runs, "stream_poll_dedupe"))
    input_rows = to_sorted_tuples(run_reference_sql("typed_polls", odd_dir))
    expected_keys = {
        (name, step) for _, step, _, name, *_ in input_rows if name and step
    }
    assert sorted((name, step) for _, step, _, name, *_ in output_rows) == sorted(
        expected_keys
    )
    assert set(output_rows) <= set(input_rows)


def test_every_line_is_either_stored_or_quarantined(spark, runs):
    quarantined_df = logs.unreadable_lines_table(
        spark, runs["log_ingest"].result()
    ).read()
    lines_df = (
        result(spark, runs, "log_ingest")
        .select(*quarantined_df.columns)
        .union(quarantined_df)
    )
    assert_rows_equal(
        lines_df,
        {tuple(row.values()) for row in odd_rows.build_tables()["service_logs"]},
    )


def test_failed_calls_are_reported(spark, runs, odd_dir):
    failed = forecasts.read_failed_calls(spark, runs["stream_poll_source"].result())
    skipped = run_reference_sql("forecast_skips", odd_dir)
    assert_rows_equal(
        failed, skipped.select(["response_id", "place_id", "skip_reason"])
    )
