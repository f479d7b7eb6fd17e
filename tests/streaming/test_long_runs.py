"""Tests for state and file count growth over many micro-batches. All polls and messages are synthetic."""

from datetime import timedelta
from pathlib import Path

from isotherm.sources.landed import stream_table
from isotherm.streaming import messages, polls
from isotherm.streaming.runtime import run_until_stopped
from tests import odd_rows
from tests.streaming.support import make_drain_settings
from tests.support import assert_rows_equal, list_data_files, write_landing_file


def test_long_run_stays_stateless_compacts_files_and_includes_late_row(spark, tmp_path):
    def make_message(message_id, offset_hours):
        queued_at = odd_rows.START + timedelta(hours=offset_hours)
        return {"message_id": message_id, "queued_at": queued_at, "payload": "{}"}

    for i in range(50):
        write_landing_file(tmp_path, "poll_messages", [make_message(i, i)])
    redelivered = make_message(0, 0)
    two_days_late = make_message(50, 1)
    write_landing_file(tmp_path, "poll_messages", [redelivered, two_days_late])
    settings = make_drain_settings(tmp_path, compact_every=25)
    stream = stream_table(spark, str(tmp_path), "poll_messages", files_per_batch=1)
    query = messages.start_message_parse(stream, settings)
    run_until_stopped(query)

    assert [progress["stateOperators"] for progress in query.recentProgress] == [
        []
    ] * 51
    lines_table = messages.message_lines_table(spark, settings)
    assert_rows_equal(
        lines_table.read().select("message_id"), [(i,) for i in range(51)]
    )
    num_days = lines_table.read().select("day").distinct().count()
    for directory in (lines_table.path, settings.memory("message_parse")):
        assert len(list_data_files(Path(directory))) == num_days + 1


def test_forecast_step_files_are_compacted(spark, tmp_path):
    for poll_id in range(4):
        step = {
            "location_name": f"place {poll_id}",
            "forecast_time": "2025-05-01T03:00:00",
        }
        write_landing_file(tmp_path, "weather_polls", [{"poll_id": poll_id, **step}])
    settings = make_drain_settings(tmp_path, compact_every=3)
    stream = stream_table(spark, str(tmp_path), "weather_polls", files_per_batch=1)
    run_until_stopped(polls.start_poll_dedupe(stream, settings))
    steps_table = polls.forecast_steps_table(spark, settings)
    assert (
        steps_table.read().count(),
        len(list_data_files(Path(steps_table.path))),
    ) == (4, 2)
