"""End-to-end CLI tests that chain commands as an operator would. All log lines are synthetic."""

import csv
import json
import signal
import threading
import time

import pytest

from isotherm.cli import main
from tests import odd_rows
from tests.support import assert_rows_equal, write_landing_file, run_reference_sql


@pytest.fixture
def run(spark, capsys):
    def run(command, status=0):
        assert main(command.split()) == status
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run


def test_role_row_limit_applies_to_results_without_row_numbers(run, tmp_path):
    places = [(f"City {i:02}", "Aland", "1N", "1E") for i in range(60)]
    readings = [
        row
        for place in places
        for row in odd_rows.make_monthly_readings(place, [2000], lambda y, m: 1)
    ]
    write_landing_file(tmp_path, "city_temperatures", readings)
    run(
        f"revise --output {tmp_path}/out --start-from {tmp_path}/city_temperatures.parquet"
    )
    rows = run(f"history stats --store {tmp_path}/out/history --role BASIC")
    assert [row["city"] for row in rows] == [city for city, *_ in places[:50]]


def test_revise_then_query_history(run, odd_dir, tmp_path):
    run(f"revise --output {tmp_path}", status=2)
    run(
        f"revise --output {tmp_path} --start-from {odd_dir}/city_temperatures.parquet"
        f" --revisions {odd_dir}/temperature_revisions.parquet"
    )
    [latest] = run(f"history latest --store {tmp_path}/history")
    assert (latest["city"], latest["year"]) == ("Short", 2020)


def test_stream_polls_then_query_trends(run, odd_dir, tmp_path):
    dir_args = f"--output {tmp_path}/out --checkpoints {tmp_path}/checkpoints"
    run(f"stream poll-etl --tables-dir {odd_dir} {dir_args} --drain")
    [trend] = run(
        f"polls trends --store {tmp_path}/out/poll_history --until 2025-04-28T12:00:00"
    )
    assert (trend["location_name"], trend["max_temp"], trend["avg_wind"]) == (
        "Pôrt Quillon",
        60,
        5,
    )


def test_ingest_log_files_then_query_and_apply_retention(run, tmp_path):
    old_line, new_line = (
        odd_rows.make_log_line(0, days * 86_400)["raw_line"] for days in (0, 8)
    )
    (tmp_path / "api.log").write_text(f"{old_line}\n{new_line}\n{new_line}\nnot json\n")
    dir_args = f"--output {tmp_path}/out --checkpoints {tmp_path}/checkpoints"
    run(
        f"stream log-ingest log-landing --log-files {tmp_path}/*.log {dir_args} --drain"
    )

    store_arg = f"--store {tmp_path}/out/log_entries"
    assert [row["raw_line"] for row in run(f"logs find {store_arg}")] == [
        old_line,
        new_line,
        new_line,
    ]
    volume = run(f"logs volume {store_arg} --labels service level --start 2025-05-01")
    assert [(row["level"], row["entry_count"]) for row in volume] == [("INFO", 2)]
    report = run(f"retention {store_arg}")
    assert [(row["kept_entries"], row["expired_entries"]) for row in report] == [
        (0, 1),
        (2, 0),
    ]
    assert (report[0]["removed_entries"], report[0]["hidden_entries"]) == (0, 1)
    assert run(f"logs find {store_arg} --end 2025-05-01") == []


def test_compute_writes_result(spark, run, odd_dir, tmp_path):
    run(
        f"compute log_top_errors --tables-dir {odd_dir} --limit 5 --output {tmp_path}/top"
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/top"),
        run_reference_sql("log_top_errors", odd_dir),
    )


@pytest.mark.parametrize("number", [signal.SIGINT, signal.SIGTERM])
def test_signal_stops_live_streams_gracefully(spark, run, odd_dir, tmp_path, number):
    def send_signal_after_startup():
        while len(spark.streams.active) < 2:
            time.sleep(0.2)
        signal.raise_signal(number)

    threading.Thread(target=send_signal_after_startup, daemon=True).start()
    dir_args = f"--output {tmp_path}/out --checkpoints {tmp_path}/checkpoints"
    run(f"stream poll-dedupe log-levels --tables-dir {odd_dir} {dir_args}")
    assert not spark.streams.active


def test_fetch_without_api_key_starts_no_streams(spark, run, tmp_path, monkeypatch):
    monkeypatch.delenv("FORECAST_API_KEY", raising=False)
    dir_args = f"--output {tmp_path}/out --checkpoints {tmp_path}/checkpoints"
    run(f"stream forecast-fetch --url https://forecast.example {dir_args}", status=2)
    assert not spark.streams.active
