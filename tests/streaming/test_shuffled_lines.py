"""Log rows are wide, so ingestion must avoid unnecessary shuffles. All log lines are synthetic."""

from unittest.mock import patch

import pytest

from isotherm.plans.logs.store import LogStore
from isotherm.session import overridden
from isotherm.sources.landed import landing_table, stream_table
from isotherm.sources.log_files import LogFiles
from isotherm.streaming.logs import start_log_ingest
from isotherm.streaming.runtime import run_until_stopped
from tests.streaming.support import make_drain_settings
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    make_df,
    write_landing_file,
)


def make_log_lines(*entry_ids):
    raw_line = '{"timestamp": "2025-04-22T12:00:00Z", "service": "api"}'
    return [
        {"entry_id": entry_id, "source_file": "a.log", "raw_line": raw_line}
        for entry_id in entry_ids
    ]


@pytest.fixture(autouse=True)
def as_with_large_tables(spark):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_entry_id_assignment_uses_broadcast_join(spark, tmp_path):
    plans = []
    (tmp_path / "a.log").write_bytes(b"first\nsecond\n")
    log_files = LogFiles(spark, f"{tmp_path}/*.log", str(tmp_path / "progress"))
    log_files.read_on(lambda df: plans.append(get_executed_plan(df)), 0)
    outermost_join = next(node for node in plans[0].splitlines() if "Join" in node)
    assert "BroadcastHashJoin" in outermost_join


def test_new_ids_interleaved_with_stored_ids_skip_join(spark, tmp_path):
    table = landing_table(spark, str(tmp_path), "service_logs")
    table.append(make_df(spark, "service_logs", make_log_lines(1, 3)))
    new_df = table.unstored(
        make_df(spark, "service_logs", make_log_lines(2, 4)), ["entry_id"]
    )
    mixed_df = table.unstored(
        make_df(spark, "service_logs", make_log_lines(2, 3)), ["entry_id"]
    )
    assert_rows_equal(new_df.select("entry_id"), [(2,), (4,)])
    assert_rows_equal(mixed_df.select("entry_id"), [(2,)])
    assert "Join" not in get_executed_plan(new_df)


def test_deduplicates_lines_before_parsing(spark, tmp_path):
    def capture_batch(_, entries_df):
        batches.append(
            (entries_df.select("entry_id").collect(), get_executed_plan(entries_df))
        )

    batches = []
    write_landing_file(tmp_path, "service_logs", make_log_lines(1, 2, 2))
    with patch.object(LogStore, "add", capture_batch):
        logs_df = stream_table(spark, str(tmp_path), "service_logs")
        run_until_stopped(start_log_ingest(logs_df, make_drain_settings(tmp_path)))
    [(entry_ids, plan)] = batches
    assert_rows_equal(entry_ids, [(1,), (2,)])
    [shuffle] = [node for node in plan.splitlines() if "Exchange" in node]
    assert "raw_line" in shuffle and "event_time" not in shuffle
