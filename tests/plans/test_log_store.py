from datetime import timedelta
from pathlib import Path

import pytest

from isotherm.plans.logs import metrics, search
from isotherm.plans.logs.store import LogStore
from isotherm.sources.landed import read_table
from isotherm.sources.scratch import ScratchDir
from tests.odd_rows import START
from tests.support import (
    assert_rows_equal,
    list_data_files,
    get_executed_plan,
    run_reference_sql,
)


def load_log_store(spark, odd_dir, path):
    store = LogStore(spark, str(path))
    store.load(read_table(spark, odd_dir, "service_logs"))
    return store


@pytest.fixture(scope="module")
def store(spark, odd_dir, tmp_path_factory):
    return load_log_store(spark, odd_dir, tmp_path_factory.mktemp("logs"))


@pytest.mark.parametrize(
    "question, name",
    [
        (metrics.error_ratio, "log_error_ratio"),
        (metrics.latency, "log_latency"),
        (search.user_audit, "log_user_audit"),
        (search.traces, "log_traces"),
    ],
)
def test_store_queries_match_reference_sql_on_raw_logs(store, odd_dir, question, name):
    assert_rows_equal(question(store.read()), run_reference_sql(name, odd_dir))


def test_period_query_on_labels_skips_json_parsing_and_prunes_partitions(store):
    first_minute_df = store.read_period(START, START + timedelta(minutes=1))
    counts = metrics.counts_per_window(first_minute_df, ["level"], service="query-api")
    assert_rows_equal(counts, [("INFO", START, 5)])
    plan = get_executed_plan(counts)
    assert "from_json" not in plan and "PartitionFilters: [isnotnull(log_date" in plan


def test_search_applies_all_filters(store):
    matches_df = search.find_entries(
        store.read(), level="ERROR", matching="[Oo]ld T", without="Bold"
    )
    assert [row.user_name for row in matches_df.collect()] == ["ada"]


def test_retention_preserves_recent_partitions_and_resumes_after_interruption(
    spark, odd_dir
):
    def interrupt(_):
        raise InterruptedError

    scratch = ScratchDir(spark, "retention")
    path = Path(scratch.path("entries"))
    store = load_log_store(spark, odd_dir, path)
    recent_files = {
        file for file in list_data_files(path) if "log_date=2025-05" in str(file)
    }
    with pytest.raises(InterruptedError):
        store.enforce_retention(discard=interrupt)

    report = store.enforce_retention(discard=scratch.discard).report.collect()
    retained_count = sum(
        run_reference_sql("log_retention", odd_dir)["kept_entries"].to_pylist()
    )
    assert sum(row.expired_entries for row in report) == 0
    assert (
        sum(row.kept_entries for row in report)
        == spark.read.parquet(str(path)).count()
        == retained_count
    )
    assert recent_files and recent_files <= list_data_files(path)


def test_retention_does_not_delete_directories_by_default(spark, odd_dir, tmp_path):
    store = load_log_store(spark, odd_dir, tmp_path)
    report, expired_dirs = store.enforce_retention()
    expected = run_reference_sql("log_retention", odd_dir)
    assert_rows_equal(report.select(*expected.column_names), expected)
    retained_count, expired_count, removed_count, hidden_count = (
        report.groupBy().sum().first()
    )
    assert hidden_count and expired_count == removed_count + hidden_count
    assert spark.read.parquet(str(tmp_path)).count() == retained_count + hidden_count
    assert store.read_period(None, START + timedelta(days=2)).isEmpty()
    assert expired_dirs
    assert all(
        Path(directory.removeprefix("file:")).exists() for directory in expired_dirs
    )
