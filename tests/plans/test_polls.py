import re
from datetime import timedelta

import pytest

from isotherm.plans.polls import queries, store
from isotherm.session import overridden
from tests.odd_rows import START
from tests.support import (
    assert_rows_equal,
    list_data_files,
    get_executed_plan,
    to_sorted_tuples,
)


def test_period_bounds_are_inclusive_and_redeliveries_are_deduplicated(spark, odd_dir):
    until = START + timedelta(hours=2)
    [trend] = queries.poll_trends(
        spark, odd_dir, "Port Hot", hours=1, until=until
    ).collect()
    assert (trend.num_measurements, trend.avg_temp, trend.max_wind) == (2, 46, 5)


@pytest.mark.parametrize("hours", [0, 169])
def test_rejects_out_of_range_period(spark, odd_dir, hours):
    with pytest.raises(ValueError, match="hours"):
        queries.poll_trends(spark, odd_dir, hours=hours)


def test_missing_stores_return_empty_results(spark, tmp_path):
    history_df = store.read_poll_history(spark, str(tmp_path / "absent"))
    assert all(
        query(history_df).isEmpty()
        for query in [store.newest_records, store.trends, store.series]
    )
    assert queries.poll_history_latest(spark, str(tmp_path)).isEmpty()


@pytest.fixture
def history(spark, tmp_path):
    """Build a table from three batches, each with five daily records and one with a null timestamp."""
    table = store.poll_history(spark, str(tmp_path))
    poll_times = [*(START + timedelta(days=day) for day in range(5)), None]
    for batch_id in range(3):
        base_record = {
            "message_id": batch_id,
            "country": "Aland",
            "location_name": "A",
            "temperature": 1.0,
        }
        records = [
            base_record
            | {"line_no": line_no, "poll_time": time, "poll_date": time and time.date()}
            for line_no, time in enumerate(poll_times)
        ]
        table.append(spark.createDataFrame(records, table.schema))
    return table


def test_latest_record_queries_prune_date_partitions(history):
    trends_df = store.trends(history.read())
    latest_df = store.newest_records(history.read(), limit=4)
    assert trends_df.first().num_measurements == 6
    assert_rows_equal(
        latest_df.select("message_id", "line_no"), [(2, 4), (1, 4), (0, 4), (2, 3)]
    )
    for result_df, start_date in [(trends_df, "2025-05-01"), (latest_df, "2025-04-29")]:
        with overridden(history.spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            scans = re.findall(
                r"PartitionFilters: \[(.*?)\]", get_executed_plan(result_df.select("*"))
            )
        assert scans and all(f">= {start_date}" in filters for filters in scans)


def test_compaction_of_closed_partitions_is_idempotent_and_preserves_rows(
    history, tmp_path
):
    rows_before = to_sorted_tuples(history.read())
    files_before = list_data_files(tmp_path)
    report = store.compact_and_report(history).select(
        "is_closed", "files_before", "files_after"
    )
    assert_rows_equal(report, [(False, 3, 3), *[(True, 3, 1)] * 5])
    assert_rows_equal(history.read(), rows_before)
    files_after = list_data_files(tmp_path)
    assert {file.parent.name for file in files_before & files_after} == {
        "poll_date=2025-05-02"
    }
    store.compact_closed_days(history)
    assert list_data_files(tmp_path) == files_after
