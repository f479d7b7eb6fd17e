"""Task count, not task size, must grow with the number of readings. All readings are synthetic."""

import uuid

import pytest

from isotherm.plans.history import readings
from isotherm.results import discover_queries
from isotherm.session import overridden
from isotherm.sources.landed import read_table
from tests.support import assert_rows_equal, write_landing_file

RESULTS = discover_queries()
PLACES = 20
YEARS = range(2000, 2005)
MONTHS = range(1, 13)
MISSING = (2002, 6)
READINGS_PER_PLACE = len(YEARS) * len(MONTHS) - 1


@pytest.fixture
def folder(tmp_path, monkeypatch):
    """Write one file per location, each sized for one task. Temperatures equal the month number."""
    monkeypatch.setattr(readings, "READINGS_PER_TASK", READINGS_PER_PLACE)
    months = [
        (year, month) for year in YEARS for month in MONTHS if (year, month) != MISSING
    ]
    rows = [{"dt": f"{y}-{m:02}-01", "average_temperature": str(m)} for y, m in months]
    for place in range(PLACES):
        write_landing_file(
            tmp_path,
            "city_temperatures",
            [row | {"city": f"{place:02}"} for row in rows],
        )
    return str(tmp_path)


def run_with_task_counts(spark, query_name, input_dir):
    """Run a query and return its rows and the task count of each job's final stage."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        rows = RESULTS[query_name](spark, input_dir).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = map(tracker.getStageInfo, {max(job.stageIds) for job in jobs})
    return rows, [stage.numTasks for stage in stages]


def test_audit_detects_duplicates_in_bounded_tasks(spark, folder):
    conf_before = spark.conf.getAll
    audit, task_counts = run_with_task_counts(spark, "readings_quality_audit", folder)
    total = PLACES * READINGS_PER_PLACE
    assert_rows_equal(audit, [(None, total, 0, 0, 0, total, total, 0)])
    assert max(task_counts) == PLACES
    assert spark.conf.getAll == conf_before


def test_missing_months_are_estimated_in_bounded_tasks(spark, folder):
    estimates, task_counts = run_with_task_counts(
        spark, "missing_month_estimates", folder
    )
    actual = [(row.year, row.month, row.predicted_temperature) for row in estimates]
    assert_rows_equal(actual, [(*MISSING, 6.0)] * PLACES)
    assert max(task_counts) == PLACES


@pytest.mark.parametrize(
    "name", ["monthly_anomalies", "coverage_gaps", "temperature_records"]
)
def test_other_per_location_windows_run_in_bounded_tasks(spark, folder, name):
    assert max(run_with_task_counts(spark, name, folder)[1]) == PLACES


def test_held_out_months_are_estimated_in_bounded_tasks(spark, folder):
    estimates, task_counts = run_with_task_counts(
        spark, "monthly_temperature_model", folder
    )
    held_out_months = [(y, m) for y in YEARS for m in MONTHS if (12 * y + m) % 7 == 0]
    actual = [(row.year, row.month, row.predicted_temperature) for row in estimates]
    assert_rows_equal(
        actual,
        [(year, month, float(month)) for year, month in held_out_months] * PLACES,
    )
    assert max(task_counts) == PLACES


@pytest.mark.parametrize("name", ["monthly_temperature_model", "coverage_gaps"])
def test_monthly_totals_are_aggregated_and_merged_in_bounded_tasks(spark, folder, name):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        conf_before = spark.conf.getAll
        task_counts = run_with_task_counts(spark, name, folder)[1]
        assert spark.conf.getAll == conf_before
    # Counting the readings takes two stages and model fitting ends in one. None of these
    # stages holds rows in memory, so they may run with fewer tasks.
    num_exempt_stages = 3 if name == "monthly_temperature_model" else 2
    assert sum(count < PLACES for count in task_counts) == num_exempt_stages


@pytest.mark.parametrize(
    "name", ["monthly_temperature_model", "climate_zones", "poll_seasonal_anomalies"]
)
def test_results_do_not_depend_on_task_size(spark, odd_dir, monkeypatch, name):
    expected = RESULTS[name](spark, odd_dir).toArrow()
    total = read_table(spark, odd_dir, "city_temperatures").count()
    monkeypatch.setattr(readings, "READINGS_PER_TASK", total // 10)
    assert expected.num_rows > 0
    assert_rows_equal(RESULTS[name](spark, odd_dir), expected)
