"""Tests for physical plan properties that determine query cost on a large cluster."""

import pytest

from isotherm.plans.history import serving
from isotherm.plans.history.store import load_history
from isotherm.results import discover_queries
from isotherm.sources.landed import read_table
from tests.support import get_executed_plan

RESULTS = discover_queries()


@pytest.mark.parametrize(
    "name",
    [
        "yearly_history",
        "extreme_years_top",
        "anomaly_year_summary",
        "hemisphere_anomalies",
        "global_anomaly_series",
        "hot_regions",
        "anomaly_streaks",
        "log_silences",
    ],
)
def test_branches_share_one_scan(spark, odd_dir, name):
    plan = get_executed_plan(RESULTS[name](spark, odd_dir))
    assert plan.count("FileScan") == 1
    assert "uncertainty" not in plan and "source_file" not in plan


def test_day_over_day_reuses_materialized_hourly_counts(spark, odd_dir):
    assert "FileScan" not in get_executed_plan(
        RESULTS["log_day_over_day"](spark, odd_dir)
    )


@pytest.mark.parametrize(
    "name", ["city_baselines", "monthly_anomalies", "coverage_gaps"]
)
def test_per_location_operations_add_no_shuffle_after_aggregation(spark, odd_dir, name):
    assert (
        get_executed_plan(RESULTS[name](spark, odd_dir)).count(
            "Exchange hashpartitioning"
        )
        == 2
    )


def test_serving_filters_are_pushed_down_and_limits_avoid_global_sort(
    spark, odd_dir, tmp_path
):
    history = load_history(
        read_table(spark, odd_dir, "city_temperatures"), str(tmp_path)
    ).history
    country_plan = get_executed_plan(serving.rows_of_country(history, "Velmoria"))
    city_plan = get_executed_plan(serving.rows_of_city(history, "Twin"))
    assert "PartitionFilters: [isnotnull(country" in country_plan
    assert "EqualTo(city,Twin)" in city_plan
    assert "TakeOrderedAndProject" in city_plan and "Exchange" not in city_plan
