"""Tests for building, revising and serving the history, using hand-verifiable data."""

from functools import partial

import pytest

from isotherm.plans.history import queries, requests, serving, trends, yearly
from isotherm.plans.history.revisions import RevisableHistory
from isotherm.plans.history.store import load_history, read_history
from isotherm.sources.defaults import default_role_limits
from tests import odd_rows
from tests.odd_rows import make_reading, make_revision, make_monthly_readings
from tests.support import assert_rows_equal, list_data_files, make_df, run_reference_sql

ALPHA = ("Alpha", "Aland", "57.05N", "10.33E")
BETA = ("Beta", "Bland", "23.45S", "46.60W")
GAMMA = ("Gamma", "Cland", "0.00N", "1.00E")
READINGS = [
    *make_monthly_readings(
        ALPHA, range(2000, 2007), lambda year, month: 20 if year == 2006 else 10
    ),
    *make_monthly_readings(ALPHA, [2007], lambda year, month: 10, months=5),
    *make_monthly_readings(BETA, range(2000, 2003), lambda year, month: 15),
    *make_monthly_readings(GAMMA, [2001], lambda year, month: 5),
    make_reading(ALPHA, "2000-07-01", None),
    make_reading(ALPHA, "2000-08-01", "abc"),
    make_reading(ALPHA, "bad", 10),
]

SERVING_QUERIES = [
    serving.rows_of_city,
    partial(serving.rows_of_year, year=2000),
    partial(serving.rows_of_country, country="Aland"),
    partial(serving.search_cities, text="al"),
    serving.strongest_anomalies,
    serving.anomaly_lists,
    serving.latest_year,
    serving.recent_years,
    serving.recent_anomalies,
    trends.warming_and_cooling,
]
SERVING_QUERIES_WITHOUT_LIMIT = [
    serving.catalog,
    serving.city_stats,
    serving.hemisphere_summary,
    serving.band_summary,
    serving.recent_summary,
    serving.period_comparison,
]


@pytest.fixture(scope="module")
def load(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("history"))
    stale_readings = make_monthly_readings(
        ("Gone", "Zland", "1N", "1E"), [1900], lambda year, month: 1
    )
    load_history(make_df(spark, "city_temperatures", stale_readings), path)
    return load_history(make_df(spark, "city_temperatures", READINGS), path)


def test_load_overwrites_existing_output_and_counts_invalid_readings(load):
    assert_rows_equal(
        load.history.groupBy("city").count(), [("Alpha", 7), ("Beta", 3), ("Gamma", 1)]
    )
    assert (load.valid_readings, load.invalid_readings) == (71, 3)


def test_only_the_warm_year_is_an_anomaly(load):
    [hot] = load.history.filter("is_anomaly").collect()
    assert (hot.city, hot.year, hot.anomaly_status) == (
        "Alpha",
        2006,
        "Exceptionally Hot",
    )
    assert hot.historical_mean_temperature == pytest.approx(80 / 7)
    assert hot.temperature_zscore == pytest.approx(6 / 7**0.5)


def test_constant_and_single_year_series_have_no_zscore(load):
    unscored_df = load.history.filter("temperature_zscore IS NULL")
    actual_df = unscored_df.select(
        "city", "historical_stddev_temperature", "anomaly_status"
    ).distinct()
    assert_rows_equal(actual_df, [("Beta", 0.0, "Normal"), ("Gamma", None, "Normal")])


def test_only_non_constant_series_have_a_trend(load):
    [trend] = trends.compute_city_trends(load.history, min_years=1).collect()
    assert trend.warming_rate_per_decade == pytest.approx(300 / 28)
    assert trend.correlation == pytest.approx((3 / 8) ** 0.5)


def test_tied_scores_rank_by_name_despite_floating_point_error(spark):
    cities = [f"City {letter}" for letter in "ABCDEFGHIJ"]
    readings = [
        make_reading(
            (city, "Aland", "1N", "1E"),
            f"{year}-0{month}-01",
            0.1 * i + (year == 2006) * 3.7,
        )
        for i, city in enumerate(cities)
        for year in range(2000, 2007)
        for month in range(1, 7)
    ]
    history = yearly.score_years(
        yearly.compute_yearly_means(make_df(spark, "city_temperatures", readings))
    )
    assert_rows_equal(
        serving.strongest_anomalies(history).select("row_no", "city"),
        enumerate(cities, 1),
    )


def test_query_parameters_filter_results(load):
    history = load.history
    assert serving.city_stats(history, "Beta").select("total_records").collect() == [
        (3,)
    ]
    assert (
        serving.period_comparison(history, "Alpha", years=2).first().temperature_change
        == 5
    )
    assert serving.period_comparison(history, "alpha").isEmpty()
    assert serving.strongest_anomalies(history, "Exceptionally Cold").isEmpty()
    assert [row.year for row in serving.recent_years(history, years=2).collect()] == [
        2006,
        2005,
    ]


def test_missing_store_returns_empty_results(spark, tmp_path):
    history = read_history(spark, str(tmp_path / "absent"))
    assert all(
        query(history).isEmpty()
        for query in SERVING_QUERIES + SERVING_QUERIES_WITHOUT_LIMIT
    )


@pytest.mark.parametrize("limit", [0, 5001, 1.5, True])
def test_rejects_invalid_limits(load, limit):
    for query in SERVING_QUERIES:
        with pytest.raises(ValueError, match="limit"):
            query(load.history, limit=limit)


@pytest.mark.parametrize(
    "role, rows", [("LIVE", 200), ("ADMIN", 250), ("admin", 50), (None, 50)]
)
def test_role_caps_result_row_count(spark, role, rows):
    result_df = spark.range(1, 251).toDF("row_no")
    assert (
        requests.apply_role_cap(result_df, role, default_role_limits(spark)).count()
        == rows
    )


def test_audit_quarantines_rejected_rows_unchanged(spark, odd_dir, tmp_path):
    audit = queries.readings_quality_audit(
        spark, odd_dir, f"{tmp_path}/rejects"
    ).collect()
    rejects = spark.read.parquet(f"{tmp_path}/rejects").collect()
    assert len(rejects) == sum(
        country.total_rows - country.valid_rows for country in audit
    )
    reasons = {(row.dt, row.average_temperature): row.reject_reason for row in rejects}
    assert reasons["2000-02-01", ""] == "missing_temperature"
    assert reasons["2000-02-01", "12,5"] == "bad_temperature"
    assert reasons["2001-02-29", "14"] == "bad_date"


@pytest.fixture
def store(spark, tmp_path):
    return RevisableHistory(
        spark, str(tmp_path / "readings"), str(tmp_path / "history")
    )


def test_merge_handles_duplicate_and_out_of_order_revisions(spark, store, odd_dir):
    tables = odd_rows.build_tables()
    revisions = tables["temperature_revisions"]
    store.load(make_df(spark, "city_temperatures", tables["city_temperatures"]))
    for batch in [revisions[3:] + revisions[:1], revisions[1:5]]:
        store.merge(make_df(spark, "temperature_revisions", batch))
    assert_rows_equal(
        store.history(), run_reference_sql("history_revision_merge", odd_dir)
    )


def test_merge_rewrites_only_affected_partitions_and_can_empty_one(
    spark, store, tmp_path
):
    store.load(make_df(spark, "city_temperatures", READINGS))
    files_before = list_data_files(tmp_path / "history")
    store.merge(
        make_df(
            spark,
            "temperature_revisions",
            [make_revision(1, 0, GAMMA, "2001-01-01", None)],
        )
    )
    changed_files = files_before ^ list_data_files(tmp_path / "history")
    assert {file.parent.name for file in changed_files} == {"country=Cland"}
    assert_rows_equal(
        store.history().select("city").distinct(), [("Alpha",), ("Beta",)]
    )


def test_merge_before_initial_load_raises(spark, store):
    with pytest.raises(FileNotFoundError):
        store.merge(make_df(spark, "temperature_revisions", []))
