"""Compare results on small inputs with hand-calculated values. All log lines are synthetic."""

import math
from datetime import date, timedelta

import pytest

from isotherm.plans.climate import queries as climate
from isotherm.plans.history.queries import serve_stats_requests, trend_projection
from isotherm.plans.logs import metrics
from isotherm.plans.polls.queries import poll_seasonal_anomalies
from tests.odd_rows import (
    START,
    make_log_line,
    make_poll,
    make_reading,
    make_monthly_readings,
)
from tests.support import assert_rows_equal, make_df, write_landing_file

SOUTH = ("South", "Aland", "1N", "1E")
NEXT_DOOR = ("Next Door", "Aland", "2N", "2E")
NORTH = ("North", "Bland", "61N", "1E")


def timestamp_at(minutes):
    return START + timedelta(minutes=minutes)


def make_logs_df(spark, *entries):
    lines = [
        make_log_line(n, seconds, **fields)
        for n, (seconds, fields) in enumerate(entries)
    ]
    return make_df(spark, "service_logs", lines + lines[:1])


@pytest.fixture
def with_readings(tmp_path):
    def write_readings(*batches):
        write_landing_file(
            tmp_path, "city_temperatures", [row for batch in batches for row in batch]
        )
        return str(tmp_path)

    return write_readings


def test_day_over_day(spark):
    logs_df = make_logs_df(
        spark, (10, {}), (20, {}), *[(24 * 3600 + n, {}) for n in range(3)]
    )
    first_day = [
        ("query-api", timestamp_at(60 * hour), 2, 0, None) for hour in range(1, 25)
    ]
    assert_rows_equal(
        metrics.day_over_day(logs_df),
        [*first_day, ("query-api", timestamp_at(25 * 60), 3, 2, 1.5)],
    )


def test_sliding_rate_of_matching_messages(spark):
    logs_df = make_logs_df(
        spark, (0, {"message": "a Request"}), (1, {}), (70, {"message": "Request"})
    )
    result_df = metrics.sliding_rate(logs_df, minutes=2, matching="Req.est").drop(
        "service", "level"
    )
    one_match = (1, 1 / 120, 0.5, 1)
    two_matches = (2, 1 / 60, 1.0, 2)
    assert_rows_equal(
        result_df,
        [
            (timestamp_at(-1), *one_match),
            (timestamp_at(0), *two_matches),
            (timestamp_at(1), *one_match),
        ],
    )


def test_top_errors(spark):
    errors = [(0, {"level": "ERROR", "message": text}) for text in "cbbbaadd"]
    logs_df = make_logs_df(spark, *errors, (0, {}))
    result_df = metrics.top_errors(logs_df, limit=3).select(
        "row_no", "message", "error_count"
    )
    assert_rows_equal(result_df, [(1, "b", 3), (2, "a", 2), (3, "d", 2)])


def test_series_count(spark):
    logs_df = make_logs_df(
        spark, *[(0, {"user": "ada", "line": n}) for n in (1, 1, 2, None)], (300, {})
    )
    assert_rows_equal(
        metrics.series_count(logs_df),
        [(timestamp_at(0), "ada", 3, 4), (timestamp_at(5), None, 1, 1)],
    )


def test_coverage_gaps(spark, with_readings):
    months = ["2000-01-01", "2000-02-01", "2000-11-01", "2002-02-01"]
    invalid_reading = make_reading(SOUTH, "2000-05-01", "x")
    landing_dir = with_readings(
        [make_reading(SOUTH, dt, 1) for dt in months], [invalid_reading]
    )
    result_df = climate.coverage_gaps(spark, landing_dir).select(
        "gap_start", "gap_end", "missing_months"
    )
    expected = [
        (date(2000, 3, 1), date(2000, 10, 1), 8),
        (date(2000, 12, 1), date(2002, 1, 1), 14),
    ]
    assert_rows_equal(result_df, expected)


def test_linear_trend_is_projected_with_zero_standard_error(spark, with_readings):
    landing_dir = with_readings(
        make_monthly_readings(
            SOUTH, range(1980, 2010), lambda year, month: (year - 1980) / 8
        )
    )
    [trend] = trend_projection(spark, landing_dir).collect()
    assert (trend.warming_rate_per_decade, trend.projected_2050) == pytest.approx(
        (1.25, 8.75)
    )
    assert trend.rate_stderr == pytest.approx(0, abs=1e-6)


def test_global_anomaly_weights_cells_by_area_not_place_count(spark, with_readings):
    slopes = {SOUTH: 2, NEXT_DOOR: 6, NORTH: 10}
    landing_dir = with_readings(
        *(
            make_monthly_readings(place, [2000, 2001], lambda y, m: slope * (y - 2000))
            for place, slope in slopes.items()
        )
    )
    south_weight = math.cos(math.radians(2.5))
    north_weight = math.cos(math.radians(62.5))
    anomaly = (2 * south_weight + 5 * north_weight) / (south_weight + north_weight)
    expected = [(2000, -anomaly, 2, 3), (2001, anomaly, 2, 3)]
    assert_rows_equal(climate.global_anomaly_series(spark, landing_dir), expected)


def test_poll_zscore_uses_calendar_month_normal(spark, with_readings, tmp_path):
    landing_dir = with_readings(
        make_monthly_readings(
            SOUTH, [2000, 2001, 2002], lambda y, m: 5 * m + 2 * (y - 2001)
        )
    )
    write_landing_file(
        tmp_path,
        "weather_polls",
        [make_poll(1, 0, "Port", 24.0), make_poll(2, 0, "Port", 25.0)],
    )
    result_df = poll_seasonal_anomalies(spark, landing_dir)
    scores_df = result_df.select(
        "poll_id", "normal_temperature", "temperature_zscore", "is_anomaly"
    )
    assert_rows_equal(scores_df, [(1, 20.0, 2.0, False), (2, 20.0, 2.5, True)])


def test_missing_month_is_imputed_from_normal_and_same_year_anomaly(
    spark, with_readings
):
    def generate_temperature(year, month):
        return None if (year, month) == (1991, 7) else month + (2 if year % 2 else -2)

    landing_dir = with_readings(
        make_monthly_readings(SOUTH, range(1970, 2010), generate_temperature, months=12)
    )
    [estimate] = climate.missing_month_estimates(spark, landing_dir).collect()
    assert (estimate.year, estimate.month) == (1991, 7)
    assert estimate.normal_temperature == pytest.approx(7 - 2 / 39)
    assert estimate.predicted_temperature == pytest.approx(9, abs=0.3)


def test_detects_break_year_relative_to_neighbour(spark, with_readings):
    years = range(1970, 2010)
    shifted_readings = make_monthly_readings(
        SOUTH, years, lambda year, month: year % 3 + 2 * (year >= 1980)
    )
    landing_dir = with_readings(
        shifted_readings,
        make_monthly_readings(NEXT_DOOR, years, lambda year, month: year % 3),
    )
    result_df = climate.series_breaks(spark, landing_dir)
    breaks_df = result_df.select("city", "break_year", "break_shift", "break_score")
    assert_rows_equal(
        breaks_df, [("South", 1980, 2.0, 39.0), ("Next Door", 1980, -2.0, 39.0)]
    )


def test_stats_request_ignores_row_limit(spark, with_readings, tmp_path):
    landing_dir = with_readings(
        *(
            make_monthly_readings(place, [2000], lambda y, m: 1)
            for place in (SOUTH, NORTH)
        )
    )
    requests = [
        {"request_id": n, "endpoint": "/stats", "row_limit": n} for n in (0, 1, 5000)
    ]
    write_landing_file(tmp_path, "query_requests", requests)
    write_landing_file(tmp_path, "role_limits", [])
    row_counts_df = (
        serve_stats_requests(spark, landing_dir).groupBy("request_id").count()
    )
    assert_rows_equal(row_counts_df, [(0, 2), (1, 2), (5000, 2)])
