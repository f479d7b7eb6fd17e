"""Tests for wind metrics, anomaly scores, rounding and time windows."""

from datetime import date
from functools import partial

import pytest

from isotherm.functions import clock, stats, weather
from tests.support import evaluate_column_function, parse_utc


def test_wind_direction_uses_meteorological_convention(spark):
    cases = {
        (3.0, 4.0): pytest.approx(216.869898),
        (0.0, -1.0): 0,
        (-1.0, 0.0): 90,
        (0.0, 1.0): 180,
        (1.0, 0.0): 270,
        (-0.0, 0.0): 270,
        (None, 1.0): None,
    }
    actual = evaluate_column_function(
        spark, weather.wind_direction, "double, double", cases
    )
    assert actual == list(cases.values())


def test_wind_speed_requires_both_components(spark):
    actual = evaluate_column_function(
        spark, weather.wind_speed, "double, double", [(3.0, -4.0), (3.0, None)]
    )
    assert actual == [5.0, None]


def test_zscore_of_exactly_two_is_not_an_anomaly(spark):
    scores = [2.0, -2.0000000000000004, None, 2.0000001, -2.0000001]
    status_fn = partial(
        stats.anomaly_status, labels=stats.AnomalyLabels("hot", "cold", "-")
    )
    assert evaluate_column_function(spark, status_fn, "double", scores) == [
        "-",
        "-",
        "-",
        "hot",
        "cold",
    ]
    assert evaluate_column_function(spark, stats.is_anomaly, "double", scores) == [
        False,
        False,
        False,
        True,
        True,
    ]


def test_zscore_is_null_for_constant_series(spark):
    inputs = [(5.0, 1.0, 2.0), (5.0, 1.0, 0.0), (5.0, 1.0, 1e-12), (5.0, 1.0, None)]
    actual = evaluate_column_function(
        spark, stats.zscore, "double, double, double", inputs
    )
    assert actual == [2.0, None, None, None]


def test_ties_round_away_from_zero_despite_floating_point_error(spark):
    actual = evaluate_column_function(
        spark, stats.rounded, "double", [2.675, 2.674999999999998, -0.125, 2.6749]
    )
    assert actual == [2.68, 2.68, -0.13, 2.67]


def test_dates_and_windows_use_utc_before_and_after_epoch(spark):
    timestamps = [
        parse_utc("2025-04-28T23:59:59.999999"),
        parse_utc("1969-12-31T23:57:00"),
    ]
    window_start_fn = partial(clock.window_start, seconds=300)
    days = evaluate_column_function(spark, clock.utc_date, "timestamp", timestamps)
    window_starts = evaluate_column_function(
        spark, window_start_fn, "timestamp", timestamps
    )
    assert days == [date(2025, 4, 28), date(1969, 12, 31)]
    assert window_starts == [
        parse_utc("2025-04-28T23:55:00"),
        parse_utc("1969-12-31T23:55:00"),
    ]
