"""Compare approximate aggregates with exact values and evaluate models on held-out data."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from isotherm.functions.geo import latitude_band
from isotherm.plans.climate import infill, monthly, zones
from isotherm.plans.climate import queries as climate
from isotherm.plans.current import forecasts, verification
from isotherm.plans.history.queries import readings_clean
from isotherm.plans.history.readings import PLACE_KEY
from isotherm.plans.logs import queries as logs
from isotherm.plans.logs.entries import extract_entries
from isotherm.sources.landed import read_table
from tests.support import assert_rows_equal, run_reference_sql


def assert_within_one_percent_of_rank(
    estimates_df, values_df, keys, column, probabilities
):
    exact_rows = (
        values_df.groupBy(*keys).agg(F.sort_array(F.collect_list(column))).collect()
    )
    values_by_key = {row[: len(keys)]: row[-1] for row in exact_rows}
    estimates_by_key = {
        row[: len(keys)]: row[len(keys) :] for row in estimates_df.collect()
    }
    assert estimates_by_key.keys() == values_by_key.keys()
    for key, (count, *quantiles) in estimates_by_key.items():
        assert count == len(values_by_key[key]) and quantiles == sorted(quantiles)
        for probability, quantile in zip(probabilities, quantiles):
            min_rank = max(math.floor((probability - 0.01) * count), 1)
            max_rank = min(math.ceil((probability + 0.01) * count), count)
            assert (
                values_by_key[key][min_rank - 1]
                <= quantile
                <= values_by_key[key][max_rank - 1]
            )


def rmse(pdf, predicted_col, actual_col):
    return math.sqrt(((pdf[predicted_col] - pdf[actual_col]) ** 2).mean(skipna=False))


def test_band_quantiles(spark, tables_dir):
    readings_df = readings_clean(spark, tables_dir).dropna(subset="year")
    keys = [latitude_band(F.col("latitude_numeric")), F.floor(F.col("year") / 10) * 10]
    estimates_df = climate.band_quantiles_approx(spark, tables_dir)
    probabilities = [0.05, 0.5, 0.95]
    assert_within_one_percent_of_rank(
        estimates_df, readings_df, keys, "average_temperature", probabilities
    )


def test_latency_quantiles(spark, data_dir):
    logs_df = read_table(spark, f"{data_dir}/sf0.1", "service_logs")
    keys = ["path", "log_date"]
    requests_df = extract_entries(
        logs_df, *keys, "duration_ms", service="query-api"
    ).dropna(subset="duration_ms")
    estimates_df = logs.log_latency_approx(spark, f"{data_dir}/sf0.1")
    assert_within_one_percent_of_rank(
        estimates_df, requests_df, keys, "duration_ms", [0.5, 0.95, 0.99]
    )


def test_distinct_clients(spark, data_dir):
    distinct_cols = ["user_name", "client_ip", "trace_id"]
    logs_df = read_table(spark, f"{data_dir}/sf0.1", "service_logs")
    daily_rollup = extract_entries(
        logs_df, "log_date", *distinct_cols, service="query-api"
    ).rollup("log_date")
    exact_df = daily_rollup.agg(
        F.count("*"), *map(F.count_distinct, distinct_cols)
    ).orderBy("log_date")
    estimates_df = logs.log_distinct_clients_approx(spark, f"{data_dir}/sf0.1").orderBy(
        "log_date"
    )
    for estimate, expected in zip(
        estimates_df.collect(), exact_df.collect(), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_zones_are_converged_ordered_and_more_compact_than_latitude_bands(
    spark, data_dir, scale
):
    raw_df = read_table(spark, f"{data_dir}/{scale}", "city_temperatures")
    profiles_df = zones.seasonal_profiles(raw_df)
    zones_df = zones.climate_zones(profiles_df)
    assert_rows_equal(
        zones_df.drop("zone"), run_reference_sql("annual_means", f"{data_dir}/{scale}")
    )
    zone_by_place = {row[: len(PLACE_KEY)]: row.zone for row in zones_df.collect()}
    places = profiles_df.withColumn(
        "band", latitude_band(F.col("latitude_numeric"))
    ).collect()
    vectors = np.array([place.profile for place in places])
    zone_labels = np.array([zone_by_place[place[: len(PLACE_KEY)]] for place in places])

    def compute_inertia(labels):
        return sum(
            vectors[labels == x].var(axis=0).sum() * sum(labels == x)
            for x in set(labels)
        )

    assert set(zone_labels) == {1, 2, 3, 4, 5, 6}
    centroids = np.array(
        [vectors[zone_labels == zone].mean(axis=0) for zone in range(1, 7)]
    )
    assert (np.diff(centroids.mean(axis=1)) > 0).all()
    assert (
        compute_inertia(zone_labels)
        <= 1.05 * ((vectors[:, None] - centroids) ** 2).sum(axis=2).min(axis=1).sum()
    )
    assert compute_inertia(zone_labels) <= compute_inertia(
        np.array([place.band for place in places])
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_monthly_estimates_outperform_normals_on_held_out_months(
    spark, data_dir, scale
):
    estimates = climate.monthly_temperature_model(
        spark, f"{data_dir}/{scale}"
    ).toArrow()
    expected = run_reference_sql("held_out_months", f"{data_dir}/{scale}")
    assert_rows_equal(estimates.drop_columns("predicted_temperature"), expected)
    pdf = estimates.to_pandas()
    actual_col = "actual_temperature"
    rmse_ratio = rmse(pdf, "predicted_temperature", actual_col) / rmse(
        pdf, "normal_temperature", actual_col
    )
    assert rmse_ratio <= 0.97


def test_held_out_months_do_not_leak_into_monthly_estimates(spark, odd_dir):
    raw_df = read_table(spark, odd_dir, "city_temperatures")
    reading_date = F.col("dt").try_cast("date")
    is_held_out = (12 * F.year(reading_date) + F.month(reading_date)) % 7 == 0
    perturbed_temperature = F.when(is_held_out, "99").otherwise(
        F.col("average_temperature")
    )
    baseline_df, perturbed_df = (
        infill.evaluate_held_out(monthly.monthly_means(df)).drop("actual_temperature")
        for df in [
            raw_df,
            raw_df.withColumn("average_temperature", perturbed_temperature),
        ]
    )
    assert_rows_equal(baseline_df, perturbed_df)


def build_forecast_pairs(spark, tables_dir):
    responses_df, places_df, polls_df = (
        read_table(spark, tables_dir, name)
        for name in ["forecast_responses", "watched_places", "weather_polls"]
    )
    return verification.join_forecasts_to_polls(
        forecasts.extract_temperature_forecasts(responses_df, places_df), polls_df
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_corrected_forecasts_outperform_raw_forecasts_without_leakage(
    spark, data_dir, scale
):
    pairs_df = build_forecast_pairs(spark, f"{data_dir}/{scale}")
    corrected_df = verification.correct_latest_forecasts(pairs_df)
    held_out = run_reference_sql("held_out_forecasts", f"{data_dir}/{scale}")
    assert_rows_equal(corrected_df.drop("corrected_temp"), held_out)
    pdf = corrected_df.toArrow().to_pandas()
    actual_col = "observed_temp"
    assert rmse(pdf, "corrected_temp", actual_col) <= 0.8 * rmse(
        pdf, "forecast_temp", actual_col
    )

    is_held_out = F.col("forecast_time") >= pdf["forecast_time"].min().to_pydatetime()
    overrides = {
        name: F.when(is_held_out, 99.0).otherwise(F.col(name))
        for name in [actual_col, "error"]
    }
    perturbed_df = verification.correct_latest_forecasts(
        pairs_df.withColumns(overrides)
    )
    assert_rows_equal(perturbed_df.drop(actual_col), corrected_df.drop(actual_col))


def test_forecast_is_unchanged_without_training_pairs(spark, odd_dir):
    rows = verification.correct_latest_forecasts(
        build_forecast_pairs(spark, odd_dir), hours=999
    ).collect()
    assert rows and all(row.corrected_temp == row.forecast_temp for row in rows)
