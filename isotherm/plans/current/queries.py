"""Current-weather queries over a directory of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.geo import is_valid_coordinate
from isotherm.operators.nearest import (
    BY_LATITUDE,
    GREAT_CIRCLE,
    PLANAR,
    Metric,
    SiteIndex,
)
from isotherm.plans.current import forecasts, serving, snapshot, verification
from isotherm.plans.history.queries import city_baselines
from isotherm.plans.history.readings import COORDINATE_COLUMNS, PLACE_KEY
from isotherm.plans.history.yearly import compute_yearly_means
from isotherm.sources.landed import read_table
from isotherm.sources.scratch import ScratchDir, materialize


def forecast_extract(
    spark: SparkSession, tables_dir: str, skipped_path: str | None = None
) -> DataFrame:
    """Extract typed conditions from usable responses and write out the rest with skip reasons."""
    steps = materialize(_read_first_steps(spark, tables_dir))
    forecasts.write_skipped_responses(
        steps, skipped_path or ScratchDir(spark, "forecasts").path("skipped")
    )
    return forecasts.extract_current_conditions(steps)


def forecast_skips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the unusable responses with their skip reasons."""
    return forecasts.skipped_responses(_read_first_steps(spark, tables_dir))


def current_snapshot_etl(
    spark: SparkSession,
    tables_dir: str,
    path: str | None = None,
    metric: Metric = BY_LATITUDE,
) -> DataFrame:
    """Score current weather against the nearest city (by latitude by default) and store it."""
    path = path or ScratchDir(spark, "snapshot").path("snapshot")
    yearly = compute_yearly_means(read_table(spark, tables_dir, "city_temperatures"))
    return snapshot.refresh_snapshot(
        _read_first_steps(spark, tables_dir), yearly, path, metric
    )


def current_snapshot_planar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the snapshot, matching cities by planar distance as the poll stream does."""
    return current_snapshot_etl(spark, tables_dir, metric=PLANAR)


def current_by_location(
    spark: SparkSession, tables_dir: str, text: str | None = "Port"
) -> DataFrame:
    """Return current conditions for places whose name contains ``text``."""
    return serving.by_location(_build_serving_snapshot(spark, tables_dir), text)


def current_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return current temperature anomalies, ranked by descending absolute z-score."""
    return serving.anomalies(_build_serving_snapshot(spark, tables_dir))


def current_by_hemisphere(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return mean current conditions and anomaly counts per hemisphere."""
    return serving.by_hemisphere(_build_serving_snapshot(spark, tables_dir))


def current_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return mean current conditions and anomaly counts per latitude band."""
    return serving.by_band(_build_serving_snapshot(spark, tables_dir))


def current_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the sorted names of places with current weather; empty if no response has landed."""
    steps = _read_first_steps(spark, tables_dir, missing_ok=True)
    return serving.locations(forecasts.extract_current_conditions(steps))


def nearest_cities_great_circle(
    spark: SparkSession, tables_dir: str, count: int = 3
) -> DataFrame:
    """Return each watched place's ``count`` nearest historical cities by great-circle distance."""
    cities = city_baselines(spark, tables_dir).filter(
        is_valid_coordinate(*map(F.col, COORDINATE_COLUMNS))
    )
    places = read_table(spark, tables_dir, "watched_places")
    places = places.filter(is_valid_coordinate(F.col("lat"), F.col("lon")))
    index = SiteIndex(
        cities, COORDINATE_COLUMNS, GREAT_CIRCLE, ties=PLACE_KEY, neighbours=count
    )
    return (
        index.attach(places, ["lat", "lon"])
        .dropna(subset="site_rank")
        .select(
            "place_id",
            F.col("site_rank").alias("row_no"),
            *(f"site.{name}" for name in PLACE_KEY),
            F.col("distance").alias("distance_km"),
            "site.mean_temperature",
        )
    )


def forecast_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return forecast error metrics against polled temperatures, by lead time."""
    return verification.error_metrics_by_lead_time(
        _build_forecast_pairs(spark, tables_dir)
    )


def forecast_correction_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correct the latest day's forecasts with an error model fitted on earlier ones."""
    return verification.correct_latest_forecasts(
        _build_forecast_pairs(spark, tables_dir)
    )


def _read_first_steps(
    spark: SparkSession, tables_dir: str, missing_ok: bool = False
) -> DataFrame:
    responses = read_table(spark, tables_dir, "forecast_responses", missing_ok)
    places = read_table(spark, tables_dir, "watched_places", missing_ok)
    return forecasts.parse_first_forecast_steps(responses, places)


def _build_serving_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a scratch snapshot for one query and read it back; empty if no response has landed."""
    steps = _read_first_steps(spark, tables_dir, missing_ok=True)
    yearly = compute_yearly_means(
        read_table(spark, tables_dir, "city_temperatures", missing_ok=True)
    )
    return snapshot.refresh_snapshot(
        steps, yearly, ScratchDir(spark, "snapshot").path("snapshot")
    )


def _build_forecast_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    steps = forecasts.extract_temperature_forecasts(
        read_table(spark, tables_dir, "forecast_responses"),
        read_table(spark, tables_dir, "watched_places"),
    )
    return verification.join_forecasts_to_polls(
        steps, read_table(spark, tables_dir, "weather_polls")
    )
