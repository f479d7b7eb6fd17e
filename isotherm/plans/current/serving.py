"""Serving queries for the current-weather service. Each takes the stored snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.geo import CURRENT_HEMISPHERES, hemisphere, latitude_band
from isotherm.functions.stats import rounded
from isotherm.operators.ranking import ascending, with_row_number


def by_location(snapshot: DataFrame, text: str | None = None) -> DataFrame:
    """Return conditions, optionally filtered to names containing ``text`` (case-sensitive)."""
    places = (
        snapshot.filter(F.col("location_name").contains(text)) if text else snapshot
    )
    return places.select(
        "place_id",
        "location_name",
        "forecast_time",
        "temperature_celsius",
        "mean_temperature",
        "temperature_zscore",
        "anomaly_status",
        "wind_speed",
        "wind_direction",
        "pressure",
        "humidity",
    )


def anomalies(snapshot: DataFrame) -> DataFrame:
    """Return all current temperature anomalies, ranked by descending absolute z-score."""
    anomalous = snapshot.filter("is_current_anomaly").select(
        "place_id",
        "location_name",
        "historical_city",
        "historical_country",
        "temperature_celsius",
        "mean_temperature",
        "stddev_temperature",
        "temperature_zscore",
        "anomaly_status",
    )
    ranked = with_row_number(
        anomalous, [F.abs("temperature_zscore").desc(), *ascending("place_id")]
    )
    return ranked.select("place_id", "row_no", *anomalous.columns[1:])


def by_hemisphere(snapshot: DataFrame, digits: int = 2) -> DataFrame:
    """Return mean conditions and anomaly counts per hemisphere."""
    hemisphere_col = hemisphere(F.col("latitude"), CURRENT_HEMISPHERES).alias(
        "hemisphere"
    )
    return snapshot.groupBy(hemisphere_col).agg(
        *_rounded_means(
            digits,
            avg_temp_celsius="temperature_celsius",
            avg_wind_speed="wind_speed",
            avg_pressure="pressure",
            avg_humidity="humidity",
        ),
        F.count("*").alias("num_locations"),
        F.count_if("is_current_anomaly").alias("anomaly_count"),
    )


def by_band(snapshot: DataFrame, digits: int = 2) -> DataFrame:
    """Return mean conditions and anomaly counts per latitude band."""
    return snapshot.groupBy(
        latitude_band(F.col("latitude")).alias("latitude_band")
    ).agg(
        *_rounded_means(
            digits,
            avg_temp="temperature_celsius",
            avg_wind="wind_speed",
            avg_pressure="pressure",
        ),
        F.count("*").alias("num_locations"),
        F.count_if("is_current_anomaly").alias("num_anomalies"),
    )


def locations(snapshot: DataFrame) -> DataFrame:
    """Return the sorted, distinct names of places with current weather."""
    return with_row_number(
        snapshot.select("location_name").distinct(), ascending("location_name")
    )


def _rounded_means(digits: int, **columns: str) -> list[Column]:
    return [
        rounded(F.avg(column), digits).alias(name) for name, column in columns.items()
    ]
