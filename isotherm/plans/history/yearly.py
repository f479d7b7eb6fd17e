"""Aggregate monthly readings into yearly means, anomaly scores and per-place baselines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions import stats
from isotherm.operators.joins import null_safe_join
from isotherm.plans.history.readings import (
    CITY_KEY,
    PLACE_KEY,
    aggregate_by_place,
    valid_temperature,
)
from isotherm.schemas import BOOLEAN, INT, LONG, DOUBLE, STRING, build_schema

MIN_READINGS_PER_YEAR = 6

HISTORY_SCHEMA = build_schema(
    year=INT,
    city=STRING,
    country=STRING,
    latitude_numeric=DOUBLE,
    longitude_numeric=DOUBLE,
    temperature=DOUBLE,
    historical_mean_temperature=DOUBLE,
    historical_stddev_temperature=DOUBLE,
    temperature_zscore=DOUBLE,
    is_anomaly=BOOLEAN,
    anomaly_status=STRING,
    months_count=LONG,
)


def reading_aggregates() -> dict[str, Column]:
    """Return aggregates over typed readings: sum and count of valid temperatures, and row count."""
    return {
        "temperature_sum": F.sum(valid_temperature()),
        "months_count": F.count(valid_temperature()),
        "row_count": F.count("*"),
    }


def compute_yearly_totals(raw: DataFrame) -> DataFrame:
    """Compute ``reading_aggregates`` per place and year; rows without a date have a null year."""
    return aggregate_by_place(raw, ["year"], reading_aggregates())


def yearly_means_from_totals(
    totals: DataFrame, min_readings: int = MIN_READINGS_PER_YEAR
) -> DataFrame:
    """Compute the mean temperature of each year with enough valid readings to be representative."""
    mean = F.try_divide("temperature_sum", "months_count").alias("temperature")
    eligible_years = totals.filter(F.col("months_count") >= min_readings)
    return eligible_years.select(*PLACE_KEY, "year", mean, "months_count")


def compute_yearly_means(
    raw: DataFrame, min_readings: int = MIN_READINGS_PER_YEAR
) -> DataFrame:
    """Compute the mean temperature per place and year from raw readings."""
    return yearly_means_from_totals(compute_yearly_totals(raw), min_readings)


def score_years(
    yearly: DataFrame, threshold: float = stats.ANOMALY_THRESHOLD
) -> DataFrame:
    """Build the history by scoring each yearly mean against all years for its city and country.

    The statistics are aggregated and joined back rather than computed over a window, since any
    number of places may share a name. Both branches reuse the same shuffle of ``yearly``.
    """
    has_city_key = F.col("city").isNotNull() & F.col("country").isNotNull()
    city_stats = yearly.groupBy(*CITY_KEY).agg(
        F.when(has_city_key, F.avg("temperature")).alias("historical_mean_temperature"),
        F.when(has_city_key, stats.sample_stddev("temperature")).alias(
            "historical_stddev_temperature"
        ),
    )
    scored = with_anomaly_columns(
        null_safe_join(yearly, city_stats, CITY_KEY), stats.HISTORY_LABELS, threshold
    )
    return scored.select(*HISTORY_SCHEMA.names)


def with_anomaly_columns(
    df: DataFrame,
    labels: stats.AnomalyLabels,
    threshold: float = stats.ANOMALY_THRESHOLD,
) -> DataFrame:
    """Score ``temperature`` against the row's historical mean and standard deviation."""
    zscore = stats.zscore(
        F.col("temperature"),
        F.col("historical_mean_temperature"),
        F.col("historical_stddev_temperature"),
    )
    return df.withColumns(
        {
            "temperature_zscore": zscore,
            "is_anomaly": stats.is_anomaly(zscore, threshold),
            "anomaly_status": stats.anomaly_status(zscore, labels, threshold),
        }
    )


def compute_baselines(yearly: DataFrame, keys: Sequence[str] = PLACE_KEY) -> DataFrame:
    """Compute the long-term mean and standard deviation of each place with at least two years."""
    return (
        yearly.groupBy(*keys)
        .agg(
            F.count("*").alias("num_years"),
            F.avg("temperature").alias("mean_temperature"),
            stats.sample_stddev("temperature").alias("stddev_temperature"),
        )
        .filter(F.col("num_years") >= 2)
    )
