"""Climate queries over a directory of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotherm.plans.climate import infill, monthly, neighbours, patterns, zones
from isotherm.plans.history.queries import yearly_history, yearly_means
from isotherm.sources.landed import read_table


def monthly_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return months that are anomalously hot or cold for their place and calendar month."""
    return monthly.monthly_anomalies(_load_monthly_means(spark, tables_dir))


def coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the runs of missing months in each place's time series."""
    return monthly.coverage_gaps(_load_monthly_means(spark, tables_dir))


def band_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return approximate p05, p50 and p95 temperatures per latitude band and decade."""
    return monthly.band_quantiles(read_table(spark, tables_dir, "city_temperatures"))


def monthly_temperature_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return predicted and actual temperatures for the held-out months."""
    return infill.evaluate_held_out(_load_monthly_means(spark, tables_dir))


def missing_month_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return imputed temperatures for months with no valid reading."""
    return infill.fill_missing_months(_load_monthly_means(spark, tables_dir))


def climate_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster places into six climate zones by seasonal profile."""
    raw = read_table(spark, tables_dir, "city_temperatures")
    return zones.climate_zones(zones.seasonal_profiles(raw))


def anomaly_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each place's streaks of consecutive anomalous years."""
    return patterns.anomaly_streaks(yearly_history(spark, tables_dir))


def global_anomaly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the area-weighted global temperature departure per year."""
    return patterns.global_anomaly_series(yearly_history(spark, tables_dir))


def hot_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group each year's hot anomalies into connected regions."""
    return patterns.hot_regions(yearly_history(spark, tables_dir))


def baseline_clipped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return city baselines, sigma-clipped so that outliers do not distort them."""
    return patterns.clipped_baselines(yearly_means(spark, tables_dir))


def warming_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interpolate the cities' yearly departures onto a global grid."""
    return neighbours.warming_map(yearly_history(spark, tables_dir))


def series_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each place's most likely change point relative to its neighbours."""
    return neighbours.series_breaks(yearly_means(spark, tables_dir))


def temperature_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare monthly record highs and lows per country and year with a stable climate's count."""
    return monthly.temperature_records(_load_monthly_means(spark, tables_dir))


def _load_monthly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.monthly_means(read_table(spark, tables_dir, "city_temperatures"))
