"""Batch reports on the history. Values are not rounded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.geo import REPORT_HEMISPHERES, hemisphere
from isotherm.functions.stats import HISTORY_LABELS, rank_key
from isotherm.operators.ranking import (
    RankingSpec,
    ascending,
    with_row_number_small,
    build_rankings,
)
from isotherm.plans.history.readings import CITY_KEY, PLACE_KEY


def history_profile(yearly: DataFrame) -> DataFrame:
    """Return a single row with the record, city and year counts."""
    return yearly.agg(
        F.count("*").alias("total_records"),
        F.count_distinct(F.struct(*CITY_KEY)).alias("num_cities"),
        F.count_distinct("year").alias("num_years"),
    ).withColumn("records_per_city", F.try_divide("total_records", "num_cities"))


def anomaly_distribution(history: DataFrame) -> DataFrame:
    """Count yearly records by anomaly status, most frequent first."""
    counts = history.groupBy("anomaly_status").agg(F.count("*").alias("record_count"))
    return with_row_number_small(
        counts, [F.desc("record_count"), *ascending("anomaly_status")]
    )


def extreme_years(history: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top hot and cold city-year anomalies, ranked by z-score."""
    zscore = rank_key(F.col("temperature_zscore"))
    status = F.col("anomaly_status")
    ranking_specs = {
        "hottest": RankingSpec(zscore, only=status == HISTORY_LABELS.hot),
        "coldest": RankingSpec(-zscore, only=status == HISTORY_LABELS.cold),
    }
    return build_rankings(history, ranking_specs, ["year", *PLACE_KEY], limit).select(
        "list_name",
        "row_no",
        "year",
        *CITY_KEY,
        "temperature",
        "historical_mean_temperature",
        "historical_stddev_temperature",
        "temperature_zscore",
    )


def anomaly_year_summary(history: DataFrame) -> DataFrame:
    """Summarize anomalies by year and city."""
    status = F.col("anomaly_status")
    return (
        history.filter("is_anomaly")
        .groupBy("year", *CITY_KEY)
        .agg(
            F.count("*").alias("anomaly_count"),
            F.avg("temperature").alias("avg_temperature"),
            F.max("temperature_zscore").alias("max_zscore"),
            F.min("temperature_zscore").alias("min_zscore"),
            F.count_if(status == HISTORY_LABELS.hot).alias("hot_count"),
            F.count_if(status == HISTORY_LABELS.cold).alias("cold_count"),
        )
    )


def hemisphere_stats(yearly: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of yearly temperatures for each hemisphere."""
    return (
        assign_hemisphere(yearly)
        .groupBy("hemisphere")
        .agg(
            F.avg("temperature").alias("avg_temperature"),
            F.stddev_samp("temperature").alias("stddev_temperature"),
            F.count("*").alias("total_records"),
            F.count_distinct(*CITY_KEY).alias("num_cities"),
        )
    )


def hemisphere_anomalies(history: DataFrame) -> DataFrame:
    """Count yearly records by hemisphere and anomaly status."""
    by_status = assign_hemisphere(history).groupBy("hemisphere", "anomaly_status")
    return by_status.agg(F.count("*").alias("record_count"))


def assign_hemisphere(df: DataFrame, labels: tuple = REPORT_HEMISPHERES) -> DataFrame:
    """Add a ``hemisphere`` column, keeping only rows north or south of the equator."""
    with_hemisphere = df.withColumn(
        "hemisphere", hemisphere(F.col("latitude_numeric"), labels)
    )
    return with_hemisphere.dropna(subset="hemisphere")
