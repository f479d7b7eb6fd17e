"""Linear temperature trends per city. Every function accepts yearly means or the scored history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.geo import latitude_band
from isotherm.functions.stats import MIN_STDDEV, rank_key, rounded
from isotherm.operators.ranking import (
    RankingSpec,
    ascending,
    with_row_number_small,
    build_rankings,
)
from isotherm.parameters import validate_int_range
from isotherm.plans.history.readings import CITY_KEY
from isotherm.plans.history.reports import assign_hemisphere

MIN_TREND_YEARS = 30
YEARS_PER_DECADE = 10

SERIES_KEY = [*CITY_KEY, "latitude_numeric"]
RATE_COLUMN = "warming_rate_per_decade"


def fit_linear_trends(
    yearly: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    min_years: int = MIN_TREND_YEARS,
) -> DataFrame:
    """Fit a least-squares regression of temperature on year per series, in a single aggregation.

    Series with fewer than ``min_years`` years or no variance in either variable are excluded.
    """
    covariance, temp_stddev, year_stddev = map(
        F.col, ["covariance", "temp_stddev", "year_stddev"]
    )
    return (
        yearly.groupBy(*keys)
        .agg(
            F.count("*").alias("num_years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.avg("year").alias("mean_year"),
            F.avg("temperature").alias("mean_temp"),
            F.stddev_samp("temperature").alias("temp_stddev"),
            F.stddev_samp("year").alias("year_stddev"),
            F.covar_samp("year", "temperature").alias("covariance"),
        )
        .filter(F.col("num_years") >= min_years)
        .filter((temp_stddev >= MIN_STDDEV) & (year_stddev >= MIN_STDDEV))
        .withColumns(
            {
                "correlation": F.try_divide(covariance, temp_stddev * year_stddev),
                RATE_COLUMN: YEARS_PER_DECADE
                * F.try_divide(covariance, year_stddev * year_stddev),
            }
        )
        .drop("covariance")
    )


def compute_city_trends(
    yearly: DataFrame, min_years: int = MIN_TREND_YEARS
) -> DataFrame:
    """Compute each city's warming rate per decade and add its latitude band."""
    trends = fit_linear_trends(yearly, SERIES_KEY, min_years).drop("mean_year")
    return trends.withColumn("latitude_band", latitude_band(F.col("latitude_numeric")))


def warming_by_band(yearly: DataFrame) -> DataFrame:
    """Rank latitude bands by the mean warming rate of their cities."""
    bands = (
        compute_city_trends(yearly)
        .groupBy("latitude_band")
        .agg(*_warming_rate_aggregates())
    )
    rate_desc = rank_key(F.col("avg_warming_rate")).desc()
    return with_row_number_small(bands, [rate_desc, *ascending("latitude_band")])


def hemisphere_warming(yearly: DataFrame) -> DataFrame:
    """Compute the mean warming rate of the cities in each hemisphere."""
    trends = fit_linear_trends(assign_hemisphere(yearly), ["hemisphere", *CITY_KEY])
    return trends.groupBy("hemisphere").agg(*_warming_rate_aggregates())


def trend_extremes(yearly: DataFrame, limit: int = 10) -> DataFrame:
    """Return the cities with the highest and lowest warming rates, regardless of sign."""
    rate = rank_key(F.col(RATE_COLUMN))
    trends = fit_linear_trends(yearly).select(
        *SERIES_KEY, RATE_COLUMN, "mean_temp", "first_year", "last_year"
    )
    return build_rankings(
        trends,
        {"warming": RankingSpec(rate), "cooling": RankingSpec(-rate)},
        SERIES_KEY,
        limit,
    )


def warming_and_cooling(yearly: DataFrame, limit: int = 20) -> DataFrame:
    """Rank cities by rate rounded to four decimals; the cooling ranking requires a negative rate."""
    rate = F.col(RATE_COLUMN)
    trends = fit_linear_trends(yearly).select(
        *SERIES_KEY,
        rounded(rate, 4).alias(RATE_COLUMN),
        "correlation",
        "temp_stddev",
        "year_stddev",
        "first_year",
        "last_year",
        "mean_temp",
        "num_years",
    )
    ranking_specs = {
        "warming": RankingSpec(rate),
        "cooling": RankingSpec(-rate, only=rate < 0),
    }
    return build_rankings(
        trends, ranking_specs, SERIES_KEY, validate_int_range("limit", limit, 1, 100)
    )


def project_trends(yearly: DataFrame, target_year: int = 2050) -> DataFrame:
    """Extrapolate each trend to ``target_year`` and compute the standard error of its slope."""
    num_years = F.col("num_years")
    unexplained_fraction = F.greatest(1 - F.pow("correlation", 2), F.lit(0.0))
    residual_stddev = F.col("temp_stddev") * F.sqrt(
        unexplained_fraction * (num_years - 1) / (num_years - 2)
    )
    year_root_sum_squares = F.col("year_stddev") * F.sqrt(num_years - 1)
    projected_change = (
        F.col(RATE_COLUMN) * (target_year - F.col("mean_year")) / YEARS_PER_DECADE
    )
    return fit_linear_trends(yearly).select(
        *SERIES_KEY,
        "num_years",
        RATE_COLUMN,
        residual_stddev.alias("residual_stddev"),
        (YEARS_PER_DECADE * residual_stddev / year_root_sum_squares).alias(
            "rate_stderr"
        ),
        (F.col("mean_temp") + projected_change).alias(f"projected_{target_year}"),
    )


def _warming_rate_aggregates() -> list[Column]:
    return [
        F.avg(RATE_COLUMN).alias("avg_warming_rate"),
        F.count("*").alias("num_cities"),
    ]
