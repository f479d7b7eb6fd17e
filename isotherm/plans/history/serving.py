"""Serving queries for the history service. Each takes the stored history.

Limits and the latest year are evaluated lazily in the query plan, so nothing runs until the caller
collects, and an empty history returns an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.geo import SERVED_HEMISPHERES, latitude_band
from isotherm.functions.stats import HISTORY_LABELS, rank_key, rounded
from isotherm.operators.joins import scalar_aggregate
from isotherm.operators.ranking import (
    RankingSpec,
    ascending,
    with_row_number,
    build_rankings,
    top_rows,
)
from isotherm.parameters import validate_int_range
from isotherm.plans.history.readings import CITY_KEY, PLACE_KEY
from isotherm.plans.history.reports import assign_hemisphere

MIN_SEARCH_LENGTH = 2


def newest_first() -> list[Column]:
    return [F.desc("year"), *ascending(*PLACE_KEY)]


def rows_of_city(
    history: DataFrame, city: str | None = None, limit: int = 100
) -> DataFrame:
    """Return the most recent rows for one city, or for all cities if none is given."""
    return top_rows(
        _filter_by_city(history, city),
        newest_first(),
        validate_int_range("limit", limit, 1, 1000),
    )


def rows_of_year(history: DataFrame, year: int, limit: int = 1000) -> DataFrame:
    """Return one year's rows, ordered by city."""
    filtered = history.filter(F.col("year") == year)
    return top_rows(
        filtered, ascending(*PLACE_KEY), validate_int_range("limit", limit, 1, 5000)
    )


def rows_of_country(history: DataFrame, country: str, limit: int = 1000) -> DataFrame:
    """Return one country's rows, newest years first. Only that country's partition is scanned."""
    filtered = history.filter(F.col("country") == country)
    return top_rows(
        filtered, newest_first(), validate_int_range("limit", limit, 1, 5000)
    )


def search_cities(history: DataFrame, text: str, limit: int = 50) -> DataFrame:
    """Return the cities whose name contains ``text`` as a literal substring, ignoring case."""
    if len(text) < MIN_SEARCH_LENGTH:
        raise ValueError(f"a search needs at least {MIN_SEARCH_LENGTH} characters")
    matches = (
        history.select(*CITY_KEY)
        .distinct()
        .filter(F.lower("city").contains(F.lower(F.lit(text))))
    )
    return top_rows(
        matches, ascending(*CITY_KEY), validate_int_range("limit", limit, 1, 200)
    )


def catalog(history: DataFrame) -> DataFrame:
    """Return sorted lists of the distinct cities, countries and years in the history."""
    null_year = F.lit(None).cast("int")
    item_structs = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.col(kind).cast("string").alias("item"),
            year.alias("year"),
        )
        for kind, year in [
            ("city", null_year),
            ("country", null_year),
            ("year", F.col("year")),
        ]
    ]
    items = (
        history.select(F.inline(F.array(*item_structs)))
        .dropna(subset="item")
        .distinct()
    )
    return with_row_number(items, ascending("year", "item"), keys=["kind"]).drop("year")


def summarize_cities(history: DataFrame) -> DataFrame:
    """Compute each city's temperature range, year range and anomaly count."""
    return history.groupBy(*CITY_KEY).agg(
        F.count("*").alias("record_count"),
        *_temperature_aggregates("temp_avg", "temp_min", "temp_max"),
        F.min("year").alias("year_min"),
        F.max("year").alias("year_max"),
        F.count_if("is_anomaly").alias("anomaly_count"),
    )


def city_stats(history: DataFrame, city: str | None = None) -> DataFrame:
    """Return city summaries, optionally filtered by name, with their total record count."""
    filtered = _filter_by_city(history, city)
    return summarize_cities(filtered).withColumn(
        "total_records", scalar_aggregate(filtered, F.count("*"))
    )


def strongest_anomalies(
    history: DataFrame, status: str | None = None, limit: int = 100
) -> DataFrame:
    """Return the top anomalies by absolute z-score, optionally filtered by ``anomaly_status``."""
    filtered = history.filter(F.col("anomaly_status") == status) if status else history
    return top_rows(
        filtered.filter("is_anomaly"),
        _anomaly_sort_order(),
        validate_int_range("limit", limit, 1, 1000),
    )


def anomaly_lists(history: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top anomalies by absolute z-score as three rankings: all, hot and cold."""
    magnitude = _anomaly_magnitude()
    status = F.col("anomaly_status")
    ranking_specs = {
        "all": RankingSpec(magnitude),
        "hot": RankingSpec(magnitude, only=status == HISTORY_LABELS.hot),
        "cold": RankingSpec(magnitude, only=status == HISTORY_LABELS.cold),
    }
    limit = validate_int_range("limit", limit, 1, 1000)
    return build_rankings(
        history.filter("is_anomaly"), ranking_specs, ["year", *PLACE_KEY], limit
    )


def hemisphere_summary(history: DataFrame) -> DataFrame:
    """Compute temperature statistics and city, record and anomaly counts for each hemisphere."""
    return (
        assign_hemisphere(history, SERVED_HEMISPHERES)
        .groupBy("hemisphere")
        .agg(
            rounded(F.avg("temperature")).alias("avg_temp"),
            rounded(F.stddev_samp("temperature")).alias("stddev_temp"),
            F.count_distinct("city").alias("num_cities"),
            F.count("*").alias("total_records"),
            F.count_if("is_anomaly").alias("anomaly_count"),
        )
    )


def band_summary(history: DataFrame) -> DataFrame:
    """Compute temperature statistics for each latitude band."""
    return history.groupBy(
        latitude_band(F.col("latitude_numeric")).alias("latitude_band")
    ).agg(
        *_temperature_aggregates("avg_temp", "min_temp", "max_temp"),
        F.count_distinct("city").alias("num_cities"),
        F.count("*").alias("total_records"),
    )


def latest_year(history: DataFrame, limit: int = 100) -> DataFrame:
    """Return the rows for the most recent year in the history, ordered by city."""
    filtered = _filter_recent_years(history, 1).select(*history.columns)
    limited = top_rows(
        filtered, ascending(*PLACE_KEY), validate_int_range("limit", limit, 1, 1000)
    )
    returned_count = F.count("*").over(Window.partitionBy())
    return limited.select(
        "row_no", returned_count.alias("returned_count"), *history.columns
    )


def recent_years(history: DataFrame, years: int = 5, limit: int = 500) -> DataFrame:
    """Return the rows for the last ``years`` years, newest first."""
    filtered = _filter_recent_years(history, validate_int_range("years", years, 1, 20))
    return top_rows(
        filtered, newest_first(), validate_int_range("limit", limit, 1, 2000)
    )


def recent_anomalies(history: DataFrame, years: int = 5, limit: int = 50) -> DataFrame:
    """Return the top anomalies by absolute z-score in the last ``years`` years."""
    anomalies = _filter_recent_years(
        history, validate_int_range("years", years, 1, 20)
    ).filter("is_anomaly")
    return top_rows(
        anomalies, _anomaly_sort_order(), validate_int_range("limit", limit, 1, 200)
    )


def recent_summary(history: DataFrame, years: int = 10) -> DataFrame:
    """Compute temperature statistics and anomaly counts for each of the last ``years`` years."""
    status = F.col("anomaly_status")
    return (
        _filter_recent_years(history, validate_int_range("years", years, 1, 20))
        .groupBy("year")
        .agg(
            F.count_distinct("city").alias("num_cities"),
            *_temperature_aggregates("global_avg_temp", "min_temp", "max_temp"),
            F.count_if("is_anomaly").alias("anomaly_count"),
            F.count_if(status == HISTORY_LABELS.hot).alias("hot_anomalies"),
            F.count_if(status == HISTORY_LABELS.cold).alias("cold_anomalies"),
        )
    )


def period_comparison(
    yearly: DataFrame, city: str | None = None, years: int = 20
) -> DataFrame:
    """Compare the last ``years`` years with all earlier years for each city name."""
    # Pre-aggregate by name and year to keep window partitions small when many places share a name.
    by_year = (
        _filter_by_city(yearly, city)
        .dropna(subset="city")
        .groupBy("city", "year")
        .agg(
            F.count("*").alias("rows"),
            F.sum("temperature").alias("total"),
            F.min("temperature").alias("least"),
            F.max("temperature").alias("greatest"),
        )
        .withColumn(
            "recent_from", F.max("year").over(Window.partitionBy("city")) - years + 1
        )
    )
    is_recent = F.col("year") >= F.col("recent_from")

    def build_period_aggregates(prefix: str, in_period: Column) -> list[Column]:
        row_count, temp_sum, temp_min, temp_max = (
            F.when(in_period, F.col(column))
            for column in ["rows", "total", "least", "greatest"]
        )
        return [
            rounded(F.sum(temp_sum) / F.sum(row_count)).alias(f"{prefix}_avg"),
            rounded(F.min(temp_min)).alias(f"{prefix}_min"),
            rounded(F.max(temp_max)).alias(f"{prefix}_max"),
            F.coalesce(F.sum(row_count), F.lit(0)).alias(f"{prefix}_years"),
        ]

    return (
        by_year.groupBy("city", "recent_from")
        .agg(
            F.max("year").alias("recent_to"),
            *build_period_aggregates("recent", is_recent),
            F.min("year").alias("historical_from"),
            (F.col("recent_from") - 1).alias("historical_to"),
            *build_period_aggregates("historical", ~is_recent),
        )
        .withColumn(
            "temperature_change", rounded(F.col("recent_avg") - F.col("historical_avg"))
        )
    )


def _filter_by_city(history: DataFrame, city: str | None) -> DataFrame:
    return history.filter(F.col("city") == city) if city else history


def _filter_recent_years(history: DataFrame, years: int) -> DataFrame:
    """Keep the history's last ``years`` calendar years, prepending ``year_from`` and ``year_to``."""
    return (
        history.withColumn("year_to", scalar_aggregate(history, F.max("year")))
        .select(
            (F.col("year_to") - years + 1).alias("year_from"),
            "year_to",
            *history.columns,
        )
        .filter(F.col("year") >= F.col("year_from"))
    )


def _anomaly_magnitude() -> Column:
    return rank_key(F.abs("temperature_zscore"))


def _anomaly_sort_order() -> list[Column]:
    return [_anomaly_magnitude().desc(), *ascending("year", *PLACE_KEY)]


def _temperature_aggregates(
    avg_alias: str, min_alias: str, max_alias: str
) -> list[Column]:
    return [
        rounded(F.avg("temperature")).alias(avg_alias),
        rounded(F.min("temperature")).alias(min_alias),
        rounded(F.max("temperature")).alias(max_alias),
    ]
