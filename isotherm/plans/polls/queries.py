"""Weather poll queries over a directory of landed tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators.nearest import SiteIndex
from isotherm.plans.climate.monthly import monthly_means, monthly_normals
from isotherm.plans.history.yearly import yearly_means_from_totals, compute_yearly_means
from isotherm.plans.polls import scoring, serving
from isotherm.plans.polls.records import (
    POSITION_COLUMNS,
    newest_per_location,
    parse_polls,
)
from isotherm.sources.landed import read_table
from isotherm.sources.scratch import materialize


def poll_history_latest(
    spark: SparkSession, tables_dir: str, text: str | None = "Port", limit: int = 100
) -> DataFrame:
    """Return the latest scored polls for locations whose name contains ``text``.

    The result is empty if no polls are stored. The filter and limit are applied first, so only
    the returned polls are scored.
    """
    polls = parse_polls(read_table(spark, tables_dir, "weather_polls", missing_ok=True))
    latest_polls = serving.get_latest_polls(polls.distinct(), text, limit)
    baseline_index = city_index(spark, tables_dir, missing_ok=True)
    return scoring.score_polls(latest_polls, baseline_index, ["row_no", "poll_id"])


def poll_trends(
    spark: SparkSession,
    tables_dir: str,
    location: str | None = None,
    hours: int = 24,
    until: datetime | None = None,
) -> DataFrame:
    """Compute temperature, wind and pressure trends per location over the lookback window."""
    return serving.compute_trends(
        _read_polls(spark, tables_dir), location, hours, until
    )


def poll_series(
    spark: SparkSession,
    tables_dir: str,
    location: str | None = None,
    hours: int = 24,
    until: datetime | None = None,
) -> DataFrame:
    """Build a time series per location over the lookback window, for charting."""
    return serving.build_time_series(
        _read_polls(spark, tables_dir), location, hours, until
    )


def poll_match_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the matched city and temperature anomaly score for each location's latest poll."""
    latest_polls = newest_per_location(
        _read_polls(spark, tables_dir).dropna(subset=POSITION_COLUMNS)
    )
    return scoring.build_match_report(
        scoring.score_polls(latest_polls, city_index(spark, tables_dir), [])
    )


def poll_seasonal_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each poll against its nearest city's monthly normal to account for seasonality."""
    monthly = materialize(
        monthly_means(read_table(spark, tables_dir, "city_temperatures"))
    )
    baseline_index = scoring.build_baseline_index(yearly_means_from_totals(monthly))
    return scoring.compute_seasonal_scores(
        _read_polls(spark, tables_dir), baseline_index, monthly_normals(monthly)
    )


def city_index(
    spark: SparkSession, tables_dir: str, missing_ok: bool = False
) -> SiteIndex:
    """Build the city baseline index from raw readings, for scoring polls."""
    raw = read_table(spark, tables_dir, "city_temperatures", missing_ok)
    return scoring.build_baseline_index(compute_yearly_means(raw))


def _read_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_polls(read_table(spark, tables_dir, "weather_polls"))
