"""Poll queries that back the live-weather service."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.clock import SECONDS_PER_HOUR, is_within_lookback
from isotherm.functions.stats import rounded
from isotherm.operators.joins import scalar_aggregate
from isotherm.operators.ranking import ascending, with_row_number, top_rows
from isotherm.parameters import validate_int_range
from isotherm.plans.polls.records import polled_wind_speed, weather_aggregates

POLL_ID_COLUMNS = ("poll_id",)


def get_latest_polls(
    polls: DataFrame,
    text: str | None = None,
    limit: int = 100,
    id_columns: Sequence[str] = POLL_ID_COLUMNS,
) -> DataFrame:
    """Return the latest polls, optionally filtered to location names containing ``text``.

    Matching is case-sensitive. Throughout this module, ``id_columns`` identify a poll.
    """
    filtered_df = polls.filter(F.col("location_name").contains(text)) if text else polls
    newest_first = [F.desc(name) for name in ("poll_time", *id_columns)]
    return top_rows(
        filtered_df, newest_first, validate_int_range("limit", limit, 1, 1000)
    )


def compute_trends(
    polls: DataFrame,
    location: str | None = None,
    hours: int = 24,
    until: datetime | None = None,
    id_columns: Sequence[str] = POLL_ID_COLUMNS,
) -> DataFrame:
    """Aggregate temperature, wind and pressure per location over the ``hours`` up to ``until``."""
    agg_exprs = [
        rounded(expr).alias(name) for name, expr in weather_aggregates().items()
    ]
    recent_df = _get_recent_polls(polls, location, hours, until, id_columns)
    return recent_df.groupBy("location_name").agg(
        *agg_exprs, F.count("*").alias("num_measurements")
    )


def build_time_series(
    polls: DataFrame,
    location: str | None = None,
    hours: int = 24,
    until: datetime | None = None,
    id_columns: Sequence[str] = POLL_ID_COLUMNS,
) -> DataFrame:
    """Return each location's polls in the ``hours`` up to ``until``, numbered chronologically."""
    recent_df = _get_recent_polls(polls, location, hours, until, id_columns)
    return with_row_number(
        recent_df, ascending("poll_time", *id_columns), ["location_name"]
    ).select(
        *id_columns,
        "location_name",
        "row_no",
        "poll_time",
        "temperature_celsius",
        polled_wind_speed().alias("wind_speed"),
        "pressure",
        "humidity",
    )


def _get_recent_polls(
    polls: DataFrame,
    location: str | None,
    hours: int,
    until: datetime | None,
    id_columns: Sequence[str],
) -> DataFrame:
    """Return deduplicated polls in the lookback window that have a location name.

    By default, the window ends at the latest poll time across all locations.
    """
    window_end = F.lit(until) if until else scalar_aggregate(polls, F.max("poll_time"))
    in_window = is_within_lookback(
        F.col("poll_time"),
        validate_int_range("hours", hours, 1, 168) * SECONDS_PER_HOUR,
        window_end,
    )
    location_name = F.col("location_name")
    metric_columns = ["temperature_celsius", "wind_u", "wind_v", "pressure", "humidity"]
    filtered_df = polls.filter(
        location_name == location if location else location_name.isNotNull()
    ).filter(in_window)
    return filtered_df.select(
        *id_columns, location_name, "poll_time", *metric_columns
    ).distinct()
