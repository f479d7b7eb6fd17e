"""Score polls against the nearest city's historical baseline, in batch or streaming mode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions import stats
from isotherm.functions.clock import utc_date
from isotherm.operators.joins import null_safe_join
from isotherm.operators.nearest import PLANAR, SiteIndex
from isotherm.plans.history.readings import CITY_KEY, COORDINATE_COLUMNS, PLACE_KEY
from isotherm.plans.history.yearly import compute_baselines, with_anomaly_columns
from isotherm.plans.polls.records import POSITION_COLUMNS
from isotherm.schemas import DATE, BOOLEAN, TIMESTAMP, DOUBLE, STRING, build_schema

# Equivalent columns use the same names as the yearly history, so the two are easy to compare.
SCORED_POLL_SCHEMA = build_schema(
    poll_date=DATE,
    poll_time=TIMESTAMP,
    location_name=STRING,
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
    wind_u=DOUBLE,
    wind_v=DOUBLE,
    pressure=DOUBLE,
    humidity=DOUBLE,
)


def build_baseline_index(yearly_df: DataFrame) -> SiteIndex:
    """Build a reusable spatial index of per-place baselines from yearly means or the history."""
    return SiteIndex(
        compute_baselines(yearly_df), COORDINATE_COLUMNS, PLANAR, ties=PLACE_KEY
    )


def score_polls(
    polls: DataFrame, city_index: SiteIndex, id_columns: Sequence[str]
) -> DataFrame:
    """Return each poll's ``id_columns``, nearest city and temperature anomaly score.

    Polls without coordinates are retained, unmatched and labelled as normal.
    """
    city = F.col("site")
    matched_df = city_index.attach(polls, POSITION_COLUMNS).withColumns(
        {
            "poll_date": utc_date(F.col("poll_time")),
            "city": city["city"],
            "country": city["country"],
            "latitude_numeric": F.col("latitude"),
            "longitude_numeric": F.col("longitude"),
            "temperature": F.col("temperature_celsius"),
            "historical_mean_temperature": city["mean_temperature"],
            "historical_stddev_temperature": city["stddev_temperature"],
        }
    )
    return with_anomaly_columns(matched_df, stats.STREAM_LABELS).select(
        *id_columns, *SCORED_POLL_SCHEMA.names
    )


def build_match_report(scored_df: DataFrame) -> DataFrame:
    """Format scored polls for operators, with the matched city and rounded metrics."""
    return scored_df.select(
        "location_name",
        F.concat("city", F.lit(" ("), "country", F.lit(")")).alias("matched_city"),
        stats.rounded("temperature", 1).alias("current_temp"),
        stats.rounded("historical_mean_temperature", 1).alias("historical_avg"),
        stats.rounded("historical_stddev_temperature").alias("std_dev"),
        stats.rounded("temperature_zscore").alias("z_score"),
        "anomaly_status",
    )


def compute_seasonal_scores(
    polls: DataFrame, city_index: SiteIndex, normals: DataFrame
) -> DataFrame:
    """Score each poll with coordinates against its nearest city's normal for that calendar month."""
    poll_columns = ["poll_id", "location_name", "poll_time", "temperature_celsius"]
    geolocated_df = (
        polls.dropna(subset=POSITION_COLUMNS)
        .select(*poll_columns, *POSITION_COLUMNS)
        .distinct()
    )
    # Unmatched polls get a null month so the null-safe join cannot match an unnamed place's normals.
    month = F.when(F.col("site").isNotNull(), F.month(utc_date(F.col("poll_time"))))
    matched_df = city_index.attach(geolocated_df, POSITION_COLUMNS).select(
        *poll_columns, *(f"site.{name}" for name in PLACE_KEY), month.alias("month")
    )
    zscore = stats.zscore(
        F.col("temperature_celsius"),
        F.col("normal_temperature"),
        F.col("stddev_temperature"),
    )
    return null_safe_join(matched_df, normals, [*PLACE_KEY, "month"]).select(
        *poll_columns,
        *CITY_KEY,
        "normal_temperature",
        "stddev_temperature",
        zscore.alias("temperature_zscore"),
        stats.is_anomaly(zscore).alias("is_anomaly"),
    )
