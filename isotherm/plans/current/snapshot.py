"""Snapshot of each watched place's current weather, scored against a historical city baseline."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions import stats
from isotherm.functions.weather import kelvin_to_celsius
from isotherm.operators.nearest import BY_LATITUDE, Metric, SiteIndex
from isotherm.operators.ranking import first_per_group
from isotherm.plans.current.forecasts import (
    CONDITIONS_SCHEMA,
    extract_current_conditions,
    filter_usable_steps,
)
from isotherm.plans.history.readings import CITY_KEY, COORDINATE_COLUMNS
from isotherm.plans.history.yearly import compute_baselines
from isotherm.schemas import BOOLEAN, DOUBLE, STRING, build_schema
from isotherm.sources.scratch import materialize
from isotherm.sources.table import ParquetTable

log = logging.getLogger(__name__)

SNAPSHOT_SCHEMA = build_schema(
    CONDITIONS_SCHEMA,
    temperature_celsius=DOUBLE,
    historical_city=STRING,
    historical_country=STRING,
    historical_lat=DOUBLE,
    mean_temperature=DOUBLE,
    stddev_temperature=DOUBLE,
    distance=DOUBLE,
    temperature_zscore=DOUBLE,
    is_current_anomaly=BOOLEAN,
    anomaly_status=STRING,
)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the snapshot at ``path``, or return an empty DataFrame if none exists."""
    return ParquetTable(spark, path, SNAPSHOT_SCHEMA).read()


def get_latest_conditions(steps: DataFrame) -> DataFrame:
    """Return the conditions from each place's latest usable response."""
    latest_first = [F.desc("fetched_at"), F.desc("response_id")]
    return extract_current_conditions(
        first_per_group(filter_usable_steps(steps), ["place_id"], latest_first)
    )


def score_conditions(
    conditions: DataFrame, yearly: DataFrame, metric: Metric = BY_LATITUDE
) -> DataFrame:
    """Score each row's temperature against the baseline of the nearest historical city.

    The default metric matches on latitude only and ignores longitude.
    """
    dimensions = 1 if metric is BY_LATITUDE else 2
    keys = [*CITY_KEY, *COORDINATE_COLUMNS[:dimensions]]
    city_index = SiteIndex(
        compute_baselines(yearly, keys),
        COORDINATE_COLUMNS[:dimensions],
        metric,
        ties=keys,
    )
    celsius = kelvin_to_celsius(F.col("temperature"))
    city = F.col("site")
    z = stats.zscore(celsius, city["mean_temperature"], city["stddev_temperature"])
    score_columns = {
        "temperature_celsius": celsius,
        "historical_city": city["city"],
        "historical_country": city["country"],
        "historical_lat": city["latitude_numeric"],
        "mean_temperature": city["mean_temperature"],
        "stddev_temperature": city["stddev_temperature"],
        "temperature_zscore": z,
        "is_current_anomaly": stats.is_anomaly(z),
        "anomaly_status": stats.anomaly_status(z, stats.CURRENT_LABELS),
    }
    matched = city_index.attach(conditions, ["latitude", "longitude"][:dimensions])
    return matched.withColumns(score_columns).select(*SNAPSHOT_SCHEMA.names)


def refresh_snapshot(
    steps: DataFrame, yearly: DataFrame, path: str, metric: Metric = BY_LATITUDE
) -> DataFrame:
    """Overwrite the snapshot at ``path`` and read it back.

    If no response is usable, keep the previous snapshot, since stale data is better than none.
    """
    table = ParquetTable(steps.sparkSession, path, SNAPSHOT_SCHEMA)
    conditions = materialize(get_latest_conditions(steps))
    if conditions.isEmpty():
        log.warning("no usable forecast response; keeping the snapshot at %s", path)
    else:
        table.replace(score_conditions(conditions, yearly, metric))
    return table.read()
