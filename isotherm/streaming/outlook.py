"""A daily outlook for every monitored place, in which newer forecasts replace older ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.functions.clock import utc_date
from isotherm.functions.weather import kelvin_to_celsius, wind_speed
from isotherm.operators.ranking import first_per_group
from isotherm.plans.current.forecasts import (
    FORECAST_STEP_SCHEMA,
    extract_forecast_steps,
)
from isotherm.schemas import DATE, TIMESTAMP, LONG, DOUBLE, build_schema
from isotherm.sources.keyed import KeyedTable
from isotherm.streaming import runtime
from isotherm.streaming.forecasts import PlacesSource, resolve_places
from isotherm.streaming.runtime import POLL_INTERVAL_SECONDS, StreamSettings

_STEP = ["place_id", "forecast_time"]
_PLACE_DAY = ["place_id", "forecast_date"]
_RECENCY_COLUMNS = ["fetched_at", "response_id", "position"]
_OUTLOOK_SCHEMA = build_schema(
    place_id=LONG,
    forecast_date=DATE,
    num_steps=LONG,
    last_fetched_at=TIMESTAMP,
    min_temp=DOUBLE,
    avg_temp=DOUBLE,
    max_temp=DOUBLE,
    max_wind=DOUBLE,
    avg_pressure=DOUBLE,
    avg_humidity=DOUBLE,
)


def outlook_table(spark: SparkSession, settings: StreamSettings) -> KeyedTable:
    day = F.col("forecast_date").alias("day")
    return KeyedTable(
        spark, settings.output("outlook"), _OUTLOOK_SCHEMA, _PLACE_DAY, day
    )


def start_forecast_outlook(
    responses: DataFrame,
    places: PlacesSource,
    settings: StreamSettings,
    interval_seconds: float = POLL_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Upsert the latest forecast per step and recompute the daily aggregates each batch affects."""
    spark = responses.sparkSession
    day = F.col("forecast_date").alias("day")
    schema = build_schema(FORECAST_STEP_SCHEMA, forecast_date=DATE)
    steps_table = KeyedTable(
        spark, settings.memory("outlook_steps"), schema, _STEP, day, _RECENCY_COLUMNS
    )
    outlook = outlook_table(spark, settings)

    def get_latest_steps(batch_df: DataFrame) -> DataFrame:
        steps = extract_forecast_steps(batch_df, resolve_places(places))
        latest_steps = first_per_group(
            steps, _STEP, [F.desc(name) for name in _RECENCY_COLUMNS]
        )
        return latest_steps.withColumn(
            "forecast_date", utc_date(F.col("forecast_time"))
        )

    def upsert_outlook(new_steps: DataFrame, batch_id: int) -> None:
        stored_steps = steps_table.before(batch_id, new_steps, _PLACE_DAY)
        outlook.upsert(
            _aggregate_daily(steps_table.newest(stored_steps.unionByName(new_steps))),
            batch_id,
        )
        steps_table.upsert(new_steps, batch_id)

    maintenance = [steps_table.compact, outlook.compact]
    return runtime.for_each_batch(
        responses,
        upsert_outlook,
        "forecast_outlook",
        settings,
        interval_seconds,
        get_latest_steps,
        maintenance,
    )


def _aggregate_daily(steps: DataFrame) -> DataFrame:
    celsius = kelvin_to_celsius(F.col("temperature"))
    return steps.groupBy(*_PLACE_DAY).agg(
        F.count("*").alias("num_steps"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.min(celsius).alias("min_temp"),
        F.avg(celsius).alias("avg_temp"),
        F.max(celsius).alias("max_temp"),
        F.max(wind_speed(F.col("wind_u"), F.col("wind_v"))).alias("max_wind"),
        F.avg("pressure").alias("avg_pressure"),
        F.avg("humidity").alias("avg_humidity"),
    )
