"""Streaming jobs that incrementally update tables from landed polls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.functions.clock import SECONDS_PER_HOUR, utc_date, window_start
from isotherm.operators.ranking import ascending, first_per_group
from isotherm.plans.polls.records import (
    POLL_SCHEMA,
    POSITION_COLUMNS,
    newest_per_location,
    polled_wind_speed,
    parse_polls,
)
from isotherm.schemas import DATE, TIMESTAMP, LONG, DOUBLE, STRING, build_schema
from isotherm.sources.keyed import KeyedTable
from isotherm.sources.table import ParquetTable
from isotherm.streaming import runtime
from isotherm.streaming.runtime import POLL_INTERVAL_SECONDS, StreamSettings

# Part of the storage layout: changing it requires a new table. Multiple tasks can share a bucket.
_LOCATION_BUCKETS = 4

_STEP_KEY = ["location_name", "forecast_time"]
_LOCATION_HOUR_KEY = ["location_name", "hour_start"]

# Means are stored as sums and counts so they can be updated incrementally.
_HOURLY_TOTALS_SCHEMA = build_schema(
    location_name=STRING,
    hour_start=TIMESTAMP,
    num_measurements=LONG,
    min_temp=DOUBLE,
    max_temp=DOUBLE,
    max_wind=DOUBLE,
    sum_temp=DOUBLE,
    num_temp=LONG,
    sum_wind=DOUBLE,
    num_wind=LONG,
    sum_pressure=DOUBLE,
    num_pressure=LONG,
)


def forecast_steps_table(spark: SparkSession, settings: StreamSettings) -> ParquetTable:
    schema = build_schema(POLL_SCHEMA, day=DATE)
    return ParquetTable(spark, settings.output("forecast_steps"), schema, ("day",))


def newest_polls_table(spark: SparkSession, settings: StreamSettings) -> KeyedTable:
    bucket = F.pmod(F.xxhash64("location_name"), F.lit(_LOCATION_BUCKETS)).alias(
        "bucket"
    )
    path = settings.output("newest_polls")
    order_cols = ["poll_time", "poll_id"]
    return KeyedTable(spark, path, POLL_SCHEMA, ["location_name"], bucket, order_cols)


def hourly_weather_table(spark: SparkSession, settings: StreamSettings) -> KeyedTable:
    day = utc_date(F.col("hour_start")).alias("day")
    return KeyedTable(
        spark,
        settings.output("hourly_weather"),
        _HOURLY_TOTALS_SCHEMA,
        _LOCATION_HOUR_KEY,
        day,
    )


def read_hourly_weather(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    """Return hourly temperature, wind and pressure metrics for each location."""

    def mean(name: str) -> Column:
        return F.try_divide(f"sum_{name}", f"num_{name}").alias(f"avg_{name}")

    metrics = [
        mean("temp"),
        "min_temp",
        "max_temp",
        mean("wind"),
        "max_wind",
        mean("pressure"),
    ]
    totals = hourly_weather_table(spark, settings).read()
    return totals.select(*_LOCATION_HOUR_KEY, "num_measurements", *metrics)


def start_poll_dedupe(
    polls: DataFrame,
    settings: StreamSettings,
    interval_seconds: float = POLL_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Deduplicate polls, keeping the first for each location and forecast step.

    Keys are checked against the output table, so there is no streaming state to grow or expire
    and no limit on how late a poll can arrive.
    """
    table = forecast_steps_table(polls.sparkSession, settings)

    def deduplicate_batch(batch_df: DataFrame) -> DataFrame:
        return first_per_group(batch_df, _STEP_KEY, ascending("poll_id"))

    def write_batch(deduplicated_df: DataFrame, _: int) -> None:
        table.append_new(deduplicated_df, _STEP_KEY[::-1])

    valid_polls = parse_polls(polls, "forecast_time").dropna(subset="location_name")
    steps = valid_polls.withColumn("day", utc_date(F.col("forecast_time")))
    maintenance_tasks = [lambda _: table.compact()]
    return runtime.for_each_batch(
        steps,
        write_batch,
        "poll_dedupe",
        settings,
        interval_seconds,
        deduplicate_batch,
        maintenance_tasks,
    )


def start_current_upsert(
    polls: DataFrame,
    settings: StreamSettings,
    interval_seconds: float = POLL_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Upsert the latest poll per location. Late or replayed polls never overwrite newer ones."""
    table = newest_polls_table(polls.sparkSession, settings)
    return runtime.for_each_batch(
        parse_polls(polls),
        table.upsert,
        "current_upsert",
        settings,
        interval_seconds,
        newest_per_location,
        [table.compact],
    )


def start_hourly_weather(
    polls: DataFrame,
    settings: StreamSettings,
    interval_seconds: float = POLL_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Maintain hourly aggregates per location. Late polls update their event-time hour."""
    spark = polls.sparkSession
    job_name = "hourly_weather"
    table = hourly_weather_table(spark, settings)

    def upsert_totals(new_polls: DataFrame, batch_id: int) -> None:
        min_max_aggs = {"min_temp": F.min, "max_temp": F.max, "max_wind": F.max}
        table.upsert(
            table.totals_with(_aggregate_hourly(new_polls), batch_id, **min_max_aggs),
            batch_id,
        )

    valid_polls = (
        parse_polls(polls)
        .dropna(subset="location_name")
        .drop("forecast_time", *POSITION_COLUMNS)
    )
    dedup_store = runtime.DeduplicationStore(
        spark, settings.memory(job_name), "poll_id", "poll_time"
    )
    return runtime.for_each_deduplicated_batch(
        valid_polls,
        dedup_store,
        upsert_totals,
        job_name,
        settings,
        interval_seconds,
        [table.compact],
    )


def _aggregate_hourly(polls: DataFrame) -> DataFrame:
    temperature = F.col("temperature_celsius")
    wind = polled_wind_speed()
    measures = {"temp": temperature, "wind": wind, "pressure": F.col("pressure")}
    hour = window_start(F.col("poll_time"), SECONDS_PER_HOUR).alias("hour_start")
    return polls.groupBy("location_name", hour).agg(
        F.count("*").alias("num_measurements"),
        F.min(temperature).alias("min_temp"),
        F.max(temperature).alias("max_temp"),
        F.max(wind).alias("max_wind"),
        *(F.sum(value).alias(f"sum_{name}") for name, value in measures.items()),
        *(F.count(value).alias(f"num_{name}") for name, value in measures.items()),
    )
