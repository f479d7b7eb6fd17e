"""Parse typed poll records from the landed table or queue messages, in batch or streaming mode."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.parsing import finite, parse_utc_time
from isotherm.functions.weather import wind_speed
from isotherm.operators.columns import with_columns_evaluated_once
from isotherm.operators.json_object import with_json_object
from isotherm.operators.ranking import first_per_group
from isotherm.schemas import (
    TIMESTAMP,
    LONG,
    DOUBLE,
    POLL_RECORD_SCHEMA,
    POLL_VALUES_SCHEMA,
    build_schema,
)

POLL_SCHEMA = build_schema(
    build_schema(poll_id=LONG, forecast_time=TIMESTAMP, poll_time=TIMESTAMP),
    POLL_VALUES_SCHEMA,
)
POSITION_COLUMNS = ["latitude", "longitude"]


def parse_polls(raw_df: DataFrame, time_column: str = "poll_time") -> DataFrame:
    """Parse landed polls, dropping rows with an invalid ``time_column``.

    Other invalid timestamps and numbers become null. Redelivered polls are not deduplicated,
    since many results are unaffected by duplicates and can skip the shuffle.
    """
    timestamp_exprs = {
        name: parse_utc_time(F.col(name)) for name in ("forecast_time", "poll_time")
    }
    numeric_exprs = {
        f.name: finite(F.col(f.name))
        for f in POLL_VALUES_SCHEMA
        if f.dataType == DOUBLE
    }
    valid_df = with_columns_evaluated_once(
        raw_df, {time_column: timestamp_exprs.pop(time_column)}
    ).dropna(subset=time_column)
    return valid_df.withColumns(timestamp_exprs | numeric_exprs).select(
        *POLL_SCHEMA.names
    )


def parse_message_lines(messages: DataFrame) -> DataFrame:
    """Return one row per non-blank payload line, with ``is_valid`` true only for JSON objects."""
    lines_df = messages.select(
        "message_id",
        "queued_at",
        F.posexplode(F.split("payload", "\n")).alias("position", "line"),
    ).filter(F.col("line").rlike(r"(?U)\S"))
    record = F.col("record")
    return with_json_object(
        lines_df, "record", F.col("line"), POLL_RECORD_SCHEMA
    ).select(
        "message_id",
        "queued_at",
        (F.col("position") + 1).alias("line_no"),
        record.isNotNull().alias("is_valid"),
        parse_utc_time(record["timestamp"]).alias("forecast_time"),
        parse_utc_time(record["poll_time"]).alias("poll_time"),
        *(record[name].alias(name) for name in POLL_VALUES_SCHEMA.names),
    )


def newest_per_location(polls: DataFrame) -> DataFrame:
    """Return the latest poll for each named location, breaking ties by highest ``poll_id``."""
    named_df = polls.dropna(subset="location_name")
    return first_per_group(
        named_df, ["location_name"], [F.desc("poll_time"), F.desc("poll_id")]
    )


def polled_wind_speed() -> Column:
    return wind_speed(F.col("wind_u"), F.col("wind_v"))


def weather_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions for a group of polls, keyed by output column name."""
    return {
        "avg_temp": F.avg("temperature_celsius"),
        "min_temp": F.min("temperature_celsius"),
        "max_temp": F.max("temperature_celsius"),
        "avg_wind": F.avg(polled_wind_speed()),
        "max_wind": F.max(polled_wind_speed()),
        "avg_pressure": F.avg("pressure"),
    }
