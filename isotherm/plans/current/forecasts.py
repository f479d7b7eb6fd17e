"""Parse landed responses from the point-forecast API."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.clock import SECONDS_PER_HOUR, seconds_between
from isotherm.functions.geo import coordinate_name
from isotherm.functions.parsing import finite, from_epoch_millis
from isotherm.functions.weather import kelvin_to_celsius, wind_direction, wind_speed
from isotherm.operators.json_object import with_json_object
from isotherm.schemas import (
    FORECAST_BODY_SCHEMA,
    TIMESTAMP,
    INT,
    LONG,
    DOUBLE,
    STRING,
    select_fields,
    build_schema,
)

log = logging.getLogger(__name__)

HTTP_OK = 200

CONDITIONS_SCHEMA = build_schema(
    response_id=LONG,
    place_id=LONG,
    forecast_time=TIMESTAMP,
    location_name=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    temperature=DOUBLE,
    wind_speed=DOUBLE,
    wind_direction=DOUBLE,
    pressure=DOUBLE,
    humidity=DOUBLE,
    weather_condition=STRING,
)

# Maps each forecast measure to its array field in the response body.
_API_FIELDS_BY_MEASURE = {
    "temperature": "temp-surface",
    "wind_u": "wind_u-surface",
    "wind_v": "wind_v-surface",
    "pressure": "pressure-surface",
    "humidity": "rh-surface",
}

FORECAST_STEP_SCHEMA = build_schema(
    response_id=LONG,
    place_id=LONG,
    fetched_at=TIMESTAMP,
    position=INT,
    forecast_time=TIMESTAMP,
    **dict.fromkeys(_API_FIELDS_BY_MEASURE, DOUBLE),
)


def filter_places_with_coordinates(places: DataFrame) -> DataFrame:
    """Return the watched places that have a finite latitude and longitude."""
    return places.select(
        "place_id",
        "place_name",
        finite(F.col("lat")).alias("latitude"),
        finite(F.col("lon")).alias("longitude"),
    ).dropna(subset=["latitude", "longitude"])


def parse_first_forecast_steps(responses: DataFrame, places: DataFrame) -> DataFrame:
    """Parse each response's first step, join its place and set ``skip_reason`` if it is unusable.

    ``responses`` may be a stream. Bodies are reduced to their first step before the join.
    """
    step = F.col("step")
    parsed = with_json_object(
        responses,
        "step",
        _successful_response_body(),
        FORECAST_BODY_SCHEMA,
        first_elements=True,
    )
    steps = parsed.select(
        "response_id",
        "place_id",
        "fetched_at",
        "http_status",
        step.isNotNull().alias("is_readable"),
        from_epoch_millis(step["ts"]).alias("forecast_time"),
        *(step[field].alias(name) for name, field in _API_FIELDS_BY_MEASURE.items()),
    )
    skip_reason = (
        F.when(F.col("http_status").isNull(), "no_answer")
        .when(F.col("http_status") != HTTP_OK, "failure_status")
        .when(~F.col("is_readable"), "unreadable_body")
        .when(F.col("forecast_time").isNull(), "no_forecast_step")
        .when(F.col("latitude").isNull(), "unknown_position")
    )
    joined = steps.join(filter_places_with_coordinates(places), "place_id", "left")
    return joined.withColumn("skip_reason", skip_reason).drop("is_readable")


def skipped_responses(steps: DataFrame) -> DataFrame:
    """Return the unusable responses from ``parse_first_forecast_steps`` with their skip reasons."""
    skipped = steps.dropna(subset="skip_reason")
    return skipped.select(
        "response_id", "place_id", "fetched_at", "http_status", "skip_reason"
    )


def write_skipped_responses(steps: DataFrame, path: str) -> None:
    """Write the unusable responses to ``path``, which must not already exist."""
    skipped_responses(steps).write.parquet(path)
    log.info("skipped forecast responses are listed in %s", path)


def filter_usable_steps(steps: DataFrame) -> DataFrame:
    return steps.filter(F.col("skip_reason").isNull())


def extract_current_conditions(steps: DataFrame) -> DataFrame:
    """Extract typed conditions, in Kelvin, from usable ``parse_first_forecast_steps`` rows."""
    wind = F.col("wind_u"), F.col("wind_v")
    fallback_name = coordinate_name(F.col("latitude"), F.col("longitude"))
    derived_columns = {
        "location_name": F.coalesce("place_name", fallback_name),
        "wind_speed": wind_speed(*wind),
        "wind_direction": wind_direction(*wind),
        "weather_condition": F.lit("unknown"),
    }
    return (
        filter_usable_steps(steps)
        .withColumns(derived_columns)
        .select(*CONDITIONS_SCHEMA.names)
    )


def extract_forecast_steps(responses: DataFrame, places: DataFrame) -> DataFrame:
    """Explode usable responses into one row per timestamped step, with all measures."""
    arrays = F.col("lists")
    parsed = with_json_object(
        responses, "lists", _successful_response_body(), FORECAST_BODY_SCHEMA
    )
    timestamped = parsed.filter(from_epoch_millis(F.get(arrays["ts"], 0)).isNotNull())
    measures = {
        name: F.get(arrays[field], "position")
        for name, field in _API_FIELDS_BY_MEASURE.items()
    }
    return (
        timestamped.join(
            filter_places_with_coordinates(places), "place_id", "left_semi"
        )
        .select("*", F.posexplode(arrays["ts"]).alias("position", "millis"))
        .withColumns({"forecast_time": from_epoch_millis(F.col("millis")), **measures})
        .dropna(subset="forecast_time")
        .select(*FORECAST_STEP_SCHEMA.names)
    )


def extract_temperature_forecasts(responses: DataFrame, places: DataFrame) -> DataFrame:
    """Explode usable responses into the steps with a timestamp and a temperature, in Celsius."""
    arrays = F.col("lists")
    pruned_schema = select_fields(FORECAST_BODY_SCHEMA, ["ts", "temp-surface"])
    series = (
        with_json_object(responses, "lists", _successful_response_body(), pruned_schema)
        .withColumn("first_time", from_epoch_millis(F.get(arrays["ts"], 0)))
        .dropna(subset="first_time")
        .select(
            "response_id",
            "place_id",
            "first_time",
            arrays["ts"].alias("times"),
            arrays["temp-surface"].alias("kelvins"),
        )
        .join(filter_places_with_coordinates(places), "place_id")
    )
    step_time = from_epoch_millis(F.col("millis"))
    return (
        series.select("*", F.posexplode_outer("times").alias("position", "millis"))
        .select(
            "response_id",
            (F.col("position") + 1).alias("step_no"),
            "latitude",
            "longitude",
            step_time.alias("forecast_time"),
            F.floor(
                seconds_between(F.col("first_time"), step_time) / SECONDS_PER_HOUR
            ).alias("lead_hours"),
            kelvin_to_celsius(F.get("kelvins", "position")).alias("forecast_temp"),
        )
        .dropna(subset=["forecast_time", "forecast_temp"])
    )


def _successful_response_body() -> Column:
    """Return the body for HTTP 200 and null otherwise, to avoid parsing failed responses."""
    return F.when(F.col("http_status") == HTTP_OK, F.col("body"))
