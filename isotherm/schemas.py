"""Schema definitions for the landed tables and their embedded JSON documents."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Concatenate ``base_schemas`` and append one nullable field per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Select the named fields from ``schema``, ignoring duplicate names."""
    return StructType([schema[name] for name in dict.fromkeys(names)])


RAW_READINGS_SCHEMA = build_schema(
    dt=STRING,
    average_temperature=STRING,
    average_temperature_uncertainty=STRING,
    city=STRING,
    country=STRING,
    latitude=STRING,
    longitude=STRING,
)

POLL_VALUES_SCHEMA = build_schema(
    location_name=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    temperature_celsius=DOUBLE,
    wind_u=DOUBLE,
    wind_v=DOUBLE,
    pressure=DOUBLE,
    humidity=DOUBLE,
)

LANDED_TABLE_SCHEMAS = {
    "city_temperatures": RAW_READINGS_SCHEMA,
    "temperature_revisions": build_schema(
        build_schema(revision_id=LONG, received_at=TIMESTAMP), RAW_READINGS_SCHEMA
    ),
    "watched_places": build_schema(
        place_id=LONG, place_name=STRING, lat=DOUBLE, lon=DOUBLE
    ),
    "forecast_responses": build_schema(
        response_id=LONG,
        place_id=LONG,
        fetched_at=TIMESTAMP,
        http_status=INT,
        body=STRING,
    ),
    "weather_polls": build_schema(
        build_schema(poll_id=LONG, forecast_time=STRING, poll_time=STRING),
        POLL_VALUES_SCHEMA,
    ),
    "poll_messages": build_schema(message_id=LONG, queued_at=TIMESTAMP, payload=STRING),
    "service_logs": build_schema(entry_id=LONG, source_file=STRING, raw_line=STRING),
    "query_requests": build_schema(
        request_id=LONG,
        requested_at=TIMESTAMP,
        client_role=STRING,
        endpoint=STRING,
        city=STRING,
        search_text=STRING,
        row_limit=INT,
    ),
    "role_limits": build_schema(client_role=STRING, max_results=INT),
}

# Point-forecast response body, as parallel arrays: step times (epoch milliseconds), temperature
# (K), eastward and northward wind (m/s), pressure (Pa) and relative humidity (%).
FORECAST_BODY_SCHEMA = StructType(
    [
        StructField("ts", ArrayType(LONG)),
        StructField("temp-surface", ArrayType(DOUBLE)),
        StructField("wind_u-surface", ArrayType(DOUBLE)),
        StructField("wind_v-surface", ArrayType(DOUBLE)),
        StructField("pressure-surface", ArrayType(DOUBLE)),
        StructField("rh-surface", ArrayType(DOUBLE)),
    ]
)

# One line of a poll message. ``timestamp`` is the forecast step that the poll reports.
POLL_RECORD_SCHEMA = build_schema(
    build_schema(timestamp=STRING, poll_time=STRING), POLL_VALUES_SCHEMA
)

LOG_LINE_SCHEMA = build_schema(
    timestamp=STRING,
    level=STRING,
    service=STRING,
    logger=STRING,
    message=STRING,
    module=STRING,
    function=STRING,
    line=DOUBLE,
    trace_id=STRING,
    user=STRING,
    role=STRING,
    method=STRING,
    path=STRING,
    query_params=STRING,
    client_ip=STRING,
    user_agent=STRING,
    city=STRING,
    country=STRING,
    error_type=STRING,
    exception=STRING,
    status_code=INT,
    duration_ms=DOUBLE,
    limit=DOUBLE,
    count=DOUBLE,
)
