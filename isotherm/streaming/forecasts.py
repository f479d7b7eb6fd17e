"""First stage of the live pipeline: fetch forecasts and convert the responses to poll records."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.functions.parsing import parse_utc_time
from isotherm.functions.weather import kelvin_to_celsius
from isotherm.operators.ranking import ascending, with_row_number
from isotherm.plans.current.forecasts import (
    HTTP_OK,
    parse_first_forecast_steps,
    filter_places_with_coordinates,
)
from isotherm.schemas import (
    LONG,
    POLL_RECORD_SCHEMA,
    POLL_VALUES_SCHEMA,
    STRING,
    build_schema,
)
from isotherm.session import get_parallelism
from isotherm.sources import files
from isotherm.sources.forecast_service import (
    CallPolicy,
    ForecastService,
    fetch_forecasts,
)
from isotherm.sources.landed import landing_table, stream_reader
from isotherm.sources.scratch import cached
from isotherm.sources.table import empty_dataframe
from isotherm.streaming import runtime
from isotherm.streaming.runtime import POLL_INTERVAL_SECONDS, StreamSettings

log = logging.getLogger(__name__)

_USABLE_OUTCOME = "usable"
_ISO_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}
_OUTPUT_SCHEMA = build_schema(
    POLL_RECORD_SCHEMA, response_id=LONG, place_id=LONG, outcome=STRING
)

# The monitored places: a static DataFrame, or a callable that reloads them for every batch.
PlacesSource = DataFrame | Callable[[], DataFrame]


def resolve_places(places: PlacesSource) -> DataFrame:
    return places() if callable(places) else places


def start_forecast_fetch(
    places: PlacesSource,
    service: ForecastService,
    settings: StreamSettings,
    interval_seconds: float = POLL_INTERVAL_SECONDS,
    policy: CallPolicy = CallPolicy(),
) -> StreamingQuery:
    """Fetch a forecast for every place with coordinates on each trigger, and store all responses.

    Responses go to the ``forecast_responses`` landing table in the output directory. Response IDs
    are derived from the batch ID and the place, so replaying a batch writes no duplicates.
    """
    spark = resolve_places(places).sparkSession
    table = landing_table(spark, settings.output_dir, "forecast_responses")
    appender = runtime.IdempotentAppender(table, ["response_id"])

    def fetch_batch(_: DataFrame, batch_id: int) -> None:
        numbered_places = with_row_number(
            filter_places_with_coordinates(resolve_places(places)),
            ascending("place_id"),
        )
        requests = numbered_places.withColumn(
            "response_id", runtime.stream_row_id(batch_id)
        )
        requests = requests.repartition(get_parallelism(spark), "place_id")
        with cached(fetch_forecasts(requests, service, policy)) as responses:
            is_success = F.col("http_status") == HTTP_OK
            success_count, request_count = responses.agg(
                F.count_if(is_success), F.count("*")
            ).first()
            appender.append(responses)
            log.info(
                "cycle %d: %d of %d calls were answered",
                batch_id,
                success_count,
                request_count,
            )

    heartbeats = runtime.heartbeat_stream(spark)
    return runtime.for_each_batch(
        heartbeats, fetch_batch, "forecast_fetch", settings, interval_seconds
    )


def start_poll_source(
    responses: DataFrame,
    places: PlacesSource,
    settings: StreamSettings,
    interval_seconds: float = POLL_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Write one JSON line per response, with ISO timestamps, partitioned by batch and ``outcome``.

    ``outcome=usable`` holds the poll records. Failed requests are written in the same commit,
    partitioned by failure reason, and do not block other records.
    """

    def write_poll_records(batch_df: DataFrame, batch_id: int) -> None:
        batch_dir = settings.output(f"poll_records/batch={batch_id}")
        new_responses = batch_df.join(
            _read_output_records(batch_df.sparkSession, batch_dir),
            "response_id",
            "left_anti",
        )
        records = parse_first_forecast_steps(
            new_responses, resolve_places(places)
        ).withColumns(
            {
                "timestamp": F.col("forecast_time"),
                "poll_time": F.col("fetched_at"),
                "location_name": F.col("place_name"),
                "temperature_celsius": kelvin_to_celsius(F.col("temperature")),
                "outcome": F.coalesce("skip_reason", F.lit(_USABLE_OUTCOME)),
            }
        )
        output_df = records.select("http_status", *_OUTPUT_SCHEMA.names)
        output_df.write.options(**_ISO_TIMESTAMP_OPTIONS).partitionBy("outcome").json(
            batch_dir, "append"
        )

    return runtime.for_each_batch(
        responses, write_poll_records, "poll_source", settings, interval_seconds
    )


def read_poll_records(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    """Read the poll records written so far, with timestamps parsed."""
    return (
        _read_output_records(spark, settings.output("poll_records"))
        .filter(F.col("outcome") == _USABLE_OUTCOME)
        .select(
            "response_id",
            parse_utc_time(F.col("timestamp")).alias("forecast_time"),
            parse_utc_time(F.col("poll_time")).alias("poll_time"),
            *POLL_VALUES_SCHEMA.names,
        )
    )


def read_failed_calls(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    """Read the requests that produced no poll record, with the failure reason in ``outcome``."""
    failed_df = _read_output_records(spark, settings.output("poll_records")).filter(
        F.col("outcome") != _USABLE_OUTCOME
    )
    return failed_df.select("response_id", "place_id", "outcome")


def poll_records_as_messages(
    spark: SparkSession, settings: StreamSettings
) -> DataFrame:
    """Stream the poll records as single-line messages for the scoring job."""
    header = F.from_json("value", "response_id long, poll_time string")
    return _stream_record_lines(spark, settings).select(
        header["response_id"].alias("message_id"),
        parse_utc_time(header["poll_time"]).alias("queued_at"),
        F.col("value").alias("payload"),
    )


def poll_records_as_polls(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    """Stream the poll records in the ``weather_polls`` schema for the downstream poll jobs."""
    fields = F.inline(F.array(F.from_json("value", _OUTPUT_SCHEMA)))
    records = _stream_record_lines(spark, settings).select(fields)
    return records.selectExpr(
        "response_id AS poll_id",
        "timestamp AS forecast_time",
        "poll_time",
        *POLL_VALUES_SCHEMA.names,
    )


def _stream_record_lines(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    return stream_reader(spark).text(
        settings.output(f"poll_records/*/outcome={_USABLE_OUTCOME}/*.json")
    )


def _read_output_records(spark: SparkSession, path: str) -> DataFrame:
    if not files.exists(spark, path):
        return empty_dataframe(spark, _OUTPUT_SCHEMA)
    return spark.read.schema(_OUTPUT_SCHEMA).json(path)
