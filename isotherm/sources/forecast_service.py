"""Client for calling the remote point-forecast service from the executors."""

from __future__ import annotations

import http.client
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.schemas import LANDED_TABLE_SCHEMAS
from isotherm.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Takes latitude and longitude; returns the HTTP status and body, or raises OSError.
ForecastService = Callable[[float, float], tuple[int, str | None]]

# Parameters sent with every request: surface values from the Global Forecast System.
_FORECAST_REQUEST = {
    "model": "gfs",
    "parameters": ["temp", "wind", "pressure", "rh"],
    "levels": ["surface"],
}
_RETRYABLE_STATUS_CODES = {429, 500, 502, 503, 504}


@dataclass(frozen=True)
class HttpForecastService:
    """HTTP client that POSTs JSON forecast requests to ``url``."""

    url: str
    api_key: str = field(repr=False)
    timeout_seconds: float = 10.0

    def __post_init__(self) -> None:
        if not self.url.startswith(("https://", "http://")):
            raise ValueError(f"not a web address: {self.url!r}")
        if not self.api_key:
            raise ValueError("the forecast service needs an API key")

    def __call__(self, latitude: float, longitude: float) -> tuple[int, str | None]:
        payload = {
            "lat": latitude,
            "lon": longitude,
            "key": self.api_key,
            **_FORECAST_REQUEST,
        }
        request = urllib.request.Request(
            self.url, json.dumps(payload).encode(), {"Content-Type": "application/json"}
        )
        try:
            response = urllib.request.urlopen(request, timeout=self.timeout_seconds)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace") or None


@dataclass(frozen=True)
class CallPolicy:
    """Retry, backoff and per-task concurrency settings for service calls."""

    attempts: int = 3
    first_pause_seconds: float = 0.5
    calls_in_flight: int = 8


def fetch_forecasts(
    requests_df: DataFrame, service: ForecastService, policy: CallPolicy = CallPolicy()
) -> DataFrame:
    """Fetch one response per row of ``response_id``, ``place_id``, ``latitude`` and ``longitude``.

    The result has the landed ``forecast_responses`` schema. A request that exhausts its retries
    still produces a row with its last status, which is null after a timeout or connection error.
    """

    def fetch_with_retries(
        latitude: float, longitude: float
    ) -> tuple[int, int | None, str | None]:
        for attempt in range(policy.attempts):
            if attempt:
                time.sleep(policy.first_pause_seconds * 2 ** (attempt - 1))
            try:
                status, body = service(latitude, longitude)
            except (OSError, http.client.HTTPException):
                status, body = None, None
            if status is not None and status not in _RETRYABLE_STATUS_CODES:
                break
        return time.time_ns() // 1000, status, body

    def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(policy.calls_in_flight) as pool:
            for batch in batches:
                responses = list(
                    pool.map(fetch_with_retries, batch["latitude"], batch["longitude"])
                )
                columns = ["micros", "http_status", "body"]
                responses_pdf = pd.DataFrame(
                    responses, batch.index, columns, dtype=object
                )
                yield batch[["response_id", "place_id"]].join(responses_pdf)

    response_schema = (
        "response_id long, place_id long, micros long, http_status int, body string"
    )
    return (
        requests_df.mapInPandas(fetch_batches, response_schema)
        .withColumn("fetched_at", F.timestamp_micros("micros"))
        .select(*LANDED_TABLE_SCHEMAS["forecast_responses"].names)
    )
