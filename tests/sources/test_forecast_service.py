"""Tests for the forecast client. The URL, API key and responses are fake; no network calls are made."""

import io
import json
from unittest.mock import patch
from urllib.error import HTTPError

import pytest

from isotherm.sources.forecast_service import (
    CallPolicy,
    HttpForecastService,
    fetch_forecasts,
)

URL = "https://forecast.example/point"
KEY = "made-up-key"


def test_request_includes_coordinates_and_http_error_is_returned_as_response():
    service = HttpForecastService(URL, KEY)
    http_error = HTTPError(URL, 429, "slow down", {}, io.BytesIO(b"later"))
    with patch("urllib.request.urlopen", side_effect=http_error) as urlopen:
        assert service(48.5, -2.0) == (429, "later")
    payload = json.loads(urlopen.call_args.args[0].data)
    assert (payload["lat"], payload["lon"], payload["key"]) == (48.5, -2.0, KEY)
    assert urlopen.call_args.kwargs["timeout"] == 10
    assert KEY not in repr(service)


@pytest.mark.parametrize("url, key", [("file:///answers", KEY), (URL, "")])
def test_constructor_rejects_invalid_settings(url, key):
    with pytest.raises(ValueError):
        HttpForecastService(url, key)


def test_transient_failures_are_retried_and_persistent_failures_are_recorded(spark):
    statuses_by_latitude = {
        1: [200],
        2: [None, 503, 200],
        3: [None] * 3,
        4: [429] * 3,
        5: [400, 200],
    }

    def fake_service(latitude, _):
        status = statuses_by_latitude[latitude].pop(0)
        if status is None:
            raise TimeoutError
        return status, "{}"

    requests_df = spark.range(1, 6).selectExpr(
        "id AS response_id", "id AS place_id", "id * 1d AS latitude", "0d AS longitude"
    )
    responses = fetch_forecasts(
        requests_df, fake_service, CallPolicy(first_pause_seconds=0)
    ).collect()
    assert [row.http_status for row in responses] == [200, 200, None, 429, 400]
    assert all(row.fetched_at for row in responses)
