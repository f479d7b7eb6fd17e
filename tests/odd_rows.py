"""Small landing tables that deliberately cover edge cases.

All data is synthetic, including the users, addresses and corrupted lines.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Callable, Iterable
from datetime import timedelta

from tests.support import parse_utc

START = parse_utc("2025-04-28T00:00:00")
START_MILLIS = int(START.timestamp()) * 1000
STEP_MILLIS = 3 * 3_600_000

Place = tuple[str | None, str | None, str | None, str | None]
OSTREVANE = ("Ostrevane", "Velmoria", "32.18N", "91.65E")


def make_reading(place: Place, dt: str | None, temperature: object) -> dict:
    text = None if temperature is None else str(temperature)
    columns = dict(zip(["city", "country", "latitude", "longitude"], place))
    return {"dt": dt, "average_temperature": text, **columns}


def make_monthly_readings(
    place: Place,
    years: Iterable[int],
    temperature_fn: Callable[[int, int], object],
    months: int = 6,
) -> list[dict]:
    """Build readings for the first ``months`` months of each year."""
    return [
        make_reading(place, f"{year}-{month:02}-01", temperature_fn(year, month))
        for year in years
        for month in range(1, months + 1)
    ]


def make_revision(
    revision_id: int, hour: int, place: Place, dt: str | None, value: object
) -> dict:
    metadata = {
        "revision_id": revision_id,
        "received_at": START + timedelta(hours=hour),
    }
    return metadata | make_reading(place, dt, value)


def iso_timestamp(seconds: float) -> str:
    """Return ``START`` plus ``seconds`` as an ISO 8601 string without a time zone."""
    return (START + timedelta(seconds=seconds)).replace(tzinfo=None).isoformat()


def make_log_line(entry_id: int, seconds: float, **fields: object) -> dict:
    defaults = {
        "timestamp": iso_timestamp(seconds) + "Z",
        "level": "INFO",
        "service": "query-api",
    }
    return {
        "entry_id": entry_id,
        "source_file": "a.log",
        "raw_line": json.dumps(defaults | fields),
    }


def make_poll(
    poll_id: int, seconds: float, name: str | None, celsius: float | None, **overrides
) -> dict:
    return {
        "poll_id": poll_id,
        "forecast_time": iso_timestamp(seconds - seconds % 10_800),
        "poll_time": iso_timestamp(seconds),
        "location_name": name,
        "latitude": 32.0,
        "longitude": 91.0,
        "temperature_celsius": celsius,
        "wind_u": 3.0,
        "wind_v": -4.0,
        "pressure": 101_000.0 + poll_id,
        "humidity": 50.0,
    } | overrides


def make_forecast_body(steps: int = 12, **overrides: object) -> str:
    body = {
        "ts": [START_MILLIS + step * STEP_MILLIS for step in range(steps)],
        "temp-surface": [290.0 + step for step in range(steps)],
        "wind_u-surface": [3.0] * steps,
        "wind_v-surface": [4] * steps,
        "pressure-surface": [101_325.5] * steps,
        "rh-surface": [61.25] * steps,
    }
    return json.dumps(
        body
        | {name.replace("_surface", "-surface"): v for name, v in overrides.items()}
    )


def make_response(
    response_id: int, place_id: int, body: str | None, status: int | None = 200
) -> dict:
    fetched_at = START + timedelta(minutes=response_id // 2)
    ids = {"response_id": response_id, "place_id": place_id}
    return ids | {"fetched_at": fetched_at, "http_status": status, "body": body}


def build_tables() -> dict[str, list[dict]]:
    return {
        "city_temperatures": _readings(),
        "temperature_revisions": _build_revisions(),
        "watched_places": _places(),
        "forecast_responses": _build_responses(),
        "weather_polls": _build_polls(),
        "poll_messages": _build_messages(),
        "service_logs": _build_log_lines(),
        "query_requests": _build_requests(),
        "role_limits": [
            {"client_role": role, "max_results": max_results}
            for role, max_results in [("BASIC", 3), ("ADMIN", 1000), ("BARRED", 0)]
        ],
    }


def _readings() -> list[dict]:
    rng = random.Random(1)
    places = [
        OSTREVANE,
        ("Ostrevane", "Velmoria", "32.180N", "091.65E"),
        ("Ostrevane", "Velmoria", "34.00N", "96.00E"),
        ("Ostrevane", "velmoria", "12.00S", "179.90W"),
        ("ostrevane", "007", "12.00S", "179.90E"),
        ('Old "Fort", 50%', "A/B=C %41 ", "60.00N", "5.00W"),
        ("～ÉORA", "Ünland", "60.00S", "0.00W"),
        ("\U0001f30d Port", "Ünland", "0.00S", "180.00E"),
        ("Twin", "Velmoria", "30.00S", "20.00E"),
        ("Twin B", "Velmoria", "30.00S", "20.00E"),
        ("Nowhere", "Velmoria", "12.5", "3.0e"),
        ("Nowhere", "Velmoria", None, ""),
        ("Beyond", "Velmoria", "95.00N", "200.00E"),
        (None, "Velmoria", "75.00S", "10.00E"),
        ("", "Velmoria", "75.00S", "10.00E"),
        ("Stateless", None, "45.00N", "10.00E"),
    ]
    rows = []
    for place_index, place in enumerate(places):

        def generate_temperature(
            year: int, month: int, slope: float = (place_index - 5) / 200
        ) -> float:
            anomaly = {1990: -7, 1991: -7, 2010: 8, 2011: 9}.get(year, 0)
            return round(
                12 + month / 2 + slope * (year - 1980) + anomaly + rng.gauss(0, 1), 3
            )

        rows += make_monthly_readings(
            place, range(1980, 2013), generate_temperature, months=12
        )
    rows = [row for row in rows if rng.random() > 0.1]

    rows += make_monthly_readings(
        ("Flat", "Velmoria", "5.00N", "5.00E"), range(1975, 2010), lambda y, m: 0.1
    )
    rows += make_monthly_readings(
        ("Once", "Velmoria", "6.00N", "6.00E"), [2000], lambda y, m: m
    )
    rows += make_monthly_readings(
        ("Short", "Brief", "7.00N", "7.00E"), [2020], lambda y, m: m, months=5
    )
    for text in [
        None,
        "",
        "n/a",
        "NaN",
        "Infinity",
        "1e999",
        "12,5",
        "1d",
        "0x10",
        " +1.5E1 ",
    ]:
        rows.append(make_reading(OSTREVANE, "2000-02-01", text))
    for dt in [
        None,
        "",
        "2001-02-29",
        "2000-02-29",
        "2000-2-01",
        "2000-02",
        "2000-02-01T00:00:00",
    ]:
        rows.append(make_reading(OSTREVANE, dt, 14))
    return rows + rows[:20]


def _build_revisions() -> list[dict]:
    single_year_place = ("Once", "Velmoria", "6.0N", "6.0E")
    partial_year_place = ("Short", "Brief", "7.00N", "7.00E")
    return [
        make_revision(1, 5, OSTREVANE, "2000-02-01", 30),
        make_revision(2, 1, OSTREVANE, "2000-02-15", 40),
        make_revision(3, 2, OSTREVANE, "2001-03-01", 1),
        make_revision(4, 2, OSTREVANE, "2001-03-01", 2),
        make_revision(5, 2, OSTREVANE, "2001-13-01", 99),
        make_revision(6, 2, single_year_place, "2000-01-01", "n/a"),
        make_revision(7, 2, partial_year_place, "2020-06-01", 6),
        make_revision(8, 2, ("Stateless", "", "45.00N", "10.00E"), "1999-01-01", -20),
        make_revision(9, 2, ("Nowhere", "Velmoria", "north", None), "1999-01-01", None),
    ]


def _places() -> list[dict]:
    places = [
        ("Port Quillon", 32.0, 91.0),
        ("Port Quillon", -30.0, 21.0),
        ("Airport", 0.0, -179.95),
        (None, 0.0001, -2.0),
        ("Pole", 90.0, 0.0),
        ("Level", 5.0, 5.0),
        ("No latitude", None, 3.0),
        ("Not a number", math.nan, 3.0),
        ("Off the globe", 97.0, 400.0),
        ("Unanswered", 1.0, 1.0),
    ]
    columns = ["place_id", "place_name", "lat", "lon"]
    return [
        dict(zip(columns, (place_id, *place)))
        for place_id, place in enumerate(places, 1)
    ]


def _build_responses() -> list[dict]:
    valid_body = make_forecast_body()
    responses = [
        (1, valid_body, 200),
        (1, make_forecast_body(temp_surface=[None, "warm", 280]), 200),
        (1, make_forecast_body(temp_surface=[330.5]), 200),
        (1, valid_body, 500),
        (1, None, None),
        (1, valid_body[:-9], 200),
        (1, valid_body + " and more", 200),
        (1, f"[{valid_body}]", 200),
        (1, "<html>Bad gateway</html>", 200),
        (1, make_forecast_body(steps=0), 200),
        (1, make_forecast_body(ts=[None, START_MILLIS]), 200),
        (1, make_forecast_body(ts=[str(START_MILLIS)]), 200),
        (
            2,
            make_forecast_body(
                wind_u_surface=[0], wind_v_surface=[0.0], temp_surface=[250]
            ),
            200,
        ),
        (
            3,
            make_forecast_body(wind_u_surface=[], rh_surface="damp", extra={"ts": 1}),
            200,
        ),
        (4, json.dumps({"ts": [START_MILLIS]}), 200),
        *((place_id, valid_body, 200) for place_id in (5, 6, 7, 8, 9, 99)),
    ]
    return [
        make_response(response_id, *response)
        for response_id, response in enumerate(responses, 1)
    ]


def _build_polls() -> list[dict]:
    hour = 3600
    rows = [
        make_poll(i, i * 1800, "Port Quillon", 15 + i % 7 * 0.371) for i in range(60)
    ]
    rows += [
        make_poll(100, 1 * hour, "Port Hot", 45.0),
        make_poll(101, 2 * hour, "Port Hot", 47.0),
        make_poll(102, 2.5 * hour, "Port Hot", -20.0),
        make_poll(103, 3 * hour + 0.000001, "Port Hot", 46.0),
        make_poll(104, 5 * hour, "Port Hot", 44.0),
        make_poll(105, 4 * hour, "Port Hot", 48.0),
        make_poll(106, 5.5 * hour, "Airport", 10.0, latitude=5.0, longitude=5.0),
        make_poll(
            107,
            5.5 * hour,
            "Airport",
            None,
            latitude=-75.0,
            longitude=10.0,
            wind_u=None,
        ),
        make_poll(108, 20 * hour, None, 50.0),
        make_poll(109, 20 * hour, "Port Adrift", 50.0, latitude=None),
        make_poll(
            110,
            20 * hour,
            "port small",
            math.nan,
            pressure=math.inf,
            forecast_time="soon",
        ),
        make_poll(111, 99 * hour, "Port Untimed", 1.0, poll_time="2025-02-30T00:00:00"),
        make_poll(
            112, 99 * hour, "Port Untimed", 1.0, poll_time=iso_timestamp(0) + "Z"
        ),
        make_poll(113, 99 * hour, "Port Untimed", 1.0, poll_time=None),
    ]
    return rows + rows[58:64]


def _build_messages() -> list[dict]:
    def make_line(**fields: object) -> str:
        record = make_poll(0, 7200.25, "Pôrt Quillon", 15.0) | fields
        return json.dumps({"timestamp": record.pop("forecast_time"), **record})

    payloads = [
        "\n".join(
            [
                make_line(),
                make_line(),
                "",
                " \t",
                make_line(temperature_celsius=60),
                make_line()[:-5],
            ]
        ),
        "\n".join(
            [
                make_line(latitude="32"),
                make_line(location_name=7),
                make_line(poll_time="noon", wind_u=[1]),
            ]
        ),
        "\n".join(
            [
                make_line(latitude=5, longitude=5),
                make_line(latitude=45.0, longitude=10.0),
                "{}",
            ]
        ),
        "\r\n".join(
            [
                make_line(latitude=60, longitude=-5, temperature_celsius=-40),
                "null",
                "[{}]",
            ]
        ),
        make_line() + make_line(),
        "poller restarted",
        "",
        None,
    ]
    rows = [
        {
            "message_id": message_id,
            "queued_at": START + timedelta(hours=message_id),
            "payload": payload,
        }
        for message_id, payload in enumerate(payloads, 1)
    ]
    return rows + rows[:2]


def _build_log_lines() -> list[dict]:
    day, latest_seconds = 86_400, 9.5 * 86_400
    request = {"client_ip": "192.0.2.1", "path": "/data", "message": "Request"}
    lookup = {
        "user": "svc-wallboard",
        "function": "get_data",
        "module": "main",
        "limit": 101,
    }
    events = [
        (0, {"trace_id": "a", **request}),
        (0, {"trace_id": "a", "city": "Ostrevane", "country": "Velmoria", **lookup}),
        (
            60,
            {"trace_id": "a", "status_code": 200, "duration_ms": 1000, "path": "/data"},
        ),
        (30, {"trace_id": "a", **request}),
        (60.000001, {"trace_id": "a", "error_type": "Timeout", "duration_ms": 1000.5}),
        (180.000001, {"trace_id": "b", **request}),
        (179, {"trace_id": "b", "status_code": 500, "duration_ms": "n/a"}),
        (
            300,
            {
                "trace_id": "",
                "user": "",
                "level": None,
                "message": "Température élevée",
            },
        ),
        (300, {"user": "Ada", "city": "ostrevane", "limit": "5", "status_code": "200"}),
        (
            301,
            {
                "user": "ada",
                "city": "Old Town",
                "limit": 5,
                "level": "ERROR",
                "line": 7,
            },
        ),
        (
            302,
            {
                "user": 7,
                "city": "Bold Town",
                "level": "ERROR",
                "message": {"nested": "live"},
            },
        ),
        (
            303,
            {
                "service": None,
                "level": "CRITICAL",
                "message": "Anomaly",
                "duration_ms": 3,
            },
        ),
        (
            304,
            {
                "service": "Query-API",
                "message": "no ERROR here",
                "duration_ms": math.nan,
            },
        ),
        (305, {"service": "a/b 100%", "level": "DEBUG", "message": "Ostrevane"}),
        (
            0,
            {
                "timestamp": "2025-04-29T01:30:00+02:00",
                "user": "Ada",
                "message": "offset",
            },
        ),
        (
            0,
            {
                "timestamp": "2025-04-28T00:00:00",
                "message": "température without a zone",
            },
        ),
        (0, {"timestamp": "2025-04-31T00:00:00Z"}),
        (0, {"timestamp": 1_745_798_400}),
        (latest_seconds - 7 * day - 0.000001, {}),
        (latest_seconds - 7 * day, {}),
        (latest_seconds - 7 * day - 5, {"service": "batch-etl"}),
        (latest_seconds - day, {"user": "Ada"}),
        (
            latest_seconds - 3600,
            {"user": "Ada", "level": "ERROR", "exception": "line\n" * 8000},
        ),
        (latest_seconds - 3600, {"user": "Ada", "message": "ERROR again"}),
        (latest_seconds, {"service": "poll-stream"}),
        *((day + i / 2, {"duration_ms": i % 17, "path": "/stats"}) for i in range(101)),
        *(
            (day + i, {"level": "ERROR", "message": f"failure {i % 7}"})
            for i in range(600, 610)
        ),
        *((2 * day + i, {"level": "INFO" if i else "ERROR"}) for i in range(20)),
    ]
    rows = [
        make_log_line(entry_id, seconds, **fields)
        for entry_id, (seconds, fields) in enumerate(events)
    ]
    valid_line = rows[1]["raw_line"]
    escaped_line = valid_line.replace("country", r"\u0063ountry").replace(
        "query-api", r"query\u002dapi"
    )
    for text in [
        escaped_line,
        "",
        "Live reload ERROR",
        valid_line[:-1],
        valid_line + "}",
        f"[{valid_line}]",
        "null",
    ]:
        rows.append({"entry_id": len(rows), "source_file": "b.log", "raw_line": text})
    return rows + rows[:5] + rows[-2:]


def _build_requests() -> list[dict]:
    requests = [
        ("ADMIN", "/data", "Ostrevane", None, None),
        ("BASIC", "/data", "Ostrevane", None, 1000),
        ("admin", "/data", None, None, 60),
        (None, "/data", "", None, 2),
        ("BARRED", "/data", "Ostrevane", None, 5),
        ("ADMIN", "/data", "Ostrevan", None, 5),
        ("ADMIN", "/data", "Ostrevane", None, 0),
        ("ADMIN", "/data", "Ostrevane", None, 1001),
        *(
            ("ADMIN", "/search", None, text, None)
            for text in ["OST", "éor", "0%", ".*", "o", None]
        ),
        ("ADMIN", "/search", None, "tw", 1),
        ("ADMIN", "/search", None, "tw", 201),
        ("BASIC", "/stats", None, None, None),
        ("ADMIN", "/stats", "Ostrevane", None, None),
        ("ADMIN", "/elsewhere", None, None, None),
    ]
    columns = ["client_role", "endpoint", "city", "search_text", "row_limit"]
    return [
        {"request_id": request_id, "requested_at": START, **dict(zip(columns, request))}
        for request_id, request in enumerate(requests)
    ]
