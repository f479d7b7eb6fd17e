"""UTC dates and time windows, computed from epoch time independently of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in seconds.
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400

MICROS_PER_SECOND = 1_000_000


def window_start(instant: Column, seconds: int) -> Column:
    """Return the start of the UTC-aligned tumbling window of ``seconds`` containing ``instant``."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def utc_date(instant: Column) -> Column:
    return F.date_from_unix_date(
        (F.unix_seconds(window_start(instant, SECONDS_PER_DAY)) / SECONDS_PER_DAY).cast(
            "int"
        )
    )


def add_seconds(instant: Column, seconds: int | Column) -> Column:
    """Add a whole number of elapsed seconds to ``instant``."""
    return F.timestamp_micros(
        F.unix_micros(instant) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def is_within_lookback(instant: Column, seconds: int, end: Column) -> Column:
    """Return whether ``instant`` is between ``end - seconds`` and ``end``, inclusive."""
    return instant.between(add_seconds(end, -seconds), end)
