"""Strict parsers for number, date, timestamp and coordinate strings.

Spark's casts are lenient: they accept ``1d`` as a number and ``1990-7`` as a date. Each parser
therefore validates the format first and returns null on a mismatch. Numbers and dates are parsed
for every raw reading, so a fast path skips the regex for common formats that cast correctly.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"(?:\d++(?:\.\d*+)?|\.\d++)"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"T\d\d:\d\d:\d\d(?:\.\d++)?"
_MONTH_START_SUFFIXES = [f"-{month:02}-01" for month in range(1, 13)]

# Epoch milliseconds of 0001-01-01 and of the end of 9999-12-31.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the regular expression matches all of ``text``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def empty_as_null(text: Column) -> Column:
    return F.when(text != "", text)


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity leaves finite values unchanged and evaluates ``number`` only once.
    return F.nanvl(number % math.inf, F.lit(None))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign, exponent and surrounding spaces."""
    is_decimal = is_full_match(
        text, rf" *+[+-]?{_DECIMAL_PATTERN}(?:[eE][+-]?\d++)? *+"
    )
    # Besides decimals, the cast accepts only padding, a trailing letter and hex floats with a "p".
    ends_in_digit = F.lit(string.digits).contains(F.substring(text, -1, 1))
    is_fast_path = (
        (text >= "+") & ends_in_digit & ~text.contains("p") & ~text.contains("P")
    )
    return F.when(is_fast_path | is_decimal, finite(text.try_cast("double")))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    is_fast_path = (text >= "0001") & F.substring(text, 5, 7).isin(
        _MONTH_START_SUFFIXES
    )
    return F.when(
        is_fast_path | is_full_match(text, _DATE_PATTERN), text.try_cast("date")
    )


def parse_utc_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp without an offset as UTC, ignoring the session time zone."""
    return F.when(
        is_full_match(text, _TIMESTAMP_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def parse_zoned_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp that ends in ``Z`` or an offset such as ``+02:00``."""
    return F.when(
        is_full_match(text, _TIMESTAMP_PATTERN + r"(?:Z|[+-]\d\d:\d\d)"),
        text.try_cast("timestamp"),
    )


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1 to 9999."""
    return F.timestamp_millis(F.when(millis.between(*_EPOCH_MILLIS_RANGE), millis))


def parse_latitude(text: Column) -> Column:
    """Parse a latitude such as ``57.05N`` or ``23.45S`` into signed degrees."""
    return _parse_coordinate(text, positive="N", negative="S")


def parse_longitude(text: Column) -> Column:
    """Parse a longitude such as ``10.33E`` or ``46.60W`` into signed degrees."""
    return _parse_coordinate(text, positive="E", negative="W")


def _parse_coordinate(text: Column, positive: str, negative: str) -> Column:
    def parse_degrees(suffix: str) -> Column:
        return F.substring_index(text, suffix, 1).try_cast("double")

    # Subtract from zero instead of negating, so "0.00S" parses as 0.0 rather than -0.0.
    signed_degrees = F.when(text.endswith(positive), parse_degrees(positive)).otherwise(
        0.0 - parse_degrees(negative)
    )
    return F.when(
        is_full_match(text, f"{_DECIMAL_PATTERN}[{positive}{negative}]"), signed_degrees
    )
