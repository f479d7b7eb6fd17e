"""Parse raw log lines into entries: JSON objects with a valid timestamp, unique by entry_id."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.clock import utc_date, is_within_lookback
from isotherm.functions.parsing import empty_as_null, parse_zoned_time
from isotherm.operators.columns import with_columns_evaluated_once
from isotherm.operators.joins import scalar_aggregate
from isotherm.operators.json_object import with_json_object
from isotherm.schemas import LOG_LINE_SCHEMA, STRING, select_fields

QUERY_SERVICE = "query-api"

# Columns whose name differs from their source JSON field.
_COLUMN_TO_FIELD = {
    "event_time": "timestamp",
    "user_name": "user",
    "row_limit": "limit",
    "exception_text": "exception",
}


def mentions_error() -> Column:
    """Check for ``ERROR`` anywhere in the line, which also catches errors at other log levels."""
    return F.col("raw_line").contains("ERROR")


def parse_log_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Return ``entry_id``, ``event_time`` and ``columns`` for all lines, including malformed ones.

    A column can be a JSON field, ``log_date``, ``is_error`` or an existing column of ``lines``.
    Only missing columns are parsed, so those persisted in the log store need no JSON parsing.
    """
    output_columns = list(dict.fromkeys(["entry_id", "event_time", *columns]))
    derived = {"is_error": mentions_error(), "log_date": utc_date(F.col("event_time"))}
    missing = [name for name in output_columns if name not in lines.columns]
    fields = {
        name: _COLUMN_TO_FIELD.get(name, name)
        for name in missing
        if name not in derived
    }
    if fields:
        schema = select_fields(LOG_LINE_SCHEMA, fields.values())
        parsed = with_json_object(lines, "_fields", F.col("raw_line"), schema)
        lines = with_columns_evaluated_once(
            parsed, {name: _entry_column(name) for name in fields}
        )
    derived = {name: value for name, value in derived.items() if name in missing}
    return lines.withColumns(derived).select(*output_columns)


def deduplicate_entries(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Drop redelivered entries. Skips the shuffle if ``lines`` is from the deduplicated store."""
    return entries if "event_time" in lines.columns else entries.distinct()


def extract_entries(
    lines: DataFrame,
    *columns: str,
    service: str | None = None,
    having: Sequence[str] = (),
) -> DataFrame:
    """Return valid, deduplicated entries from ``parse_log_lines``, optionally for one service.

    ``having`` lists which of ``columns`` must be non-null. Most lines that lack them are
    filtered out before parsing.
    """
    for name in having:
        if name not in lines.columns:
            lines = lines.filter(_may_contain_field(_COLUMN_TO_FIELD.get(name, name)))
    if service is None:
        entries = parse_log_lines(lines, *columns)
    else:
        entries = parse_log_lines(lines, *columns, "service").filter(
            F.col("service") == service
        )
        entries = entries if "service" in columns else entries.drop("service")
    return deduplicate_entries(entries.dropna(subset=["event_time", *having]), lines)


def in_lookback_window(
    seconds: int, lines: DataFrame, until: datetime | None = None
) -> Column:
    """Check whether an entry is in the window ending at ``until`` (default: latest in ``lines``)."""
    window_end = (
        F.lit(until)
        if until
        else scalar_aggregate(parse_log_lines(lines), F.max("event_time"))
    )
    return is_within_lookback(F.col("event_time"), seconds, window_end)


def _may_contain_field(field: str) -> Column:
    """Check whether the line contains the field name, or a Unicode escape that could encode it."""
    return F.col("raw_line").contains(f'"{field}"') | F.col("raw_line").contains(r"\u")


def _entry_column(name: str) -> Column:
    field = _COLUMN_TO_FIELD.get(name, name)
    value = F.col("_fields")[field]
    if name == "event_time":
        return parse_zoned_time(value)
    return empty_as_null(value) if LOG_LINE_SCHEMA[field].dataType == STRING else value
