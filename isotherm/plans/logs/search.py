"""Log search: saved searches, slow requests, audit trails, traces and recent errors."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.clock import SECONDS_PER_HOUR, SECONDS_PER_MINUTE, window_start
from isotherm.operators.ranking import ascending, with_row_number
from isotherm.plans.logs.entries import (
    QUERY_SERVICE,
    parse_log_lines,
    extract_entries,
    in_lookback_window,
    mentions_error,
    deduplicate_entries,
)

_TIME_SORT_COLUMNS = ("event_time", "entry_id")


def find_entries(
    lines: DataFrame,
    service: str | None = None,
    level: str | None = None,
    user: str | None = None,
    containing: str | None = None,
    without: str | None = None,
    matching: str | None = None,
) -> DataFrame:
    """Return the entries that match all the given filters.

    ``containing`` and ``without`` are substrings and ``matching`` is a regex. They are applied
    to the raw line first, so only lines that pass them are parsed.
    """
    line = F.col("raw_line")
    if containing:
        lines = lines.filter(line.contains(containing))
    if without:
        lines = lines.filter(~line.contains(without))
    if matching:
        lines = lines.filter(line.rlike(matching))
    matches = extract_entries(
        lines, "service", "level", "user_name", "message", "raw_line", service=service
    )
    if level:
        matches = matches.filter(F.col("level") == level)
    return matches.filter(F.col("user_name") == user) if user else matches


def search_fields(
    lines: DataFrame,
    searches: Mapping[str, Column],
    extra_fields: Sequence[str] = (),
    service: str | None = QUERY_SERVICE,
) -> DataFrame:
    """Run the named searches in a single pass, returning one row per search and matching entry.

    Conditions may reference the output columns and ``extra_fields``.
    """
    output_columns = ["entry_id", "event_time", "level", "user_name", "city", "message"]
    matches = extract_entries(
        lines, *output_columns, *extra_fields, service=service
    ).filter(_matches_any(searches))
    return matches.select(_explode_search_names(searches), *output_columns)


def search_text(lines: DataFrame, searches: Mapping[str, Column]) -> DataFrame:
    """Return one row per named search and matching line, including malformed lines.

    Conditions may reference ``raw_line``, ``event_time`` and ``message``.
    """
    matches = deduplicate_entries(
        parse_log_lines(lines, "raw_line", "message").filter(_matches_any(searches)),
        lines,
    )
    return matches.select(
        _explode_search_names(searches), "entry_id", "event_time", "raw_line"
    )


def slow_requests(
    lines: DataFrame,
    slow_ms: int = 1000,
    many_rows: int = 100,
    service: str = QUERY_SERVICE,
) -> DataFrame:
    """Return entries for requests slower than ``slow_ms`` or with a row limit above ``many_rows``."""
    output_columns = ["trace_id", "path", "user_name", "duration_ms", "row_limit"]
    requests = extract_entries(lines, *output_columns, service=service)
    flags = {
        "is_slow": (F.col("duration_ms") > slow_ms).eqNullSafe(True),
        "is_large": (F.col("row_limit") > many_rows).eqNullSafe(True),
    }
    return requests.withColumns(flags).filter(_matches_any(flags))


def user_audit(
    lines: DataFrame,
    user: str | None = None,
    hours: int = 24,
    until: datetime | None = None,
    service: str = QUERY_SERVICE,
) -> DataFrame:
    """Return the formatted audit trail of one or all users, numbered chronologically per user."""
    user_name = F.col("user_name")
    columns = ["user_name", "timestamp", "message"]
    user_entries = extract_entries(
        lines, *columns, service=service, having=["user_name"]
    )
    recent = user_entries.filter(
        in_lookback_window(hours * SECONDS_PER_HOUR, lines, until)
    )
    audit_entries = recent.filter(user_name == user) if user else recent
    audit_line = F.format_string(
        "%s - %s: %s", "timestamp", user_name, F.coalesce("message", F.lit(""))
    )
    return with_row_number(
        audit_entries, ascending(*_TIME_SORT_COLUMNS), ["user_name"]
    ).select(
        "entry_id", user_name, "row_no", "event_time", audit_line.alias("audit_line")
    )


def recent_errors(
    lines: DataFrame,
    hours: int = 1,
    until: datetime | None = None,
    service: str = QUERY_SERVICE,
) -> DataFrame:
    """Return a service's errors in the lookback window, newest first, with full exception text."""
    output_columns = [
        "event_time",
        "level",
        "message",
        "trace_id",
        "error_type",
        "exception_text",
    ]
    errors = extract_entries(
        lines.filter(mentions_error()), *output_columns, service=service
    )
    recent = errors.filter(in_lookback_window(hours * SECONDS_PER_HOUR, lines, until))
    newest_first = [F.desc(name) for name in _TIME_SORT_COLUMNS]
    return with_row_number(recent, newest_first).select(
        "entry_id", "row_no", *output_columns
    )


def traces(lines: DataFrame) -> DataFrame:
    """Aggregate entries into one row per trace, with its messages in chronological order.

    Messages are sorted per trace and minute and then concatenated, which spreads the sort for a
    skewed trace ID across many tasks. If a trace's messages would not fit in one row, use
    ``trace_lines``, which returns them as separate rows in the same order.
    """

    def sortable_struct(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.struct(*_TIME_SORT_COLUMNS, name))

    # Aggregate function and input per output column, applied first per minute and then per trace.
    agg_specs = {
        "started_at": (F.min, F.col("event_time")),
        "ended_at": (F.max, F.col("event_time")),
        "entry_count": (F.sum, F.lit(1)),
        "path": (F.min, sortable_struct("path")),
        "user_name": (F.min, sortable_struct("user_name")),
        "status_code": (F.max, sortable_struct("status_code")),
        "has_error": (F.bool_or, F.col("is_error")),
    }
    messages_by_minute = F.sort_array(F.collect_list(F.struct("minute", "messages")))[
        "messages"
    ]
    return (
        extract_entries(
            lines, "trace_id", "path", "user_name", "status_code", "is_error", "message"
        )
        .dropna(subset="trace_id")
        .groupBy(
            "trace_id",
            window_start(F.col("event_time"), SECONDS_PER_MINUTE).alias("minute"),
        )
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in agg_specs.items()
            ),
            F.sort_array(F.collect_list(sortable_struct("message")))["message"].alias(
                "messages"
            ),
        )
        .groupBy("trace_id")
        .agg(
            *(agg_func(name).alias(name) for name, (agg_func, _) in agg_specs.items()),
            F.flatten(messages_by_minute).alias("messages"),
        )
        .withColumns(
            {name: F.col(name)[name] for name in ("path", "user_name", "status_code")}
        )
    )


def trace_lines(lines: DataFrame, trace_id: str | None = None) -> DataFrame:
    """Return the entries of one or all traces across services, numbered chronologically per trace."""
    trace_id_col = F.col("trace_id")
    output_columns = ["event_time", "service", "level", "message"]
    trace_entries = extract_entries(lines, "trace_id", *output_columns).filter(
        trace_id_col == trace_id if trace_id else trace_id_col.isNotNull()
    )
    numbered = with_row_number(
        trace_entries, ascending(*_TIME_SORT_COLUMNS), ["trace_id"]
    )
    return numbered.select("entry_id", trace_id_col, "row_no", *output_columns)


def _matches_any(conditions: Mapping[str, Column]) -> Column:
    return reduce(operator.or_, conditions.values())


def _explode_search_names(searches: Mapping[str, Column]) -> Column:
    matched_names = F.array(
        *(F.when(condition, name) for name, condition in searches.items())
    )
    return F.explode(F.array_compact(matched_names)).alias("search_name")
