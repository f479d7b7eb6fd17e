"""Log metrics for dashboards and alerts: counts, rates, latencies and logging gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    seconds_between,
    add_seconds,
    window_start,
)
from isotherm.operators.joins import scalar_aggregate
from isotherm.operators.ranking import ascending, exact_quantile, top_per_group
from isotherm.plans.logs.entries import (
    QUERY_SERVICE,
    parse_log_lines,
    extract_entries,
    mentions_error,
)
from isotherm.sources.scratch import materialize

WINDOW_SECONDS = 5 * SECONDS_PER_MINUTE
ERROR_RATIO_LIMIT = 0.05
SILENCE_LIMIT_SECONDS = 2 * SECONDS_PER_MINUTE

# Quantile rank error is at most 0.1% of the rows; distinct count error is typically 0.8%.
_QUANTILE_ACCURACY = 1000
_DISTINCT_SKETCH_BITS = 14


def label_values(lines: DataFrame, user_service: str = QUERY_SERVICE) -> DataFrame:
    """Count entries per service, level and user label; users come from ``user_service`` only."""
    labels = F.create_map(
        F.lit("service"),
        "service",
        F.lit("level"),
        "level",
        F.lit("user"),
        F.when(F.col("service") == user_service, F.col("user_name")),
    )
    return (
        extract_entries(lines, "service", "level", "user_name")
        .select(F.explode(labels).alias("label_name", "label_value"))
        .dropna()
        .groupBy("label_name", "label_value")
        .agg(_entry_count())
    )


def counts_per_window(
    lines: DataFrame,
    labels: Sequence[str] = (),
    seconds: int = WINDOW_SECONDS,
    service: str | None = None,
    matching: str | None = None,
) -> DataFrame:
    """Count entries per tumbling window, grouped by the fields in ``labels``.

    If ``matching`` is set, only entries whose message contains a match for that regex are counted.
    """
    if matching is None:
        entries = extract_entries(lines, *labels, service=service)
    else:
        entries = extract_entries(lines, *labels, "message", service=service)
        entries = entries.filter(F.col("message").rlike(matching))
    return entries.groupBy(*labels, _window_start(seconds)).agg(_entry_count())


def series_count(lines: DataFrame, service: str = QUERY_SERVICE) -> DataFrame:
    """Count distinct combinations of level and code location per window and user."""
    series_columns = ["level", "logger", "module", "function", "line"]
    return (
        extract_entries(lines, "user_name", *series_columns, service=service)
        .groupBy(_window_start(), "user_name")
        .agg(
            F.count_distinct(F.struct(*series_columns)).alias("series_count"),
            _entry_count(),
        )
    )


def sliding_rate(
    lines: DataFrame, minutes: int = 5, matching: str | None = None
) -> DataFrame:
    """Compute volume and rate per service and level over a sliding window with a one-minute step.

    Entries are pre-aggregated per minute, so only the counts are exploded into the windows.
    """
    per_minute = counts_per_window(
        lines, ["service", "level"], SECONDS_PER_MINUTE, matching=matching
    )
    start = add_seconds(
        F.col("window_start"), -F.col("minutes_back") * SECONDS_PER_MINUTE
    ).alias("window_start")
    count = F.col("entry_count")
    return (
        per_minute.withColumn(
            "minutes_back", F.explode(F.sequence(F.lit(0), F.lit(minutes - 1)))
        )
        .groupBy("service", "level", start)
        .agg(F.sum(count).alias("entry_count"))
        .withColumns(
            {
                "per_second": count / (minutes * SECONDS_PER_MINUTE),
                "per_minute": count / minutes,
                "service_count": F.sum(count).over(
                    Window.partitionBy("service", "window_start")
                ),
            }
        )
    )


def user_activity(lines: DataFrame, service: str = QUERY_SERVICE) -> DataFrame:
    """Count entries and errors per user and hour."""
    return (
        extract_entries(
            lines, "user_name", "is_error", service=service, having=["user_name"]
        )
        .groupBy("user_name", _hour_start())
        .agg(*_error_aggregates(SECONDS_PER_HOUR))
    )


def country_requests(lines: DataFrame, service: str = QUERY_SERVICE) -> DataFrame:
    """Count the requests for each country per hour."""
    requests = extract_entries(lines, "country", service=service, having=["country"])
    return requests.groupBy("country", _hour_start()).agg(_entry_count())


def error_ratio(lines: DataFrame, limit: float = ERROR_RATIO_LIMIT) -> DataFrame:
    """Compute the error rate and ratio per service and window, flagging ratios above ``limit``."""
    ratio = F.col("error_count") / F.col("entry_count")
    return (
        extract_entries(lines, "service", "is_error")
        .groupBy("service", _window_start())
        .agg(*_error_aggregates(WINDOW_SECONDS))
        .withColumns({"error_ratio": ratio, "is_alert": ratio > limit})
    )


def top_errors(lines: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most frequent error messages per service and hour."""
    counts = (
        extract_entries(lines.filter(mentions_error()), "service", "message")
        .groupBy("service", _hour_start(), "message")
        .agg(F.count("*").alias("error_count"))
    )
    sort_order = [F.desc("error_count"), *ascending("message")]
    ranked = top_per_group(counts, ["service", "hour_start"], sort_order, limit)
    return ranked.select("service", "hour_start", "row_no", "message", "error_count")


def latency(lines: DataFrame) -> DataFrame:
    """Compute the mean and exact p95 request latency per service and window."""
    requests = extract_entries(
        lines, "service", "duration_ms", having=["duration_ms"]
    ).select("*", _window_start())
    latency_stats = exact_quantile(
        requests, ["service", "window_start"], "duration_ms", "entry_id", 0.95
    )
    return latency_stats.toDF(
        "service", "window_start", "call_count", "avg_ms", "p95_ms"
    )


def latency_estimates(lines: DataFrame, service: str = QUERY_SERVICE) -> DataFrame:
    """Compute approximate p50, p95 and p99 latency per endpoint and day."""
    probabilities = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    quantiles = F.percentile_approx(
        "duration_ms", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        extract_entries(
            lines,
            "path",
            "log_date",
            "duration_ms",
            service=service,
            having=["duration_ms"],
        )
        .groupBy("path", "log_date")
        .agg(
            F.count("*").alias("call_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
        )
    )


def distinct_clients(lines: DataFrame, service: str = QUERY_SERVICE) -> DataFrame:
    """Estimate distinct users, client IPs and traces per day; a null date marks the grand total.

    The total is computed by merging the daily HLL sketches, so the entries are scanned only once.
    """
    metric_columns = {
        "num_users": "user_name",
        "num_client_ips": "client_ip",
        "num_traces": "trace_id",
    }
    sketches = [
        F.hll_sketch_agg(column, _DISTINCT_SKETCH_BITS).alias(name)
        for name, column in metric_columns.items()
    ]
    entries = extract_entries(
        lines, "log_date", *metric_columns.values(), service=service
    )
    daily = entries.groupBy("log_date").agg(_entry_count(), *sketches)
    return (
        daily.withColumn("log_date", F.explode(F.array("log_date", F.lit(None))))
        .groupBy("log_date")
        .agg(
            F.sum("entry_count").alias("entry_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in metric_columns
            ),
        )
    )


def day_over_day(lines: DataFrame) -> DataFrame:
    """Compare each service's trailing 24-hour volume with the previous 24 hours, at every hour."""
    hourly = materialize(counts_per_window(lines, ["service"], SECONDS_PER_HOUR))
    hour = F.col("window_start")
    age_hours = F.col("age")
    count = F.col("entry_count")
    max_as_of = add_seconds(scalar_aggregate(hourly, F.max(hour)), SECONDS_PER_HOUR)
    return (
        hourly.withColumn("age", F.explode(F.sequence(F.lit(1), F.lit(48))))
        .withColumn("as_of", add_seconds(hour, age_hours * SECONDS_PER_HOUR))
        .filter(F.col("as_of") <= max_as_of)
        .groupBy("service", "as_of")
        .agg(
            F.sum(F.when(age_hours <= 24, count).otherwise(0)).alias("today_count"),
            F.sum(F.when(age_hours > 24, count).otherwise(0)).alias("yesterday_count"),
        )
        .withColumn("change_ratio", F.try_divide("today_count", "yesterday_count"))
    )


def silences(lines: DataFrame, seconds: int = SILENCE_LIMIT_SECONDS) -> DataFrame:
    """Find gaps longer than ``seconds`` in which a service logged nothing.

    Such a gap cannot fit inside a tumbling window of that length, so only each window's first and
    last event times are needed. The sort then scales with the time range, not the log volume.
    """
    active_windows = (
        parse_log_lines(lines, "service")
        .dropna()
        .groupBy("service", _window_start(seconds))
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("silent_from"),
        )
    )
    # Referencing both columns keeps the two plan branches identical, so they share one scan.
    max_event_time = scalar_aggregate(
        active_windows, F.greatest(F.max("first_seen"), F.max("silent_from"))
    )
    next_seen = F.lead("first_seen").over(
        Window.partitionBy("service").orderBy("first_seen")
    )
    gap_seconds = seconds_between(F.col("silent_from"), F.col("silent_until"))
    return (
        active_windows.withColumn("next_seen", next_seen)
        .withColumn("silent_until", F.coalesce("next_seen", max_event_time))
        .filter(gap_seconds > seconds)
        .select(
            "service",
            "silent_from",
            "silent_until",
            gap_seconds.alias("silent_seconds"),
            F.col("next_seen").isNull().alias("is_open"),
        )
    )


def compute_city_demand(
    lines: DataFrame, yearly: DataFrame, service: str = QUERY_SERVICE
) -> DataFrame:
    """Count lookups and users per requested city and join each city's history coverage."""
    lookup_columns = ["city", "row_limit"]
    lookup_counts = (
        extract_entries(
            lines, *lookup_columns, "user_name", service=service, having=lookup_columns
        )
        .groupBy("city")
        .agg(
            F.count("*").alias("lookups"),
            F.count_distinct("user_name").alias("num_users"),
        )
    )
    history_coverage = yearly.groupBy("city").agg(
        F.count("*").alias("history_rows"), F.max("year").alias("last_year")
    )
    demand = lookup_counts.join(history_coverage, "city", "left").fillna(
        {"history_rows": 0}
    )
    return demand.withColumn("is_known", F.col("history_rows") > 0)


def _window_start(seconds: int = WINDOW_SECONDS) -> Column:
    return window_start(F.col("event_time"), seconds).alias("window_start")


def _hour_start() -> Column:
    return window_start(F.col("event_time"), SECONDS_PER_HOUR).alias("hour_start")


def _entry_count() -> Column:
    return F.count("*").alias("entry_count")


def _error_aggregates(seconds: int) -> list[Column]:
    error_count = F.count_if("is_error")
    rate = (error_count / seconds).alias("errors_per_second")
    return [_entry_count(), error_count.alias("error_count"), rate]
