"""Log queries over a directory of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.parsing import is_full_match
from isotherm.plans.history.queries import yearly_means
from isotherm.plans.logs import metrics, search
from isotherm.plans.logs.store import RETENTION_HOURS, LogStore
from isotherm.sources.landed import read_table
from isotherm.sources.scratch import ScratchDir


def log_retention(
    spark: SparkSession, tables_dir: str, hours: int = RETENTION_HOURS
) -> DataFrame:
    """Load all entries into a store, enforce retention and report retained and expired counts."""
    scratch = ScratchDir(spark, "logs")
    store = LogStore(spark, scratch.path("entries"))
    store.load(_read_log_lines(spark, tables_dir))
    report = store.enforce_retention(hours, discard=scratch.discard).report
    return report.drop("removed_entries", "hidden_entries")


def log_field_search(
    spark: SparkSession,
    tables_dir: str,
    user: str = "svc-wallboard",
    cities: str = "Ostrevane|Old .*",
) -> DataFrame:
    """Run the saved field searches: user, code location, city errors and untraced non-errors."""
    level = F.col("level")
    user_name = F.col("user_name")
    is_failure = level.isin("ERROR", "CRITICAL").eqNullSafe(True)
    matches_city = is_full_match(F.col("city"), cities)
    searches = {
        "user": user_name == user,
        "handler": (F.col("function") == "get_data") & (F.col("module") == "main"),
        "city_errors": (level == "ERROR") & user_name.isNotNull() & matches_city,
        "untraced": F.col("trace_id").isNull() & ~is_failure,
    }
    fields = ["function", "module", "trace_id"]
    return search.search_fields(_read_log_lines(spark, tables_dir), searches, fields)


def log_text_search(
    spark: SparkSession, tables_dir: str, city: str = "Ostrevane"
) -> DataFrame:
    """Run the saved substring and regex searches over all lines, including malformed ones."""
    line = F.col("raw_line")
    searches = {
        "city": line.contains(city) & ~line.contains("DEBUG"),
        "live": line.rlike("[Ll]ive"),
        "anomaly": line.rlike("[Aa]nomal"),
        "message": F.col("message").rlike("[Tt]empérature")
        & F.col("event_time").isNotNull(),
    }
    return search.search_text(_read_log_lines(spark, tables_dir), searches)


def log_slow_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return requests that took over one second or had a row limit above 100."""
    return search.slow_requests(_read_log_lines(spark, tables_dir))


def log_user_audit(
    spark: SparkSession, tables_dir: str, user: str | None = None
) -> DataFrame:
    """Return the formatted audit trail of one or all users for the last 24 hours."""
    return search.user_audit(_read_log_lines(spark, tables_dir), user)


def log_recent_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the query service's errors from the last hour, newest first."""
    return search.recent_errors(_read_log_lines(spark, tables_dir))


def log_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate log entries into one row per trace."""
    return search.traces(_read_log_lines(spark, tables_dir))


def log_trace_lines(
    spark: SparkSession, tables_dir: str, trace_id: str | None = None
) -> DataFrame:
    """Return the entries of one or all traces, for following a request across services."""
    return search.trace_lines(_read_log_lines(spark, tables_dir), trace_id)


def log_label_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the services, levels and users seen in the logs, for dashboard selectors."""
    return metrics.label_values(_read_log_lines(spark, tables_dir))


def log_service_volume(
    spark: SparkSession, tables_dir: str, seconds: int = 60
) -> DataFrame:
    """Count entries per service and window (one minute by default) to compare log volumes."""
    return metrics.counts_per_window(
        _read_log_lines(spark, tables_dir), ["service"], seconds
    )


def log_series_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count distinct log series per user and five-minute window."""
    return metrics.series_count(_read_log_lines(spark, tables_dir))


def log_rate_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute volume and rate per service and level over five-minute windows sliding each minute."""
    return metrics.sliding_rate(_read_log_lines(spark, tables_dir))


def log_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count entries and errors per user and hour."""
    return metrics.user_activity(_read_log_lines(spark, tables_dir))


def log_country_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the requests for each country per hour."""
    return metrics.country_requests(_read_log_lines(spark, tables_dir))


def log_error_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute error rate and ratio per service and five-minute window, flagging ratios above 5%."""
    return metrics.error_ratio(_read_log_lines(spark, tables_dir))


def log_top_errors(spark: SparkSession, tables_dir: str, limit: int = 5) -> DataFrame:
    """Return the most frequent error messages per service and hour."""
    return metrics.top_errors(_read_log_lines(spark, tables_dir), limit)


def log_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean and exact p95 request latency per service and five-minute window."""
    return metrics.latency(_read_log_lines(spark, tables_dir))


def log_latency_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate p50, p95 and p99 latency per endpoint and day."""
    return metrics.latency_estimates(_read_log_lines(spark, tables_dir))


def log_distinct_clients_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct users, client IPs and traces per day and overall."""
    return metrics.distinct_clients(_read_log_lines(spark, tables_dir))


def log_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each service's trailing 24-hour volume with the previous 24 hours, at every hour."""
    return metrics.day_over_day(_read_log_lines(spark, tables_dir))


def log_silences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find gaps longer than two minutes in which a service logged nothing."""
    return metrics.silences(_read_log_lines(spark, tables_dir))


def city_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which cities users request and which of them are missing from the history."""
    return metrics.compute_city_demand(
        _read_log_lines(spark, tables_dir), yearly_means(spark, tables_dir)
    )


def _read_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "service_logs")
