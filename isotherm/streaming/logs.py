"""Streaming jobs that land, ingest and aggregate log lines, and raise alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.functions.clock import (
    SECONDS_PER_MINUTE,
    add_seconds,
    utc_date,
    window_start,
)
from isotherm.operators.joins import null_safe_join
from isotherm.plans.logs.entries import parse_log_lines
from isotherm.plans.logs.metrics import ERROR_RATIO_LIMIT, WINDOW_SECONDS
from isotherm.plans.logs.store import STORED_ENTRY_SCHEMA, LogStore
from isotherm.schemas import (
    BOOLEAN,
    TIMESTAMP,
    LANDED_TABLE_SCHEMAS,
    LONG,
    DOUBLE,
    STRING,
    build_schema,
)
from isotherm.sources.keyed import KeyedTable
from isotherm.sources.landed import landing_table
from isotherm.sources.log_files import LogFiles
from isotherm.sources.scratch import cached
from isotherm.sources.table import ParquetTable
from isotherm.streaming import runtime
from isotherm.streaming.runtime import REFRESH_INTERVAL_SECONDS, StreamSettings

ENTRIES_PER_MINUTE_LIMIT = 100

_LEVEL_COUNT_SCHEMA = build_schema(
    service=STRING, level=STRING, window_start=TIMESTAMP, entry_count=LONG
)
_ALERT_SCHEMA = build_schema(
    alert_rule=STRING, service=STRING, window_start=TIMESTAMP, observed=DOUBLE
)
_ALERT_KEY = ["alert_rule", "service", "window_start"]

# Per-minute counts are stored as columns, so one row per service and window serves all alert rules.
_MINUTE_COLUMNS = [
    f"minute_{offset}" for offset in range(WINDOW_SECONDS // SECONDS_PER_MINUTE)
]
_WINDOW_KEY = ["service", "window_start"]
_WINDOW_COUNTS_SCHEMA = build_schema(
    service=STRING,
    window_start=TIMESTAMP,
    **dict.fromkeys(
        ["entry_count", "error_count", "critical_count", *_MINUTE_COLUMNS], LONG
    ),
)


def log_store(spark: SparkSession, settings: StreamSettings) -> LogStore:
    return LogStore(spark, settings.output("log_entries"))


def unreadable_lines_table(
    spark: SparkSession, settings: StreamSettings
) -> ParquetTable:
    return ParquetTable(
        spark, settings.output("unreadable_lines"), LANDED_TABLE_SCHEMAS["service_logs"]
    )


def level_counts_table(spark: SparkSession, settings: StreamSettings) -> KeyedTable:
    key = ["service", "level", "window_start"]
    return KeyedTable(
        spark, settings.output("level_counts"), _LEVEL_COUNT_SCHEMA, key, _day()
    )


def alerts_table(spark: SparkSession, settings: StreamSettings) -> KeyedTable:
    schema = build_schema(_ALERT_SCHEMA, is_firing=BOOLEAN)
    return KeyedTable(spark, settings.output("log_alerts"), schema, _ALERT_KEY, _day())


def read_alerts(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    """Read the alerts that are firing based on all entries received so far."""
    return (
        alerts_table(spark, settings)
        .read()
        .filter("is_firing")
        .select(*_ALERT_SCHEMA.names)
    )


def start_log_landing(
    spark: SparkSession,
    log_files: str,
    settings: StreamSettings,
    interval_seconds: float = REFRESH_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Tail the files in a directory or glob pattern into the ``service_logs`` landing table.

    Acts as a log shipper and assigns each line its ``entry_id``. Files may still be growing.
    Reading resumes from each file's last offset, including after a restart.
    """
    table = landing_table(spark, settings.output_dir, "service_logs")
    appender = runtime.IdempotentAppender(table, ["entry_id"])
    tailer = LogFiles(spark, log_files, settings.memory("log_files"))

    def append_new_lines(_: DataFrame, batch_id: int) -> None:
        tailer.read_on(appender.append, batch_id)

    maintenance = [tailer.progress.compact]
    return runtime.for_each_batch(
        runtime.heartbeat_stream(spark),
        append_new_lines,
        "log_landing",
        settings,
        interval_seconds,
        upkeep=maintenance,
    )


def start_log_ingest(
    lines: DataFrame,
    settings: StreamSettings,
    interval_seconds: float = REFRESH_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Append parsed entries to the log store and quarantine malformed lines.

    Redelivered and replayed lines are deduplicated against the IDs stored for the same day, so
    the job is stateless and accepts arbitrarily late data.
    """
    store = log_store(lines.sparkSession, settings)
    quarantine_table = unreadable_lines_table(lines.sparkSession, settings)

    def write_entries(batch_df: DataFrame, _: int) -> None:
        store.add(batch_df.dropna(subset="event_time"))
        malformed_df = batch_df.filter(F.col("event_time").isNull())
        if not malformed_df.isEmpty():
            quarantine_table.append_new(malformed_df, ["entry_id"])

    def deduplicate_and_parse(batch_df: DataFrame) -> DataFrame:
        """Deduplicate before parsing to keep the parsed fields out of the shuffle."""
        return parse_log_lines(batch_df.distinct(), *STORED_ENTRY_SCHEMA.names)

    raw_lines = lines.select(
        *(name for name in STORED_ENTRY_SCHEMA.names if name in lines.columns)
    )
    maintenance = [lambda _: store.compact()]
    return runtime.for_each_batch(
        raw_lines,
        write_entries,
        "log_ingest",
        settings,
        interval_seconds,
        deduplicate_and_parse,
        maintenance,
    )


def start_log_levels(
    lines: DataFrame,
    settings: StreamSettings,
    interval_seconds: float = REFRESH_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Maintain the number of entries per service, level and five-minute window."""
    table = level_counts_table(lines.sparkSession, settings)

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.groupBy("service", "level", _window_start()).agg(
            F.count("*").alias("entry_count")
        )
        table.upsert(table.totals_with(counts, batch_id), batch_id)

    entries = parse_log_lines(lines, "service", "level")
    return _start_entry_stream(
        entries,
        upsert_counts,
        "log_levels",
        settings,
        interval_seconds,
        [table.compact],
    )


def start_log_alerts(
    lines: DataFrame,
    settings: StreamSettings,
    interval_seconds: float = REFRESH_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Alert on high error ratios, critical entries and traffic spikes.

    Alerts are keyed by rule, service and window, so none is raised twice. An alert cleared by
    late entries stays in the table with ``is_firing`` set to false.
    """
    spark = lines.sparkSession
    table = alerts_table(spark, settings)
    totals_table = KeyedTable(
        spark,
        settings.memory("alert_counts"),
        _WINDOW_COUNTS_SCHEMA,
        _WINDOW_KEY,
        _day(),
    )
    minute = F.floor(
        F.pmod(F.unix_seconds("event_time"), F.lit(WINDOW_SECONDS)) / SECONDS_PER_MINUTE
    )

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.groupBy("service", _window_start()).agg(
            F.count("*").alias("entry_count"),
            F.count_if("is_error").alias("error_count"),
            F.count_if(F.col("level") == "CRITICAL").alias("critical_count"),
            *(
                F.count_if(minute == offset).alias(name)
                for offset, name in enumerate(_MINUTE_COLUMNS)
            ),
        )
        with cached(totals_table.totals_with(counts, batch_id)) as window_totals:
            checks = window_totals.select("service", F.inline(_alert_rule_checks()))
            not_firing = checks.filter(~F.col("is_firing"))
            cleared_alerts = null_safe_join(
                not_firing, table.before(batch_id, not_firing), _ALERT_KEY, "left_semi"
            )
            table.upsert(
                checks.filter("is_firing").unionByName(cleared_alerts), batch_id
            )
            totals_table.upsert(window_totals, batch_id)

    entries = parse_log_lines(lines, "service", "level", "is_error")
    maintenance = [table.compact, totals_table.compact]
    return _start_entry_stream(
        entries, update_alerts, "log_alerts", settings, interval_seconds, maintenance
    )


def _start_entry_stream(
    entries: DataFrame,
    handler: runtime.BatchHandler,
    job_name: str,
    settings: StreamSettings,
    interval_seconds: float,
    maintenance: runtime.MaintenanceTasks,
) -> StreamingQuery:
    dedup_store = runtime.DeduplicationStore(
        entries.sparkSession, settings.memory(job_name), "entry_id", "event_time"
    )
    return runtime.for_each_deduplicated_batch(
        entries.dropna(subset="event_time"),
        dedup_store,
        handler,
        job_name,
        settings,
        interval_seconds,
        maintenance,
    )


def _window_start() -> Column:
    return window_start(F.col("event_time"), WINDOW_SECONDS).alias("window_start")


def _day() -> Column:
    return utc_date(F.col("window_start")).alias("day")


def _alert_rule_checks() -> Column:
    def build_check(
        rule: str, observed: Column, threshold: float, minute_offset: int = 0
    ) -> Column:
        return F.struct(
            F.lit(rule).alias("alert_rule"),
            add_seconds(
                F.col("window_start"), minute_offset * SECONDS_PER_MINUTE
            ).alias("window_start"),
            observed.cast("double").alias("observed"),
            (observed > threshold).alias("is_firing"),
        )

    return F.array(
        build_check(
            "error_ratio",
            F.col("error_count") / F.col("entry_count"),
            ERROR_RATIO_LIMIT,
        ),
        build_check("critical", F.col("critical_count"), 0),
        *(
            build_check(
                "traffic", F.col(name), ENTRIES_PER_MINUTE_LIMIT, minute_offset=offset
            )
            for offset, name in enumerate(_MINUTE_COLUMNS)
        ),
    )
