"""Run the log pipeline once: ingest new lines, enforce retention and report throughput."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.clock import SECONDS_PER_MINUTE, window_start
from isotherm.operators.joins import null_safe_join
from isotherm.plans.logs.metrics import counts_per_window
from isotherm.plans.logs.store import RETENTION_HOURS
from isotherm.sources.landed import stream_table
from isotherm.sources.log_files import line_no
from isotherm.sources.table import ParquetTable
from isotherm.streaming import logs
from isotherm.streaming.runtime import StreamSettings, run_until_stopped


def ship_logs(
    spark: SparkSession,
    log_files: str,
    settings: StreamSettings,
    pattern: str,
    retention_hours: int = RETENTION_HOURS,
    discard: Callable[[str], None] | None = None,
) -> DataFrame:
    """Ingest lines appended since the last run and expire entries older than ``retention_hours``.

    Entries whose message matches ``pattern`` are counted per service and minute, and the counts are
    written to the ``throughput`` table. Returns the stored entries joined to those counts. See
    ``LogStore.enforce_retention`` for ``discard``.
    """
    settings = replace(settings, drain=True)
    run_until_stopped(logs.start_log_landing(spark, log_files, settings))
    lines = stream_table(spark, settings.output_dir, "service_logs")
    run_until_stopped(logs.start_log_ingest(lines, settings))
    store = logs.log_store(spark, settings)
    store.enforce_retention(retention_hours, discard=discard)

    counts = counts_per_window(
        store.read(), ["service"], SECONDS_PER_MINUTE, matching=pattern
    )
    throughput = ParquetTable(spark, settings.output("throughput"), counts.schema)
    throughput.replace(counts)
    entries = store.read().withColumn(
        "window_start", window_start(F.col("event_time"), SECONDS_PER_MINUTE)
    )
    return null_safe_join(
        entries, throughput.read(), ["service", "window_start"]
    ).select(
        "source_file",
        line_no(F.col("entry_id")).alias("line_no"),
        "event_time",
        "service",
        "level",
        "message",
        "raw_line",
        F.coalesce("entry_count", F.lit(0)).alias("requests_in_minute"),
    )
