"""Raise an alert when a service stops logging, and clear it when logging resumes.

The job stores each service's activity spans and derives silences from the gaps between them. Alerts
invalidated by late-arriving lines are retracted, so the remaining notices depend only on which
lines have arrived, not on arrival order or batch boundaries.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.functions.clock import (
    MICROS_PER_SECOND,
    add_seconds,
    utc_date,
    window_start,
)
from isotherm.operators.joins import null_safe_join
from isotherm.plans.logs.entries import parse_log_lines
from isotherm.plans.logs.metrics import SILENCE_LIMIT_SECONDS
from isotherm.schemas import DATE, BOOLEAN, TIMESTAMP, STRING, build_schema
from isotherm.sources import files
from isotherm.sources.keyed import KeyedTable
from isotherm.sources.scratch import cached
from isotherm.sources.table import ParquetTable
from isotherm.streaming import runtime
from isotherm.streaming.runtime import REFRESH_INTERVAL_SECONDS, StreamSettings

RAISED, CLEARED = "raised", "cleared"

_SILENCE_KEY = ["service", "silent_from"]
_SILENCE_SCHEMA = build_schema(
    service=STRING, silent_from=TIMESTAMP, raised_at=TIMESTAMP, cleared_at=TIMESTAMP
)

# A service's first and last event time in a tumbling window too short to contain a full silence.
_ACTIVITY_SPAN_SCHEMA = build_schema(
    service=STRING, first=TIMESTAMP, last=TIMESTAMP, day=DATE
)


def silences_table(spark: SparkSession, settings: StreamSettings) -> KeyedTable:
    """Return the alert history table. ``is_standing`` is false if late data retracted an alert."""
    schema = build_schema(_SILENCE_SCHEMA, is_standing=BOOLEAN)
    day = utc_date(F.col("silent_from")).alias("day")
    return KeyedTable(spark, settings.output("silences"), schema, _SILENCE_KEY, day)


def read_silence_notices(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    """Return the raised notice and, if present, the cleared notice for each unretracted alert."""
    notice_times = F.create_map(
        F.lit(RAISED), "raised_at", F.lit(CLEARED), "cleared_at"
    )
    valid_alerts = silences_table(spark, settings).read().filter("is_standing")
    notices = valid_alerts.select(
        "service",
        F.explode(notice_times).alias("notice", "noticed_at"),
        _SILENCE_KEY[1],
    )
    return notices.dropna(subset="noticed_at")


def start_silence_alert(
    lines: DataFrame,
    settings: StreamSettings,
    interval_seconds: float = REFRESH_INTERVAL_SECONDS,
    limit_seconds: int = SILENCE_LIMIT_SECONDS,
) -> StreamingQuery:
    """Raise an alert when a service is silent for over ``limit_seconds``; clear it on recovery.

    Live runs use wall-clock time as the current time, so alerts fire even if all services stop at
    once. When draining a backlog, the latest event time is used instead.
    """
    spark = lines.sparkSession
    limit_micros = limit_seconds * MICROS_PER_SECOND
    activity = ParquetTable(
        spark, settings.memory("activity"), _ACTIVITY_SPAN_SCHEMA, ("day",)
    )
    table = silences_table(spark, settings)
    checked_until_path = settings.memory("silences_checked_until")

    def aggregate_spans(batch_df: DataFrame) -> DataFrame:
        windows = batch_df.groupBy(
            "service", window_start(F.col("event_time"), limit_seconds)
        )
        spans = windows.agg(
            F.min("event_time").alias("first"), F.max("event_time").alias("last")
        )
        return spans.select(
            "service", "first", "last", utc_date(F.col("first")).alias("day")
        )

    def update_alerts(spans: DataFrame, batch_id: int) -> None:
        time_bounds = spans.agg(
            F.unix_micros(F.min("first")), F.unix_micros(F.max("last"))
        ).first()
        checked_until = files.read_text_file(spark, checked_until_path) or None
        known_micros = [
            int(micros)
            for micros in (*time_bounds, checked_until)
            if micros is not None
        ]
        now_micros = max(known_micros) if settings.drain else time.time_ns() // 1000
        if time_bounds[0] is not None:
            activity.append(spans.dropna())
        # Nothing before this window can change, except for silences that extend past its start.
        since_micros = (
            min([now_micros, *known_micros]) // limit_micros - 2
        ) * limit_micros
        updates = _compute_silence_updates(
            activity.read(), table.read(), since_micros, now_micros, limit_seconds
        )
        with cached(updates):
            if updates.count():
                table.upsert(updates, batch_id)
        files.write_text_file(spark, checked_until_path, str(now_micros))

    events = parse_log_lines(lines, "service").dropna().drop("entry_id")
    if not settings.drain:
        events = events.unionByName(
            runtime.heartbeat_stream(spark).select(), allowMissingColumns=True
        )
    maintenance_tasks = [table.compact, lambda _: activity.compact()]
    return runtime.for_each_batch(
        events,
        update_alerts,
        "silence_alert",
        settings,
        interval_seconds,
        aggregate_spans,
        maintenance_tasks,
    )


def _compute_silence_updates(
    activity: DataFrame,
    stored_silences: DataFrame,
    since_micros: int,
    now_micros: int,
    limit_seconds: int,
) -> DataFrame:
    """Return new, updated and retracted silences between two times in epoch microseconds."""
    since = F.timestamp_micros(F.lit(since_micros))
    now = F.timestamp_micros(F.lit(now_micros))
    overlaps_range = F.col("cleared_at").isNull() | (F.col("cleared_at") >= since)
    existing = stored_silences.filter(F.col("is_standing") & overlaps_range).select(
        *_SILENCE_SCHEMA.names
    )
    recent_activity = activity.filter(
        (F.col("day") >= utc_date(since)) & F.col("first").between(since, now)
    )
    spans = recent_activity.drop("day").union(
        existing.select("service", "silent_from", "silent_from")
    )
    service_window = Window.partitionBy("service").orderBy("first", "last")
    gaps = spans.select(
        "service",
        F.max("last").over(service_window).alias("silent_from"),
        add_seconds(F.max("last").over(service_window), limit_seconds).alias(
            "raised_at"
        ),
        F.lead("first").over(service_window).alias("cleared_at"),
    )
    recomputed = gaps.filter(F.coalesce("cleared_at", now) > F.col("raised_at"))
    retracted = null_safe_join(
        existing, recomputed, _SILENCE_KEY, "left_anti"
    ).withColumn("is_standing", F.lit(False))
    return (
        recomputed.subtract(existing)
        .withColumn("is_standing", F.lit(True))
        .union(retracted)
    )
