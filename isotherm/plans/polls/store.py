"""Read, compact and query the poll history table written by the streaming job."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.operators.joins import null_safe_join
from isotherm.plans.polls import serving
from isotherm.plans.polls.scoring import SCORED_POLL_SCHEMA
from isotherm.schemas import INT, LONG, build_schema
from isotherm.sources.scratch import materialize
from isotherm.sources.table import ParquetTable

RECORD_ID_SCHEMA = build_schema(message_id=LONG, line_no=INT)

_PARTITION_COLUMNS = ("country", "poll_date")
_DATE_PARTITION_PATTERN = re.compile(r"/poll_date=(\d{4}-\d\d-\d\d)/")


def poll_history(spark: SparkSession, path: str) -> ParquetTable:
    return ParquetTable(
        spark,
        path,
        build_schema(RECORD_ID_SCHEMA, SCORED_POLL_SCHEMA),
        _PARTITION_COLUMNS,
    )


def read_poll_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the scored records, or return an empty DataFrame if ``path`` has no data."""
    return poll_history(spark, path).read()


def compact_closed_days(history: ParquetTable) -> None:
    """Compact small files for every date but the latest. Late records can still be appended."""
    history.compact(_is_closed_day(history.read_with_files()))


def compact_and_report(history: ParquetTable) -> DataFrame:
    """Compact the closed days and return post-compaction statistics per country and date."""
    file_count = F.count_distinct("file")
    before_df = (
        history.read_with_files()
        .groupBy(*_PARTITION_COLUMNS)
        .agg(file_count.alias("files_before"))
    )
    before_df = materialize(before_df)
    compact_closed_days(history)
    stored = history.read_with_files()
    after_df = stored.groupBy(
        *_PARTITION_COLUMNS, _is_closed_day(stored).alias("is_closed")
    ).agg(
        F.count("*").alias("num_rows"),
        F.count_distinct("message_id").alias("num_messages"),
        F.count_if("is_anomaly").alias("num_anomalies"),
        F.avg("temperature").alias("avg_temperature"),
        file_count.alias("files_after"),
    )
    joined_df = null_safe_join(after_df, before_df, _PARTITION_COLUMNS)
    return joined_df.select(*after_df.columns[:-1], "files_before", "files_after")


def newest_records(
    stored: DataFrame, text: str | None = None, limit: int = 100
) -> DataFrame:
    """Return the latest records, optionally filtered to location names containing ``text``.

    The scan starts at the latest date partition and widens only until it finds ``limit`` rows.
    """
    partition_dates = _list_partition_dates(stored)
    num_days = 1
    while num_days < len(partition_dates):
        recent_df = stored.filter(F.col("poll_date") >= partition_dates[-num_days])
        latest_df = serving.get_latest_polls(
            recent_df, text, limit, RECORD_ID_SCHEMA.names
        )
        if latest_df.count() == limit:
            return latest_df
        num_days *= 4
    return serving.get_latest_polls(stored, text, limit, RECORD_ID_SCHEMA.names)


def trends(
    stored: DataFrame,
    location: str | None = None,
    hours: int = 24,
    until: datetime | None = None,
) -> DataFrame:
    """Aggregate temperature, wind and pressure for one or each location over the last ``hours``."""
    return serving.compute_trends(
        _prune_to_period(stored, hours, until),
        location,
        hours,
        until,
        RECORD_ID_SCHEMA.names,
    )


def series(
    stored: DataFrame,
    location: str | None = None,
    hours: int = 24,
    until: datetime | None = None,
) -> DataFrame:
    """Return the time series for one or each location over the last ``hours``."""
    return serving.build_time_series(
        _prune_to_period(stored, hours, until),
        location,
        hours,
        until,
        RECORD_ID_SCHEMA.names,
    )


def _prune_to_period(
    stored: DataFrame, hours: int, until: datetime | None
) -> DataFrame:
    """Prune to the date partitions that can overlap the lookback window."""
    end_dates = (
        [until.astimezone(timezone.utc).date()]
        if until
        else _list_partition_dates(stored)
    )
    if end_dates:
        start_date = end_dates[-1] - timedelta(days=(hours + 23) // 24)
        stored = stored.filter(F.col("poll_date").between(start_date, end_dates[-1]))
    return stored.withColumnRenamed("temperature", "temperature_celsius")


def _list_partition_dates(stored: DataFrame) -> list[date]:
    """List partition dates in ascending order, parsed from paths to avoid opening any files."""
    dates = {
        day
        for path in stored.inputFiles()
        for day in _DATE_PARTITION_PATTERN.findall(path)
    }
    return sorted(map(date.fromisoformat, dates))


def _is_closed_day(stored: DataFrame) -> Column:
    return ~F.col("poll_date").isin(_list_partition_dates(stored)[-1:]).eqNullSafe(True)
