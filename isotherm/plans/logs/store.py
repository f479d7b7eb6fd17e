"""Log storage partitioned by date and service, with retention enforcement."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.clock import SECONDS_PER_HOUR, MICROS_PER_SECOND, utc_date
from isotherm.operators.joins import null_safe_join
from isotherm.plans.logs.entries import extract_entries
from isotherm.schemas import DATE, TIMESTAMP, LONG, STRING, build_schema
from isotherm.sources import files
from isotherm.sources.scratch import materialize
from isotherm.sources.table import ParquetTable, empty_dataframe

log = logging.getLogger(__name__)

RETENTION_HOURS = 168

STORED_ENTRY_SCHEMA = build_schema(
    entry_id=LONG,
    event_time=TIMESTAMP,
    log_date=DATE,
    service=STRING,
    level=STRING,
    message=STRING,
    trace_id=STRING,
    user_name=STRING,
    source_file=STRING,
    raw_line=STRING,
)
RETENTION_REPORT_SCHEMA = build_schema(
    log_date=DATE,
    service=STRING,
    kept_entries=LONG,
    expired_entries=LONG,
    removed_entries=LONG,
    hidden_entries=LONG,
)
_PARTITION_COLUMNS = ("log_date", "service")


class RetentionPlan(NamedTuple):
    """Retention counts per date and service, and the fully expired partition directories.

    ``expired_entries`` were visible until this run. ``removed_entries`` were physically deleted by
    it, and ``hidden_entries`` expired in this or an earlier run but are still on disk.
    """

    report: DataFrame
    expired_folders: list[str]


class LogStore:
    """A Parquet table of deduplicated log entries, partitioned by date and service."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = ParquetTable(
            spark, path, STORED_ENTRY_SCHEMA, _PARTITION_COLUMNS, sort_by=("entry_id",)
        )
        self._cutoffs = f"{path}/_retained_from"

    def read(self) -> DataFrame:
        """Read entries at or after the latest retention cutoff; empty if nothing is stored."""
        entries = self._table.read()
        cutoffs = files.names(self._spark, self._cutoffs)
        if not cutoffs:
            return entries
        cutoff = F.timestamp_micros(F.lit(max(map(int, cutoffs))))
        return entries.filter(_is_at_or_after(cutoff))

    def read_period(self, since: datetime | None, until: datetime | None) -> DataFrame:
        """Read entries between ``since`` and ``until`` inclusive, pruning partitions by date."""
        entries = (
            self.read().filter(_is_at_or_after(F.lit(since))) if since else self.read()
        )
        if until:
            entries = entries.filter(F.col("log_date") <= utc_date(F.lit(until)))
            entries = entries.filter(F.col("event_time") <= until)
        return entries

    def load(self, lines: DataFrame) -> None:
        """Overwrite the store with the entries from a backlog of raw log lines."""
        self._table.replace(extract_entries(lines, *STORED_ENTRY_SCHEMA.names))

    def add(self, new_entries: DataFrame) -> None:
        """Append entries that are not stored yet. ``new_entries`` must already be deduplicated."""
        self._table.append_new(new_entries, ["entry_id"])

    def compact(self) -> None:
        """Compact the small files created by appends."""
        self._table.compact()

    def enforce_retention(
        self,
        hours: int = RETENTION_HOURS,
        as_of: datetime | None = None,
        discard: Callable[[str], None] | None = None,
    ) -> RetentionPlan:
        """Expire entries more than ``hours`` old at ``as_of`` (default: the latest event time).

        Writing the cutoff marker atomically hides them from ``read``. Partitions for the cutoff
        date are then rewritten without them, and later partitions are untouched. Fully expired
        partition directories are passed to ``discard``, or only reported if it is not set: the
        store does not delete them itself. Every step is idempotent, so a rerun completes an
        interrupted run.
        """
        if hours < 1:
            raise ValueError(f"retention must be at least one hour, not {hours}")
        self._table.recover()
        visible = self.read()
        if visible.isEmpty():
            return RetentionPlan(
                empty_dataframe(self._spark, RETENTION_REPORT_SCHEMA), []
            )

        as_of_ts = F.lit(as_of) if as_of else F.max("event_time")
        cutoff_micros = (
            visible.select(F.unix_micros(as_of_ts)).first()[0]
            - hours * SECONDS_PER_HOUR * MICROS_PER_SECOND
        )
        cutoff = F.timestamp_micros(F.lit(cutoff_micros))
        is_expired = F.col("event_time") < cutoff
        is_candidate = F.col("log_date") <= utc_date(cutoff)
        expired_counts = materialize(
            _count_by_partition(
                visible.filter(is_candidate & is_expired), "expired_entries"
            )
        )
        files.touch(self._spark, f"{self._cutoffs}/{cutoff_micros}")

        partition_dir = F.regexp_replace("file", "/[^/]*$", "").alias("folder")
        candidates = self._table.read_with_files().filter(is_candidate)
        partition_stats = materialize(
            candidates.groupBy(*_PARTITION_COLUMNS, partition_dir).agg(
                F.bool_and(is_expired).alias("is_spent"),
                F.count_if(is_expired).alias("on_disk"),
            )
        )
        partially_expired = partition_stats.filter("on_disk > 0 AND NOT is_spent")
        if not partially_expired.isEmpty():
            self._table.rewrite(
                null_safe_join(
                    candidates.filter(~is_expired),
                    partially_expired,
                    _PARTITION_COLUMNS,
                    "left_semi",
                )
            )

        expired_dirs = [
            unquote(row.folder)
            for row in partition_stats.filter("is_spent").toLocalIterator()
        ]
        for path in expired_dirs:
            if discard:
                discard(path)
            else:
                log.warning(
                    "%s holds only expired entries; delete it to free its space", path
                )

        is_hidden = F.col("is_spent") & F.lit(discard is None)
        cleanup_counts = partition_stats.select(
            *_PARTITION_COLUMNS,
            F.when(~is_hidden, F.col("on_disk")).alias("removed_entries"),
            F.when(is_hidden, F.col("on_disk")).alias("hidden_entries"),
        )
        report = (
            _count_by_partition(self.read(), "kept_entries")
            .unionByName(expired_counts, allowMissingColumns=True)
            .unionByName(cleanup_counts, allowMissingColumns=True)
            .groupBy(*_PARTITION_COLUMNS)
            .agg(
                *(
                    F.sum(F.coalesce(name, F.lit(0))).alias(name)
                    for name in RETENTION_REPORT_SCHEMA.names[2:]
                )
            )
        )
        return RetentionPlan(report, sorted(expired_dirs))


def _is_at_or_after(timestamp: Column) -> Column:
    return (F.col("log_date") >= utc_date(timestamp)) & (
        F.col("event_time") >= timestamp
    )


def _count_by_partition(df: DataFrame, count_column: str) -> DataFrame:
    return df.groupBy(*_PARTITION_COLUMNS).agg(F.count("*").alias(count_column))
