"""Shared settings, sinks and lifecycle helpers for streaming jobs.

Jobs keep their state in tables partitioned by day rather than in Spark's state store. Rows can
therefore arrive arbitrarily late, and each batch still reads only the partitions it touches.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from isotherm.functions.clock import utc_date
from isotherm.schemas import DATE, LONG, build_schema
from isotherm.sources.scratch import cached
from isotherm.sources.table import ParquetTable, empty_dataframe

log = logging.getLogger(__name__)

POLL_INTERVAL_SECONDS = 60
REFRESH_INTERVAL_SECONDS = 10
_CHECK_INTERVAL_SECONDS = 1

BatchHandler = Callable[[DataFrame, int], None]
MaintenanceTasks = Sequence[Callable[[int], None]]


@dataclass(frozen=True)
class StreamSettings:
    """Output locations and run options for a streaming job. Jobs may share an instance.

    ``drain`` processes all available input and then stops, instead of waiting for more.

    ``compact_every`` is the number of batches between table compactions.
    """

    output_dir: str
    checkpoint_dir: str
    drain: bool = False
    compact_every: int = 100

    def __post_init__(self) -> None:
        if not self.output_dir or not self.checkpoint_dir:
            raise ValueError("a stream needs an output folder and a checkpoint folder")
        if self.output_dir.rstrip("/") == self.checkpoint_dir.rstrip("/"):
            raise ValueError("the output folder and the checkpoint folder must differ")
        if self.compact_every < 1:
            raise ValueError("compact_every must be at least 1")

    def output(self, name: str) -> str:
        return f"{self.output_dir}/{name}"

    def memory(self, name: str) -> str:
        """Return the path of a job's internal state table."""
        return self.output(f"memory/{name}")


class IdempotentAppender:
    """Appends a stream's batches to a table exactly once.

    Only the first batch after startup can be a replay, so only that batch is deduplicated against
    the stored keys.
    """

    def __init__(self, table: ParquetTable, key: Sequence[str]):
        self._table = table
        self._key = key
        self._may_be_replay = True

    def append(self, df: DataFrame) -> None:
        if self._may_be_replay:
            self._table.append_new(df, self._key)
        else:
            self._table.append(df)
        self._may_be_replay = False


class DeduplicationStore:
    """Tracks processed rows, partitioned by the day of ``event_time``, which duplicates share.

    Stores each row's ``id_col``, the ``batch_id`` it first arrived in, and any columns in
    ``payload_schema``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        id_col: str,
        event_time: str,
        payload_schema: StructType = build_schema(),
    ):
        schema = build_schema(payload_schema, **{id_col: LONG}, batch_id=LONG, day=DATE)
        self.table = ParquetTable(spark, path, schema, ("day",), sort_by=(id_col,))
        self._key = [id_col]
        self._day = utc_date(F.col(event_time))
        self._appender = IdempotentAppender(self.table, self._key)

    def unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return rows not seen in earlier batches. Replay-safe; ``df`` must already be distinct."""
        dated_df = df.withColumn("day", self._day)
        return self.table.unstored(
            dated_df, self._key, F.col("batch_id") < batch_id
        ).drop("day")

    def record(self, df: DataFrame, batch_id: int) -> None:
        metadata_cols = {"day": self._day, "batch_id": F.lit(batch_id).cast("long")}
        self._appender.append(df.withColumns(metadata_cols))


def stream_row_id(batch_id: int) -> Column:
    """Derive an ID from ``row_no`` that is unique within the stream and stable across replays."""
    return F.col("row_no").cast("long") + batch_id * 2**32


def heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Return a stream with one row per micro-batch, for jobs that must run even without input."""
    return spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )


def for_each_batch(
    stream: DataFrame,
    handler: BatchHandler,
    job_name: str,
    settings: StreamSettings,
    interval_seconds: float,
    preprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
    upkeep: MaintenanceTasks = (),
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each non-empty micro-batch and its ID.

    Each batch is first passed through ``preprocess`` and cached. Every ``compact_every`` batches,
    empty or not, the ``upkeep`` maintenance tasks are called beforehand with the batch ID.
    """
    if interval_seconds <= 0:
        raise ValueError("the interval must be positive")
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % settings.compact_every == 0:
            for task in upkeep:
                task(batch_id)
        # The stream's session may have AQE disabled, but handlers need it to mitigate skew.
        # A union uses its left side's session, so this rebinds the batch to the original session.
        with cached(
            preprocess(empty_dataframe(spark, batch_df.schema).union(batch_df))
        ) as cached_df:
            if cached_df.count():
                handler(cached_df, batch_id)
            else:
                log.debug("%s: batch %d is empty", job_name, batch_id)

    writer = stream.writeStream.foreachBatch(process_batch)
    if settings.drain:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{interval_seconds} seconds")
    writer = writer.option(
        "checkpointLocation", f"{settings.checkpoint_dir}/{job_name}"
    )
    return writer.queryName(f"{job_name} into {settings.output_dir}").start()


def for_each_deduplicated_batch(
    stream: DataFrame,
    dedup_store: DeduplicationStore,
    handler: BatchHandler,
    job_name: str,
    settings: StreamSettings,
    interval_seconds: float,
    upkeep: MaintenanceTasks = (),
) -> StreamingQuery:
    """Like ``for_each_batch``, but deduplicate redelivered rows before calling ``handler``.

    Rows are deduplicated map-side first, so a burst of duplicates does not create a hot key.
    """

    def process_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        with cached(dedup_store.unseen(batch_df, batch_id)) as new_df:
            handler(new_df, batch_id)
            dedup_store.record(new_df, batch_id)

    upkeep = [*upkeep, lambda _: dedup_store.table.compact()]
    return for_each_batch(
        stream,
        process_new_rows,
        job_name,
        settings,
        interval_seconds,
        lambda df: df.distinct(),
        upkeep,
    )


def run_until_stopped(
    *queries: StreamingQuery, stop: threading.Event | None = None
) -> None:
    """Block until all queries terminate, one fails or ``stop`` is set, then stop them all."""
    try:
        while not all(
            [query.awaitTermination(_CHECK_INTERVAL_SECONDS) for query in queries]
        ):
            if stop and stop.is_set():
                log.info("stopping %s", ", ".join(query.name for query in queries))
                return
    finally:
        for query in queries:
            query.stop()
