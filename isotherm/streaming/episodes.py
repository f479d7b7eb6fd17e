"""Sessionize anomalies into hot and cold episodes per location, so each raises only one alert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.functions.clock import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    add_seconds,
    utc_date,
    window_start,
)
from isotherm.functions.stats import max_by_abs
from isotherm.operators.joins import null_safe_join
from isotherm.operators.nearest import SiteIndex
from isotherm.operators.spans import sessionize_spans
from isotherm.plans.polls.records import POSITION_COLUMNS, parse_polls
from isotherm.plans.polls.scoring import score_polls
from isotherm.schemas import BOOLEAN, TIMESTAMP, LONG, DOUBLE, STRING, build_schema
from isotherm.sources.keyed import KeyedTable
from isotherm.sources.scratch import cached
from isotherm.streaming import runtime
from isotherm.streaming.runtime import POLL_INTERVAL_SECONDS, StreamSettings

MAX_GAP_SECONDS = SECONDS_PER_HOUR

EPISODE_SCHEMA = build_schema(
    location_name=STRING,
    side=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    num_polls=LONG,
    peak_zscore=DOUBLE,
)
_SESSION_KEY = ["location_name", "side"]
_EPISODE_KEY = [*_SESSION_KEY, "started_at"]


def read_episodes(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    """Read all episodes, including ongoing ones."""
    return _exclude_merged_episodes(_table(spark, settings).read())


def start_anomaly_episodes(
    polls: DataFrame,
    cities: SiteIndex,
    settings: StreamSettings,
    interval_seconds: float = POLL_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Merge each micro-batch's anomalies into the stored episodes.

    A late poll may extend an episode backwards or merge two episodes. Episodes merged into
    another stay in the table, flagged ``is_absorbed``, so that their alerts can be retracted.
    """
    spark = polls.sparkSession
    job_name = "anomaly_episodes"
    table = _table(spark, settings)

    def upsert_episodes(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            _build_partial_episodes(score_polls(batch_df, cities, []))
        ) as partials:
            min_start_micros = partials.agg(F.unix_micros(F.min("started_at"))).first()[
                0
            ]
            if min_start_micros is not None:
                # Counts are additive, so a replayed batch must not read its own earlier writes.
                stored = _read_merge_candidates(
                    table,
                    batch_id,
                    partials,
                    F.timestamp_micros(F.lit(min_start_micros)),
                )
                table.upsert(_compute_episode_updates(partials, stored), batch_id)

    valid_polls = parse_polls(polls).dropna(
        subset=["location_name", "temperature_celsius", *POSITION_COLUMNS]
    )
    valid_polls = valid_polls.drop("forecast_time")
    dedup_store = runtime.DeduplicationStore(
        spark, settings.memory(job_name), "poll_id", "poll_time"
    )
    return runtime.for_each_deduplicated_batch(
        valid_polls,
        dedup_store,
        upsert_episodes,
        job_name,
        settings,
        interval_seconds,
        [table.compact],
    )


def _table(spark: SparkSession, settings: StreamSettings) -> KeyedTable:
    """Return the episode table, partitioned by end date so open episodes are in recent partitions."""
    schema = build_schema(EPISODE_SCHEMA, is_absorbed=BOOLEAN)
    day = utc_date(F.col("ended_at")).alias("day")
    path = settings.output("anomaly_episodes")
    return KeyedTable(
        spark, path, schema, _EPISODE_KEY, day, newest_by=["ended_at", "version"]
    )


def _exclude_merged_episodes(episodes: DataFrame) -> DataFrame:
    return episodes.filter(~F.col("is_absorbed")).select(*EPISODE_SCHEMA.names)


def _read_merge_candidates(
    table: KeyedTable, batch_id: int, partials: DataFrame, min_start: Column
) -> DataFrame:
    """Read earlier batches' episodes that could merge with partial episodes from ``min_start`` on.

    An episode's end time never decreases, so filtering on it cannot drop the latest version
    while keeping an older one.
    """
    earliest_end = add_seconds(min_start, -MAX_GAP_SECONDS)
    is_recent = (F.col("day") >= utc_date(earliest_end)) & (
        F.col("ended_at") >= earliest_end
    )
    recent_versions = table.versions_before(batch_id).filter(is_recent)
    candidates = null_safe_join(
        recent_versions,
        partials.select(*_SESSION_KEY).distinct(),
        _SESSION_KEY,
        "left_semi",
    )
    return _exclude_merged_episodes(table.newest(candidates))


def _compute_episode_updates(partials: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the merged episodes, plus tombstones for ``stored`` episodes absorbed by another."""
    merged = _merged(stored.unionByName(partials)).withColumn(
        "is_absorbed", F.lit(False)
    )
    absorbed = null_safe_join(stored, merged, _EPISODE_KEY, "left_anti").withColumn(
        "is_absorbed", F.lit(True)
    )
    return merged.unionByName(absorbed)


def _build_partial_episodes(scored_polls: DataFrame) -> DataFrame:
    """Pre-aggregate anomalies by session key and tumbling window; no group spans two episodes."""
    zscore = F.col("temperature_zscore")
    poll_time = F.col("poll_time")
    anomalies = scored_polls.filter("is_anomaly").select(
        "location_name",
        F.when(zscore > 0, "hot").otherwise("cold").alias("side"),
        poll_time.alias("started_at"),
        poll_time.alias("ended_at"),
        F.lit(1).alias("num_polls"),
        zscore.alias("peak_zscore"),
    )
    window = window_start(F.col("started_at"), MAX_GAP_SECONDS)
    return (
        anomalies.groupBy(*_SESSION_KEY, window)
        .agg(*_episode_aggregates())
        .select(*EPISODE_SCHEMA.names)
    )


def _merged(episodes: DataFrame) -> DataFrame:
    start = F.unix_micros("started_at")
    end = F.unix_micros("ended_at")
    sessions = sessionize_spans(
        episodes, _SESSION_KEY, start, end, MAX_GAP_SECONDS * MICROS_PER_SECOND
    )
    return sessions.agg(*_episode_aggregates()).select(*EPISODE_SCHEMA.names)


def _episode_aggregates() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("num_polls").alias("num_polls"),
        max_by_abs("peak_zscore").alias("peak_zscore"),
    ]
