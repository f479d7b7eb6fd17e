"""Batch entry point: build the history and its reports, then the snapshot and its reports."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.plans.current import forecasts, serving
from isotherm.plans.current.snapshot import refresh_snapshot
from isotherm.plans.history import reports, trends
from isotherm.plans.history.store import load_history
from isotherm.sources.landed import read_landed
from isotherm.sources.readings import read_readings
from isotherm.sources.table import ParquetTable

log = logging.getLogger(__name__)

Report = Callable[[DataFrame], DataFrame]

HISTORY_REPORTS: Mapping[str, Report] = {
    "history_profile": reports.history_profile,
    "anomaly_distribution": reports.anomaly_distribution,
    "extreme_years_top": reports.extreme_years,
    "warming_by_band": trends.warming_by_band,
    "trend_extremes_top": trends.trend_extremes,
    "hemisphere_stats": reports.hemisphere_stats,
    "hemisphere_anomalies": reports.hemisphere_anomalies,
    "hemisphere_warming": trends.hemisphere_warming,
}
SNAPSHOT_REPORTS: Mapping[str, Report] = {
    "current_by_band": serving.by_band,
    "current_by_hemisphere": serving.by_hemisphere,
}


class BatchOutput(NamedTuple):
    output_name: str
    stage: str
    row_count: int
    path: str


@dataclass
class BatchResult:
    """The outputs written by a run and the current-weather stage's exception, if it failed."""

    deliveries: list[BatchOutput] = field(default_factory=list)
    current_failure: Exception | None = None

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row per output with its name, stage and row count."""
        rows = [
            F.struct(F.lit(name), F.lit(stage), F.lit(count).cast("long"))
            for name, stage, count, _ in self.deliveries
        ]
        return (
            spark.range(1)
            .select(F.inline(F.array(*rows)))
            .toDF(*BatchOutput._fields[:3])
        )


def run_batch(
    spark: SparkSession,
    readings_path: str,
    output_dir: str,
    responses_path: str | None = None,
    places_path: str | None = None,
    with_current: bool = True,
    multi_line: bool = False,
) -> BatchResult:
    """Write ``history``, ``snapshot`` and ``reports/<name>`` under ``output_dir``.

    The readings (CSV or Parquet) are scanned once; downstream steps use the stored history.
    Each output is overwritten, so an interrupted run can safely be rerun. A failure in the
    current-weather stage is logged and returned, and does not affect the history outputs.
    """
    if with_current and not (responses_path and places_path):
        raise ValueError(
            "the current-weather part needs the forecast responses and the places"
        )

    history_path = f"{output_dir}/history"
    snapshot_path = f"{output_dir}/snapshot"
    history = load_history(
        read_readings(spark, readings_path, multi_line), history_path
    ).history
    result = BatchResult(
        [BatchOutput("history_etl", "history", history.count(), history_path)]
    )
    result.deliveries += _write_reports(history, HISTORY_REPORTS, "history", output_dir)
    if not with_current:
        return result

    try:
        steps = forecasts.parse_first_forecast_steps(
            read_landed(spark, responses_path, "forecast_responses"),
            read_landed(spark, places_path, "watched_places"),
        )
        snapshot = refresh_snapshot(steps, history, snapshot_path)
        snapshot_output = BatchOutput(
            "current_snapshot_etl", "current", snapshot.count(), snapshot_path
        )
        result.deliveries.append(snapshot_output)
        result.deliveries += _write_reports(
            snapshot, SNAPSHOT_REPORTS, "current", output_dir
        )
    except Exception as exc:
        log.exception("the current-weather part failed; the history is complete")
        result.current_failure = exc
    return result


def _write_reports(
    source: DataFrame,
    report_builders: Mapping[str, Report],
    stage: str,
    output_dir: str,
) -> list[BatchOutput]:
    """Write reports concurrently, since their final stages are too small to saturate a cluster."""
    spark = source.sparkSession

    def write_report(name: str) -> BatchOutput:
        report_df = report_builders[name](source)
        table = ParquetTable(spark, f"{output_dir}/reports/{name}", report_df.schema)
        table.replace(report_df)
        return BatchOutput(name, stage, table.read().count(), table.path)

    with ThreadPoolExecutor(len(report_builders)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_report), name)
            for name in report_builders
        ]
        return [future.result() for future in futures]
