"""The history table and the job that builds it from raw readings."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.plans.history.yearly import (
    HISTORY_SCHEMA,
    yearly_means_from_totals,
    score_years,
    compute_yearly_totals,
)
from isotherm.sources.scratch import materialize
from isotherm.sources.table import ParquetTable

log = logging.getLogger(__name__)


class HistoryLoadResult(NamedTuple):
    history: DataFrame
    valid_readings: int
    invalid_readings: int


def history_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the history table, partitioned by country and sorted for lookups by city."""
    return ParquetTable(
        spark, path, HISTORY_SCHEMA, partition_by=("country",), sort_by=("city", "year")
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the history table, or return an empty DataFrame if nothing is stored at ``path``.

    A country with all its years deleted is stored as one placeholder row, which is filtered out.
    """
    return history_table(spark, path).read().filter(F.col("year").isNotNull())


def load_history(raw_readings: DataFrame, path: str) -> HistoryLoadResult:
    """Rebuild the history at ``path`` in one pass over ``raw_readings``, overwriting existing data.

    Invalid readings are dropped and counted. The returned history is read back from storage.
    """
    yearly_totals = materialize(compute_yearly_totals(raw_readings))
    total_count, valid_count = (
        n or 0
        for n in yearly_totals.agg(F.sum("row_count"), F.sum("months_count")).first()
    )
    log.info(
        "history: kept %d valid readings, dropped %d invalid ones",
        valid_count,
        total_count - valid_count,
    )
    history_table(raw_readings.sparkSession, path).replace(
        score_years(yearly_means_from_totals(yearly_totals))
    )
    return HistoryLoadResult(
        read_history(raw_readings.sparkSession, path),
        valid_count,
        total_count - valid_count,
    )
