"""Run the batch job on a directory of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotherm.plans.batch.run import run_batch
from isotherm.sources.landed import table_path
from isotherm.sources.scratch import ScratchDir


def batch_run(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full batch job and return a summary of its outputs and their row counts."""
    result = run_batch(
        spark,
        readings_path=table_path(tables_dir, "city_temperatures"),
        output_dir=output_dir or ScratchDir(spark, "batch").root,
        responses_path=table_path(tables_dir, "forecast_responses"),
        places_path=table_path(tables_dir, "watched_places"),
    )
    return result.summary(spark)
