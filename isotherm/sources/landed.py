"""Access the landed input tables at ``<tables_dir>/<name>.parquet``, each a file or directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from isotherm.schemas import LANDED_TABLE_SCHEMAS
from isotherm.session import get_parallelism
from isotherm.sources import files
from isotherm.sources.table import ParquetTable, empty_dataframe

log = logging.getLogger(__name__)

# Maximum input bytes per task in a micro-batch, so a backlog is processed in bounded batches.
_BATCH_BYTES_PER_TASK = 128 * 1024 * 1024


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, tables_dir: str, name: str, missing_ok: bool = False
) -> DataFrame:
    """Read a landed table with its declared schema. If ``missing_ok``, a missing table is empty."""
    path = table_path(tables_dir, name)
    if missing_ok and not files.exists(spark, path):
        log.warning("nothing has landed at %s", path)
        return empty_dataframe(spark, LANDED_TABLE_SCHEMAS[name])
    return read_landed(spark, path, name)


def read_landed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet from any ``path`` using the schema of the landed table ``name``."""
    return spark.read.schema(LANDED_TABLE_SCHEMAS[name]).parquet(path)


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a landed table as a stream that picks up files as they arrive."""
    # The file source requires a directory or glob; the braces turn even a single file into a glob.
    pattern = table_path(tables_dir, f"{{{name}}}")
    return (
        stream_reader(spark, files_per_batch)
        .schema(LANDED_TABLE_SCHEMAS[name])
        .parquet(pattern)
    )


def stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a file stream reader with a bounded micro-batch size."""
    reader = spark.readStream
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger", get_parallelism(spark) * _BATCH_BYTES_PER_TASK
    )


def landing_table(spark: SparkSession, tables_dir: str, name: str) -> ParquetTable:
    """Return a landed table as a ``ParquetTable``, for jobs that append to it."""
    return ParquetTable(spark, table_path(tables_dir, name), LANDED_TABLE_SCHEMAS[name])
