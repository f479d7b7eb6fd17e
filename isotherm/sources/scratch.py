"""Intermediate results persisted to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from isotherm.session import is_local_mode, overridden
from isotherm.sources import files

SHARED_DIR_SETTING = "spark.checkpoint.dir"

_STAGING_SETTINGS = {
    # A query's shuffle files are no longer needed once its result is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Limit off-heap memory use: each Arrow batch sent to Python is held in several copies.
    "spark.sql.execution.arrow.maxBytesPerBatch": "15m",
}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and is then given a temporary folder.
    """
    configured_dir = (
        spark.conf.get(SHARED_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local_mode(spark):
        raise ValueError(
            f"set {SHARED_DIR_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="isotherm-")
    spark.conf.set(SHARED_DIR_SETTING, temp_dir)
    return temp_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so that later steps do not recompute it."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class ScratchDir:
    """A unique scratch directory owned by one run, under the shared directory by default."""

    def __init__(self, spark: SparkSession, prefix: str, parent_dir: str | None = None):
        self._spark = spark
        self.root = f"{parent_dir or get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def stage(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to the Parquet table ``name`` and read it back to truncate the lineage.

        Unlike a checkpoint, the table has a known size and supports column pruning.
        """
        with overridden(rows.sparkSession, _STAGING_SETTINGS):
            rows.write.parquet(self.path(name), compression="zstd")
        return self._spark.read.schema(rows.schema).parquet(self.path(name))

    def conclude(self, rows: DataFrame) -> DataFrame:
        """Stage the run's final result and delete its intermediate tables."""
        intermediate_names = files.names(self._spark, self.root)
        result = self.stage("result", rows)
        for name in intermediate_names:
            self.discard(self.path(name))
        return result

    def discard(self, path: str) -> None:
        """Recursively delete ``path``. Raise ``ValueError`` if it is outside this directory."""
        fs, root = files.resolve_hadoop_path(self._spark, self.root)
        target = fs.makeQualified(files.resolve_hadoop_path(self._spark, path)[1])
        if not f"{target.toString()}/".startswith(
            fs.makeQualified(root).toString() + "/"
        ):
            raise ValueError(f"{path} was not made by this run")
        fs.delete(target, True)
