"""SparkSession setup and the configuration that the jobs rely on."""

from __future__ import annotations

import math
import sys
import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from weakref import WeakKeyDictionary

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Settings for sessions created by this package.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each aggregation and sort in each task first zeroes a memory page, by default up to 64 MB.
    "spark.buffer.pageSize": "4m",
    # The default INT96 timestamps have no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Performance settings that never affect results and can be set on a running session.
RUNTIME_SETTINGS = {
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Readings compress to a few bytes per row, so even small files are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": str(512 * 1024),
    # Avoid the sort-based fallback for sketch aggregations with a few hundred groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Opening one file per country costs more than the data size suggests, so keep it parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(128 * 1024),
}

_CONF_OVERRIDE_LOCKS: WeakKeyDictionary[SparkSession, threading.RLock] = (
    WeakKeyDictionary()
)


def build_session(
    app_name: str = "isotherm",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return apply_runtime_defaults(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``RUNTIME_SETTINGS`` without overriding explicitly configured values."""
    # Run partition discovery with one task per core instead of one per directory.
    discovery_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_parallelism(spark)
        )
    }
    for name, value in (RUNTIME_SETTINGS | discovery_settings).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count: one per core, but at least the shuffle partitions on a cluster.

    With dynamic allocation, a cluster has very few cores when a job starts.
    """
    num_cores = spark.sparkContext.defaultParallelism
    if is_local_mode(spark):
        return num_cores
    return max(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def estimate_task_count(df: DataFrame, rows_per_task: int) -> int:
    """Return the task count needed to process ``df`` at ``rows_per_task``, at least one per core.

    Triggers an eager count, which reads no column data for a Parquet table.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, math.ceil(df.count() / rows_per_task))


def override_parallelism(
    spark: SparkSession, num_tasks: int
) -> AbstractContextManager[None]:
    """Run the scans and shuffles in a ``with`` block with roughly ``num_tasks`` tasks or more."""
    num_partitions = max(num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    settings = {
        "spark.sql.files.minPartitionNum": str(num_tasks),
        "spark.sql.shuffle.partitions": str(num_partitions),
        # AQE coalesces partitions by compressed size, which is a fraction of their in-memory size.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    }
    return overridden(spark, settings)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block, under a per-session lock."""
    with _CONF_OVERRIDE_LOCKS.setdefault(spark, threading.RLock()):
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's helpers by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
