"""Tests for recovery from executor loss: failed tasks, lost cached blocks and lost shuffle files."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from isotherm.operators.nearest import PLANAR, SiteIndex
from isotherm.operators.nearest.index import BROADCAST_BYTES_CONFIG_KEY
from isotherm.operators.ranking import ascending, with_row_number
from isotherm.session import overridden
from isotherm.sources.table import ParquetTable
from tests.support import assert_rows_equal


def lose_executor_storage(spark):
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))


def test_write_task_retry_does_not_duplicate_rows(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("failing on purpose")

    df = spark.range(100, numPartitions=2)
    table = ParquetTable(spark, str(tmp_path), df.schema)
    table.replace(df.mapInArrow(fail_first_attempt, df.schema))
    assert_rows_equal(table.read(), df)


def test_row_numbers_are_stable_after_executor_loss(spark):
    numbered_df = with_row_number(
        spark.range(500).select((F.col("id") * 7 % 500).alias("id")), ascending("id")
    )
    numbered_df.collect()
    lose_executor_storage(spark)
    assert sorted(numbered_df.collect()) == [(i, i + 1) for i in range(500)]


@pytest.mark.parametrize("broadcast_bytes", [100_000, 0])
def test_site_index_survives_executor_loss(spark, broadcast_bytes):
    sites_df = spark.range(100).selectExpr("id", "id / 2 AS lat", "0d AS lon")
    with overridden(spark, {BROADCAST_BYTES_CONFIG_KEY: str(broadcast_bytes)}):
        index = SiteIndex(sites_df, ["lat", "lon"], PLANAR, ["id"])
    lose_executor_storage(spark)
    assert index.attach(sites_df, ["lat", "lon"]).filter("id = site.id").count() == 100
