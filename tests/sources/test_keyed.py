import pytest
from pyspark.sql import functions as F

from isotherm.schemas import LONG, STRING, build_schema
from isotherm.sources.keyed import KeyedTable
from tests.support import assert_rows_equal, list_data_files

SCHEMA = build_schema(id=LONG, value=STRING)
FIRST_BATCH = [(1, "old"), (2, "old"), (3, "old"), (None, "old")]
SECOND_BATCH = [(1, "new"), (5, "new"), (None, "new")]
CURRENT_ROWS = [*SECOND_BATCH, (2, "old"), (3, "old")]


@pytest.fixture
def table(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["id"], (F.col("id") % 2).alias("part")
    )
    table.upsert(spark.createDataFrame(FIRST_BATCH, SCHEMA), 0)
    return table


def test_upsert_is_idempotent_and_preserves_existing_files(spark, table, tmp_path):
    files_before = list_data_files(tmp_path)
    for _ in range(2):
        table.upsert(spark.createDataFrame(SECOND_BATCH, SCHEMA), 1)
    assert_rows_equal(table.read(), CURRENT_ROWS)
    assert_rows_equal(table.newest(table.versions_before(1)), FIRST_BATCH)
    assert files_before < list_data_files(tmp_path)


def test_compaction_drops_superseded_rows_and_skips_unaffected_partitions(
    spark, table, tmp_path
):
    table.upsert(spark.createDataFrame(SECOND_BATCH, SCHEMA), 1)
    unaffected_files = list_data_files(tmp_path / "part=0")
    table.compact(2)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).select(*SCHEMA.names), CURRENT_ROWS
    )
    files_after = list_data_files(tmp_path)
    assert unaffected_files and unaffected_files <= files_after

    table.compact(3)
    assert list_data_files(tmp_path) == files_after
