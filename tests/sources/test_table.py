from unittest.mock import patch

import pytest

from isotherm.schemas import LONG, STRING, build_schema
from isotherm.sources.table import ParquetTable
from tests.support import assert_rows_equal, list_data_files

SCHEMA = build_schema(id=LONG, part=STRING, value=STRING)
INITIAL_ROWS = [(1, "a", "old"), (2, "a", "old"), (3, "b", "old"), (4, None, "old")]


def rows(table, *values):
    return table.spark.createDataFrame(values, SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), SCHEMA, ("part",))
    table.replace(rows(table, *INITIAL_ROWS))
    return table


def test_missing_table_reads_as_empty_with_declared_schema(spark, tmp_path):
    df = ParquetTable(spark, str(tmp_path / "absent"), SCHEMA).read()
    assert df.schema == SCHEMA and df.isEmpty()


def test_replace_overwrites_all_rows_and_preserves_special_partition_values(table):
    partition_values = [
        "007",
        "7",
        "a/b=c",
        "50%25",
        "tail ",
        "Tail ",
        'Ü, "x"',
        "_x",
        "..",
        "null",
        None,
    ]
    partition_values += [
        "x" * 300,
        "é" * 300,
        "__HIVE_DEFAULT_PARTITION__",
        "",
        "~",
        "a\x00b",
        "line\n",
    ]
    edge_case_rows = [(i, value, "new") for i, value in enumerate(partition_values)]
    table.replace(rows(table, *edge_case_rows))
    assert_rows_equal(table.read(), edge_case_rows)
    table.append_new(rows(table, *edge_case_rows), ["id"])
    assert_rows_equal(table.read(), edge_case_rows)


def test_replace_rejects_directory_with_unrelated_files(table, tmp_path):
    (tmp_path / "notes.txt").write_text("not part of any table")
    with pytest.raises(ValueError, match="notes.txt"):
        table.replace(rows(table))
    assert (tmp_path / "notes.txt").exists()


def test_append_new_skips_existing_keys(table):
    for _ in range(2):
        table.append_new(rows(table, (4, None, "again"), (5, None, "new")), ["id"])
    assert_rows_equal(table.read(), [*INITIAL_ROWS, (5, None, "new")])


def test_recover_completes_rewrite_interrupted_after_partition_deletion(
    table, tmp_path
):
    def fail_mid_overwrite(*_):
        for file in list_data_files(tmp_path / "part=a"):
            file.unlink()
        raise InterruptedError

    with patch.object(ParquetTable, "_overwrite", fail_mid_overwrite):
        with pytest.raises(InterruptedError):
            table.rewrite(table.read().filter("id = 2"))

    assert_rows_equal(table.read(), INITIAL_ROWS[1:])
    table.recover()
    assert_rows_equal(
        table.spark.read.parquet(table.path).select(*SCHEMA.names), INITIAL_ROWS[1:]
    )
    recovered_files = list_data_files(tmp_path)
    table.recover()
    assert list_data_files(tmp_path) == recovered_files


def test_failed_replace_preserves_existing_data(table):
    with pytest.raises(Exception, match="failing on purpose"):
        failing_expr = "if(id = 6, raise_error('failing on purpose'), value) AS value"
        new_df = rows(table, (5, "a", "new"), (6, "c", "new"))
        table.replace(new_df.selectExpr("id", "part", failing_expr))
    assert_rows_equal(table.read(), INITIAL_ROWS)


def test_read_returns_new_data_after_replace_is_interrupted_mid_swap(table, tmp_path):
    def fail_mid_overwrite(*_):
        for file in list_data_files(tmp_path):
            file.unlink()
        raise InterruptedError

    with patch.object(ParquetTable, "_overwrite", fail_mid_overwrite), pytest.raises(
        InterruptedError
    ):
        table.replace(rows(table, (5, "c", "new")))
    assert_rows_equal(table.read(), [(5, "c", "new")])
    table.append(rows(table, (6, "c", "later")))
    assert_rows_equal(table.read(), [(5, "c", "new"), (6, "c", "later")])
