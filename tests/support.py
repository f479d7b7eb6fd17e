"""Helpers for building test inputs, running reference SQL and comparing results."""

from __future__ import annotations

import math
import os
import time
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from isotherm.plain_sql import build_sql_query
from isotherm.schemas import LANDED_TABLE_SCHEMAS

Result = DataFrame | pa.Table | Iterable[tuple]


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with a landed table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(LANDED_TABLE_SCHEMAS[table_name])
    )


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), LANDED_TABLE_SCHEMAS[table_name]
    )


def write_landing_file(
    tables_dir: Path, table_name: str, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Append a Parquet part file to a landed table in ``tables_dir``."""
    table_path = tables_dir / f"{table_name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows)
    )
    part_number = len(list(table_path.iterdir()))
    # Write to a hidden file first so a running stream never reads a partial file.
    temp_file = table_path / "_unfinished"
    pq.write_table(arrow_table, temp_file)
    # Streams process files in modification time order, so each file needs a distinct mtime.
    os.utime(temp_file, (time.time() + part_number,) * 2)
    temp_file.rename(table_path / f"part-{part_number:03}.parquet")


def run_reference_sql(query_name: str, tables_dir: str | Path) -> pa.Table:
    """Run the named reference SQL query in DuckDB and return its result."""
    with duckdb.connect() as connection:
        for table_name in LANDED_TABLE_SCHEMAS:
            path = Path(tables_dir, f"{table_name}.parquet")
            arrow_table = (
                pq.read_table(path)
                if path.exists()
                else make_arrow_table(table_name, [])
            )
            connection.register(table_name, arrow_table)
        return connection.sql(build_sql_query(query_name)).to_arrow_table()


def to_sorted_tuples(result: Result) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with timestamps normalized to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted((tuple(map(_to_utc, row)) for row in result), key=_sort_key)


def assert_rows_equal(actual: Result, expected: Result) -> None:
    """Assert that the rows match, ignoring order and floating-point rounding error."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    for found, wanted in zip(actual_rows, expected_rows):
        assert len(found) == len(wanted) and all(
            map(_is_close, found, wanted)
        ), f"{found} != {wanted}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan, omitting AQE's initial plan sections."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    lines, initial_plan_depth = [], math.inf
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if depth < initial_plan_depth:
            initial_plan_depth = depth if "== Initial Plan ==" in line else math.inf
            lines.append(line)
    return "\n".join(lines)


def evaluate_column_function(
    spark: SparkSession, function: Callable, data_types: str, inputs: Iterable
) -> list:
    """Evaluate a column function on each input (a single argument or a tuple of arguments)."""
    schema = ", ".join(
        f"c{i} {data_type}" for i, data_type in enumerate(data_types.split(","))
    )
    df = spark.createDataFrame(
        [x if isinstance(x, tuple) else (x,) for x in inputs], schema
    )
    result = df.select(function(*(df[name] for name in df.columns))).toArrow()
    return [_to_utc(value) for value in result[0].to_pylist()]


def list_data_files(table_path: Path) -> set[Path]:
    """Return a table's Parquet files. Spark generates new file names on every write."""
    return set(table_path.rglob("*.parquet"))


def _to_utc(value):
    if not isinstance(value, datetime):
        return value
    return (
        value.astimezone(timezone.utc)
        if value.tzinfo
        else value.replace(tzinfo=timezone.utc)
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (i, round(value, 6)) for i, value in enumerate(row) if isinstance(value, float)
    ]


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(found) is type(wanted) and found == wanted
