"""Parsing and data quality checks for the raw monthly readings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from isotherm.functions.parsing import (
    empty_as_null,
    parse_date,
    parse_latitude,
    parse_longitude,
    parse_number,
)
from isotherm.operators.columns import with_columns_evaluated_once
from isotherm.schemas import RAW_READINGS_SCHEMA
from isotherm.session import override_parallelism, estimate_task_count
from isotherm.sources.scratch import materialize

CITY_KEY = ["city", "country"]
COORDINATE_COLUMNS = ["latitude_numeric", "longitude_numeric"]
PLACE_KEY = [*CITY_KEY, *COORDINATE_COLUMNS]

REJECT_REASONS = ("missing_temperature", "bad_temperature", "bad_date")

# A reading takes about 4 bytes in Parquet and 200 in memory, so tasks are sized by rows, not bytes.
READINGS_PER_TASK = 1_000_000


def parse_readings(raw_readings: DataFrame) -> DataFrame:
    """Parse raw readings into typed columns, keeping every row; malformed values become null."""
    return _parse_measurements(_nullify_empty_strings(raw_readings)).withColumns(
        _coordinate_columns()
    )


def aggregate_by_place(
    raw_readings: DataFrame,
    periods: Sequence[str],
    aggregates: Mapping[str, Column],
    for_windows: bool = False,
) -> DataFrame:
    """Compute sums and counts of parsed readings per place and period, partitioned by place.

    ``aggregates`` may reference ``average_temperature``, ``reading_date``, ``year`` and ``month``.

    Readings are pre-aggregated on the raw place strings, so coordinates are parsed once per group
    instead of once per reading. Only these partial aggregates, one row per period and raw key,
    are then repartitioned by place. Downstream aggregations by place need no further shuffle.

    With ``for_windows``, windows over ``place_window`` avoid the shuffle instead. A task holds all
    the partial aggregates it sums or sorts, so this mode counts the readings to give each task a
    fixed share. If that requires more tasks than there are cores, the partial aggregates are
    materialized eagerly.
    """
    partial_aggregates = (
        _parse_measurements(raw_readings)
        .withColumn("month", F.month("reading_date"))
        .groupBy(*CITY_KEY, "latitude", "longitude", *periods)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    with_coordinates = with_columns_evaluated_once(
        _nullify_empty_strings(partial_aggregates, CITY_KEY), _coordinate_columns()
    )
    if for_windows:
        repartitioned = _repartition_by_place_hash(
            with_coordinates, estimate_task_count(raw_readings, READINGS_PER_TASK)
        )
        grouped = repartitioned.groupBy("place_hash", *PLACE_KEY, *periods)
    else:
        grouped = with_coordinates.repartition(*PLACE_KEY).groupBy(*PLACE_KEY, *periods)
    return grouped.agg(*(F.sum(name).alias(name) for name in aggregates))


def place_window() -> WindowSpec:
    """Return a per-place window; includes the hash as windows can't reuse partitioning on doubles."""
    return Window.partitionBy("place_hash", *PLACE_KEY)


def clean_readings(raw_readings: DataFrame) -> DataFrame:
    """Return the parsed readings that have a temperature, even if the date is null."""
    return parse_readings(raw_readings).filter(F.col("average_temperature").isNotNull())


def valid_temperature() -> Column:
    """Return a parsed reading's temperature, or null if its date is null.

    Aggregating this instead of filtering first avoids parsing each value twice during the scan.
    """
    return F.when(F.col("reading_date").isNotNull(), F.col("average_temperature"))


def rejected_readings(raw_readings: DataFrame) -> DataFrame:
    """Return the rows that fail validation, unchanged, with their ``reject_reason``."""
    return raw_readings.withColumn("reject_reason", _reject_reason()).dropna(
        subset="reject_reason"
    )


def audit_data_quality(raw_readings: DataFrame) -> DataFrame:
    """Count rejected (by reason), valid, missing-coordinate and duplicate rows per country.

    Duplicate detection keeps all of a task's distinct rows in memory. The counts are therefore
    materialized eagerly, with tasks small enough to avoid spilling.
    """
    distinct_rows = (
        _nullify_empty_strings(raw_readings)
        .groupBy(*RAW_READINGS_SCHEMA.names)
        .agg(F.count("*").alias("copies"))
        .withColumn("reason", _reject_reason())
    )
    is_valid = F.col("reason").isNull()
    is_missing_coordinates = (
        parse_latitude(F.col("latitude")).isNull()
        | parse_longitude(F.col("longitude")).isNull()
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    counts = distinct_rows.groupBy("country").agg(
        F.sum("copies").alias("total_rows"),
        *(
            count_rows_where(F.col("reason") == reason).alias(reason)
            for reason in REJECT_REASONS
        ),
        count_rows_where(is_valid).alias("valid_rows"),
        count_rows_where(is_valid & is_missing_coordinates).alias("unlocated_rows"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
    )
    with override_parallelism(
        raw_readings.sparkSession, estimate_task_count(raw_readings, READINGS_PER_TASK)
    ):
        return materialize(counts)


def _repartition_by_place_hash(df: DataFrame, num_tasks: int) -> DataFrame:
    hashed = df.withColumn("place_hash", F.xxhash64(*PLACE_KEY))
    if num_tasks > df.sparkSession.sparkContext.defaultParallelism:
        # Scans and aggregations take their task count from the session config at execution time.
        with override_parallelism(df.sparkSession, num_tasks):
            return materialize(hashed).repartition(num_tasks, "place_hash")
    # By default, Spark creates one task per core, or fewer for small inputs.
    return hashed.repartition("place_hash")


def _nullify_empty_strings(
    df: DataFrame, names: Sequence[str] = RAW_READINGS_SCHEMA.names
) -> DataFrame:
    return df.withColumns({name: empty_as_null(F.col(name)) for name in names})


def _parse_measurements(raw_readings: DataFrame) -> DataFrame:
    return (
        raw_readings.withColumn(
            "average_temperature", parse_number(F.col("average_temperature"))
        )
        .withColumn("reading_date", parse_date(F.col("dt")))
        .withColumn("year", F.year("reading_date"))
    )


def _coordinate_columns() -> dict[str, Column]:
    return {
        "latitude_numeric": parse_latitude(F.col("latitude")),
        "longitude_numeric": parse_longitude(F.col("longitude")),
    }


def _reject_reason() -> Column:
    missing_temperature, bad_temperature, bad_date = REJECT_REASONS
    temperature = F.col("average_temperature")
    return (
        F.when(empty_as_null(temperature).isNull(), missing_temperature)
        .when(parse_number(temperature).isNull(), bad_temperature)
        .when(parse_date(F.col("dt")).isNull(), bad_date)
    )
