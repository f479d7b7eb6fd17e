"""Readers for the raw monthly readings delivered by suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.schemas import RAW_READINGS_SCHEMA, STRING, build_schema
from isotherm.sources.landed import read_landed

_OPTIONAL_COLUMNS = {"average_temperature_uncertainty"}
_CORRUPT_RECORD_COLUMN = "_malformed_row"


def read_readings(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Load readings from Parquet if ``path`` ends in ``.parquet``, and from CSV otherwise."""
    if path.rstrip("/").endswith(".parquet"):
        return read_landed(spark, path, "city_temperatures")
    return read_readings_csv(spark, path, multi_line)


def read_readings_csv(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read a CSV with a header row, loading all columns as strings and empty fields as null.

    Header matching ignores case and underscores, so ``AverageTemperature`` maps to
    ``average_temperature``. Extra columns pass through. Set ``multi_line`` only if quoted
    fields may contain line breaks, since it makes the files non-splittable.

    A row with too few or too many fields may have misaligned values, so its temperature is set
    to null, which marks it as invalid.
    """
    options = {
        "header": True,
        "escape": '"',
        "multiLine": multi_line,
        "enforceSchema": False,
    }
    schema = build_schema(
        spark.read.options(**options).csv(path).schema,
        **{_CORRUPT_RECORD_COLUMN: STRING},
    )
    # Disable column pruning: Spark only validates a row's field count when it parses every field.
    validation_options = {
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        "columnPruning": False,
    }
    df = spark.read.options(**options, **validation_options).csv(path, schema)
    canonical_names = {
        _normalize_header(name): name for name in RAW_READINGS_SCHEMA.names
    }
    df = df.toDF(
        *(
            canonical_names.get(_normalize_header(header), header)
            for header in df.columns
        )
    )
    missing_columns = set(RAW_READINGS_SCHEMA.names) - set(df.columns)
    if missing_columns - _OPTIONAL_COLUMNS:
        raise ValueError(
            f"{path} lacks the columns {sorted(missing_columns - _OPTIONAL_COLUMNS)}"
        )
    validated_temperature = F.when(
        F.col(_CORRUPT_RECORD_COLUMN).isNull(), F.col("average_temperature")
    )
    df = df.withColumn("average_temperature", validated_temperature).drop(
        _CORRUPT_RECORD_COLUMN
    )
    return df.select(
        "*", *(F.lit(None).cast("string").alias(name) for name in missing_columns)
    )


def _normalize_header(header: str) -> str:
    return header.strip().replace("_", "").lower()
