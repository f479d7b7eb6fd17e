"""Parquet tables with writes that are safe to retry after an interruption."""

from __future__ import annotations

import operator
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from isotherm.operators.joins import null_safe_join
from isotherm.schemas import STRING, build_schema
from isotherm.sources import files
from isotherm.sources.scratch import ScratchDir, materialize

# The data compresses so well that a default-sized row group would hold millions of rows,
# and a row group cannot be split across tasks.
_ROWS_PER_ROW_GROUP = 500_000
_ROWS_PER_MERGED_FILE = 2_000_000

# Skip partition pruning and scan the full table once the input spans this many partitions.
_MAX_PRUNED_PARTITIONS = 2000

# Name prefixes of Spark's data files, marker files and their checksums.
_SPARK_FILE_PREFIXES = ("part-", "_", ".part-", "._", ".spark-staging-")

# Partition values that are unsafe as directory names are replaced by this prefix plus a hash.
_SURROGATE_PREFIX = "~"
_MAX_PARTITION_VALUE_BYTES = 64
_UNSAFE_PARTITION_PATTERN = (
    rf"^$|^{_SURROGATE_PREFIX}|\p{{Cntrl}}|^__HIVE_DEFAULT_PARTITION__$"
)

_WHOLE_TABLE = "static"
_SOME_PARTITIONS = "dynamic"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can recognize as empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


@dataclass(frozen=True)
class ParquetTable:
    """A plain Parquet directory with a declared schema and partition columns.

    Each file is sorted by ``sort_by``, so filters on those columns skip most row groups.
    Concurrent writers are not supported. Any Parquet reader can open the table. String partition
    values that are too long or unsafe for a directory name are replaced by a hashed surrogate,
    and the original value is stored in ``<column>_exact``.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        return files.exists(self.spark, self.path) or self._pending() is not None

    def read(self) -> DataFrame:
        """Read all rows, reflecting any pending overwrite. A missing table reads as empty."""
        mode, staged_df = self._pending() or (None, None)
        if mode == _WHOLE_TABLE:
            return staged_df
        if mode == _SOME_PARTITIONS:
            staged_partitions = staged_df.select(*self.partition_by).distinct()
            return null_safe_join(
                self._stored(), staged_partitions, self.partition_by, "left_anti"
            ).union(staged_df)
        return self._stored()

    def read_with_files(self) -> DataFrame:
        """Read all rows, adding a ``file`` column with each row's source file URI."""
        self.recover()
        return self._stored(with_files=True)

    def partitions_of(self, df: DataFrame) -> Column:
        """Build a partition filter that matches at least the partitions present in ``df``."""
        partitions = df.select(*self.partition_by).distinct()
        return self._among(partitions.limit(_MAX_PRUNED_PARTITIONS).collect())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Raise ``ValueError`` if its path holds unrelated files.

        Existing data is retained until the new data has been fully written.
        """
        allowed_prefixes = (
            *_SPARK_FILE_PREFIXES,
            *(f"{name}=" for name in self.partition_by[:1]),
        )
        entries = files.names(self.spark, self.path)
        if unexpected := [
            name for name in entries if not name.startswith(allowed_prefixes)
        ]:
            raise ValueError(
                f"{self.path} holds {unexpected[0]!r}, so it is not this table's folder"
            )
        if entries or self._pending():
            self._swap_in(df, _WHOLE_TABLE)
        else:
            self._overwrite(df, _WHOLE_TABLE)

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        ``df`` may be derived from the partitions being overwritten.
        """
        self.recover()
        self._swap_in(df, _SOME_PARTITIONS)

    def recover(self) -> None:
        """Complete any pending or interrupted overwrite."""
        if pending := self._pending():
            mode, staged_df = pending
            self._overwrite(staged_df, mode)
            files.write_text_file(self.spark, self._beside("pending"), "")

    def append(self, df: DataFrame) -> None:
        """Append ``df``, rebalancing it to limit small files from frequent streaming appends."""
        self.recover()
        rebalanced_df = df.select(*self.schema.names).hint(
            "rebalance", *self.partition_by
        )
        self._writer(rebalanced_df).parquet(self.path, "append")

    def append_new(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append idempotently, skipping rows whose ``key`` is already in the table."""
        self.append(self.unstored(df, key))

    def unstored(
        self, df: DataFrame, key: Sequence[str], stored_filter: Column | bool = True
    ) -> DataFrame:
        """Return the rows whose ``key`` is absent from the stored rows matching ``stored_filter``.

        Rows with equal keys must belong to the same partition. The scan is pruned to those
        partitions and to the row groups that overlap the range of the first key column, which
        must not be null. ``df`` is evaluated several times, so it should be cached.
        """
        if not self.exists():
            return df
        self.recover()
        leading_key = F.col(key[0])
        # Collect timestamps as epoch microseconds: Python's local time is ambiguous when DST ends.
        is_timestamp = self.schema[key[0]].dataType.typeName() == "timestamp"
        range_key = F.unix_micros(leading_key) if is_timestamp else leading_key
        key_ranges_df = df.groupBy(*self.partition_by).agg(
            F.min(range_key), F.max(range_key)
        )
        key_ranges = key_ranges_df.limit(_MAX_PRUNED_PARTITIONS).collect()
        candidates = self._stored().filter(
            F.lit(stored_filter) & self._among(key_ranges)
        )
        if 0 < len(key_ranges) < _MAX_PRUNED_PARTITIONS:
            bounds = F.lit(min(row[-2] for row in key_ranges)), F.lit(
                max(row[-1] for row in key_ranges)
            )
            lower, upper = map(F.timestamp_micros, bounds) if is_timestamp else bounds
            candidates = candidates.filter(leading_key.between(lower, upper))
        if candidates.isEmpty():
            return df
        # Semi join on the batch keys first to keep the large stored table out of the anti join.
        existing_keys = null_safe_join(
            candidates.select(*key), df.select(*key).distinct(), key, "left_semi"
        )
        # The anti join shuffles full rows, so skip it when all keys are new.
        return (
            df
            if existing_keys.isEmpty()
            else null_safe_join(df, existing_keys, key, "left_anti")
        )

    def compact(self, partition_filter: Column | bool = True) -> None:
        """Compact small files in partitions matching ``partition_filter``. A rerun is a no-op."""
        grouped = (
            self.read_with_files()
            .filter(F.lit(partition_filter))
            .groupBy(*self.partition_by)
        )
        needs_compaction = (F.count_distinct("file") > _target_file_count()).alias(
            "is_scattered"
        )
        partitions_to_compact = materialize(
            grouped.agg(needs_compaction).filter("is_scattered")
        )
        if not partitions_to_compact.isEmpty():
            self.rewrite(self.rows_beside(partitions_to_compact))

    def rows_beside(self, df: DataFrame) -> DataFrame:
        """Read all rows from exactly the partitions present in ``df``."""
        partitions = df.select(*self.partition_by).distinct()
        candidates = self.read().filter(self.partitions_of(df))
        return null_safe_join(candidates, partitions, self.partition_by, "left_semi")

    def _among(self, partitions: list[Row]) -> Column:
        names = self.partition_by if len(partitions) < _MAX_PRUNED_PARTITIONS else ()
        predicates = (
            _null_safe_isin(name, {row[name] for row in partitions}) for name in names
        )
        return reduce(operator.and_, predicates, F.lit(True))

    def _stored(self, with_files: bool = False) -> DataFrame:
        output_schema = (
            build_schema(self.schema, file=STRING) if with_files else self.schema
        )
        if not files.exists(self.spark, self.path):
            return empty_dataframe(self.spark, output_schema)
        exact_columns = self._exact_columns()
        read_schema = build_schema(
            self.schema, **dict.fromkeys(exact_columns.values(), STRING)
        )
        df = self.spark.read.schema(read_schema).parquet(self.path)
        if with_files:
            df = df.withColumn("file", F.col("_metadata.file_path"))
        for name, exact_name in exact_columns.items():
            parent_glob = "*/" * self.partition_by.index(name)
            if not files.glob_exists(
                self.spark, f"{self.path}/{parent_glob}{name}={_SURROGATE_PREFIX}*"
            ):
                continue
            # Union two branches so that partition pruning still works for non-surrogate values.
            is_surrogate = F.col(name).startswith(_SURROGATE_PREFIX)
            restored_df = df.filter(is_surrogate).withColumn(name, F.col(exact_name))
            df = df.filter(F.col(name).isNull() | ~is_surrogate).union(restored_df)
        return df.select(*output_schema.names)

    def _exact_columns(self) -> dict[str, str]:
        string_columns = [
            name for name in self.partition_by if self.schema[name].dataType == STRING
        ]
        return {name: f"{name}_exact" for name in string_columns}

    def _swap_in(self, df: DataFrame, mode: str) -> None:
        """Overwrite via a staging directory, because Spark clears the target before writing."""
        staging = ScratchDir(self.spark, "rows", self._beside("staged"))
        staging.stage("new", df.select(*self.schema.names))
        run_id = posixpath.basename(staging.root)
        files.write_text_file(self.spark, self._beside("pending"), f"{mode} {run_id}")
        self.recover()
        staging.discard(staging.root)

    def _pending(self) -> tuple[str, DataFrame] | None:
        mode, _, run_id = files.read_text_file(
            self.spark, self._beside("pending")
        ).partition(" ")
        if not run_id:
            return None
        return mode, self.spark.read.schema(self.schema).parquet(
            self._beside(f"staged/{run_id}/new")
        )

    def _beside(self, name: str) -> str:
        parent_dir, table_name = posixpath.split(self.path.rstrip("/"))
        return posixpath.join(parent_dir, f"_{table_name}.replacing", name)

    def _overwrite(self, df: DataFrame, mode: str) -> None:
        df = df.select(*self.schema.names)
        if mode == _SOME_PARTITIONS:
            file_counts = df.groupBy(*self.partition_by).agg(
                _target_file_count().alias("_files")
            )
            file_index = F.pmod(F.xxhash64(*self.schema.names), F.col("_files"))
            df = null_safe_join(df, file_counts, self.partition_by).repartition(
                *self.partition_by, file_index
            )
        elif self.partition_by:
            # Rebalance to write one file per small partition and split skewed ones across tasks.
            df = df.hint("rebalance", *self.partition_by)
        self._writer(df).option("partitionOverwriteMode", mode).parquet(
            self.path, "overwrite"
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = df.select(*self.schema.names)
        for name, exact_name in self._exact_columns().items():
            value = F.col(name)
            is_unsafe = (
                F.octet_length(value) > _MAX_PARTITION_VALUE_BYTES
            ) | value.rlike(_UNSAFE_PARTITION_PATTERN)
            safe_value = F.when(
                is_unsafe, F.concat(F.lit(_SURROGATE_PREFIX), F.sha2(value, 224))
            ).otherwise(value)
            df = df.withColumns(
                {name: safe_value, exact_name: F.when(is_unsafe, value)}
            )
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = df.write.option("parquet.block.row.count.limit", _ROWS_PER_ROW_GROUP)
        return writer.partitionBy(*self.partition_by)


def _target_file_count() -> Column:
    return F.ceil(F.count("*") / _ROWS_PER_MERGED_FILE)


def _null_safe_isin(name: str, values: set) -> Column:
    matches_value = F.col(name).isin([value for value in values if value is not None])
    return matches_value | F.col(name).isNull() if None in values else matches_value
