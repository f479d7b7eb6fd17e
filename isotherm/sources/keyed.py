"""Tables with one current row per key, for results that a stream continuously updates."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from isotherm.operators.joins import null_safe_join
from isotherm.operators.ranking import first_per_group
from isotherm.sources.table import ParquetTable, empty_dataframe


class KeyedTable:
    """A merge-on-read table: upserts append new row versions and reads return the latest per key.

    The cost of an upsert depends only on the rows written, not on the table size or the age of
    late-arriving rows. Run ``compact`` periodically to remove superseded rows.

    ``partition`` is a named expression over the key. The current row is the one with the highest
    ``newest_by`` values, which by default is the most recently written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        partition: Column,
        newest_by: Sequence[str] = ("version",),
    ):
        self._columns = schema.names
        self._key = key
        self._partition = partition
        self._newest_by = newest_by
        storage_schema = self._stamped(empty_dataframe(spark, schema), 0).schema
        self._table = ParquetTable(
            spark, path, storage_schema, partition_by=(storage_schema.names[-1],)
        )

    def read(self) -> DataFrame:
        """Return the current row for each key, or an empty DataFrame if the table has no data."""
        return self.newest(self._table.read())

    def versions_before(self, version: int) -> DataFrame:
        """Return all rows written before ``version``, including superseded ones.

        An upsert derived from these rows produces the same result when retried.
        """
        self._table.recover()
        return self._table.read().filter(F.col("version") < version)

    def before(
        self, version: int, df: DataFrame, join_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Return the latest rows written before ``version`` for the keys in ``df``.

        Pass ``join_keys`` to match on a subset of the key. Only the affected partitions are read.
        """
        if not self._table.exists():
            return self.read()
        join_keys = join_keys or self._key
        partition_filter = self._table.partitions_of(df.select(self._partition))
        candidates_df = self.versions_before(version).filter(partition_filter)
        return self.newest(
            null_safe_join(
                candidates_df, df.select(*join_keys).distinct(), join_keys, "left_semi"
            )
        )

    def totals_with(
        self, df: DataFrame, version: int, **agg_funcs: Callable
    ) -> DataFrame:
        """Aggregate ``df`` with the stored rows for its keys, using ``agg_funcs`` (default: sum)."""
        grouped = self.before(version, df).unionByName(df).groupBy(*self._key)
        value_columns = [name for name in self._columns if name not in self._key]
        return grouped.agg(
            *(agg_funcs.get(name, F.sum)(name).alias(name) for name in value_columns)
        )

    def newest(self, versions_df: DataFrame) -> DataFrame:
        """Deduplicate ``versions_df`` to the latest row for each key."""
        order_by = [F.desc(name) for name in self._newest_by]
        return first_per_group(versions_df, self._key, order_by).select(*self._columns)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Write ``df`` under an increasing ``version``. Retrying the last upsert is idempotent."""
        self._table.recover()
        self._table.append(self._stamped(df, version))

    def compact(self, next_version: int) -> None:
        """Compact partitions that contain multiple versions, before upserting ``next_version``."""
        committed_df = self.versions_before(next_version)
        has_multiple_versions = (F.min("version") < F.max("version")).alias("is_mixed")
        partitions_df = (
            committed_df.groupBy(*self._table.partition_by)
            .agg(has_multiple_versions)
            .filter("is_mixed")
        )
        if not partitions_df.isEmpty():
            versions_df = self._table.rows_beside(partitions_df).filter(
                F.col("version") < next_version
            )
            self._table.rewrite(
                self._stamped(self.newest(versions_df), next_version - 1)
            )

    def _stamped(self, df: DataFrame, version: int) -> DataFrame:
        version_column = F.lit(version).cast("long").alias("version")
        return df.select(*self._columns, version_column, self._partition)
