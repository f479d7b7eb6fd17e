"""Top-k ranking and row numbering that avoid processing a whole group in a single task."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.operators.joins import null_safe_join
from isotherm.sources.scratch import materialize


class RankingSpec(NamedTuple):
    """A ranking in a report: rows matching the ``only`` filter, by descending ``score``."""

    score: Column
    only: Column | bool = True


def ascending(*col_names: str) -> list[Column]:
    """Return ascending, nulls-last sort keys, the tie-break order used by all results."""
    return [F.asc_nulls_last(name) for name in col_names]


def top_rows(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with ``row_no`` first. Each task emits only its local top-k."""
    row_no = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(row_no.alias("row_no"), "*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with ``row_no``.

    For limits up to 1000, Spark also applies the group limit before the shuffle, so each task
    sends at most ``limit`` rows for a skewed group.
    """
    row_no = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("row_no", row_no).filter(F.col("row_no") <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group, with all of its columns."""
    return top_per_group(df, keys, order_by, 1).drop("row_no")


def build_rankings(
    df: DataFrame, specs: Mapping[str, RankingSpec], ties: Sequence[str], limit: int
) -> DataFrame:
    """Compute several top-k rankings in one pass, with ``list_name`` and ``row_no`` first."""
    entries = [
        F.struct(
            F.lit(name).alias("list_name"),
            F.when(F.lit(condition), score).alias("_score"),
        )
        for name, (score, condition) in specs.items()
    ]
    in_any_ranking = reduce(operator.or_, (F.lit(spec.only) for spec in specs.values()))
    scored_df = df.filter(in_any_ranking).select("*", F.inline(F.array(*entries)))
    eligible_df = scored_df.dropna(subset="_score")
    ranked_df = top_per_group(
        eligible_df, ["list_name"], [F.desc("_score"), *ascending(*ties)], limit
    )
    return ranked_df.select("list_name", "row_no", *df.columns)


def with_row_number_small(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add ``row_no`` to a small, fixed-size result, such as one with a row per label."""
    return df.withColumn("row_no", F.row_number().over(Window.orderBy(*order_by)))


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column],
    keys: Sequence[str] = (),
    size_column: str | None = None,
    kind: str = "int",
) -> DataFrame:
    """Add a 1-based ``row_no`` within each group, for groups of any size.

    A window would sort each group in a single task. Range partitioning instead spreads a large
    group over many tasks, and a row's number is its position in its partition plus the group's
    row count in earlier partitions. ``order_by`` should end with a unique column.
    ``size_column``, if given, names an output column for the group's row count. ``kind`` is the
    data type of ``row_no``; use ``"long"`` if a group may have billions of rows.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(*keys)
    preceding_count = F.sum("_rows").over(group_window.orderBy("_slice")) - F.col(
        "_rows"
    )
    size_exprs = (
        [F.sum("_rows").over(group_window).alias(size_column)] if size_column else []
    )
    offsets_df = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(F.count("*").alias("_rows"), F.min("_at").alias("_first"))
        .select(
            *keys,
            "_slice",
            (preceding_count - F.col("_first") + 1).alias("_shift"),
            *size_exprs,
        )
    )
    return (
        null_safe_join(partitioned_df, offsets_df, [*keys, "_slice"])
        .withColumn("row_no", (F.col("_at") + F.col("_shift")).cast(kind))
        .drop("_slice", "_at", "_shift")
    )


def exact_quantile(
    df: DataFrame, keys: Sequence[str], value_col: str, id_col: str, fraction: float
) -> DataFrame:
    """Return ``count``, ``mean`` and linearly interpolated ``quantile`` of ``value_col`` per group.

    Spark's ``percentile`` holds all of a group's distinct values in one task's memory. This
    ranks them across tasks and interpolates between the two values around the target rank.
    """
    non_null_df = df.filter(F.col(value_col).isNotNull()).select(
        *keys, value_col, id_col
    )
    ranked_df = with_row_number(
        non_null_df, ascending(value_col, id_col), keys, size_column="_size"
    )
    offset = F.abs(F.col("row_no") - 1 - fraction * (F.col("_size") - 1))
    return ranked_df.groupBy(*keys).agg(
        F.count("*").alias("count"),
        F.avg(value_col).alias("mean"),
        F.sum(F.when(offset < 1, (1 - offset) * F.col(value_col))).alias("quantile"),
    )
