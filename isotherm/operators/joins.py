"""Joins and scalar subqueries that tolerate data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` on ``keys`` using null-safe equality.

    No join hint is set: Spark broadcasts ``lookup_df`` if it is under the size threshold and
    shuffles otherwise. Adaptive query execution can split a skewed partition only if both sides
    come directly from a shuffle, which an aggregate joined on its own grouping keys does not.
    Null-safe equality uses derived join keys, which forces that shuffle and enables skew handling.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery within the same lazy plan."""
    return df.agg(aggregate).scalar()
