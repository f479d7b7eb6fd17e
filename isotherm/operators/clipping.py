"""Sigma clipping: iteratively remove outliers from each group until none remain."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.stats import (
    ANOMALY_THRESHOLD,
    sample_stddev,
    is_anomaly,
    zscore,
)
from isotherm.operators.joins import null_safe_join
from isotherm.sources.scratch import materialize


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Return each group's ``passes``, ``kept`` and ``removed`` row counts, ``mean`` and ``stddev``.

    Each pass removes values more than ``threshold`` sample standard deviations from the mean of
    the remaining values. A pass is one aggregation over the groups that have not yet converged,
    so groups can be of any size.
    """
    values_df = materialize(
        df.select(*keys, F.col(value_col).alias("value")).dropna(subset="value")
    )
    sizes_df = values_df.groupBy(*keys).agg(F.count("*").alias("size"))
    clipped_df = null_safe_join(
        _clip_iteratively(values_df, keys, threshold), sizes_df, keys
    )
    removed_count = (F.col("size") - F.col("kept")).alias("removed")
    return clipped_df.select(*keys, "passes", "kept", removed_count, "mean", "stddev")


def _clip_iteratively(
    values_df: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Clip until convergence. Retained values form one interval, so only its bounds are stored."""

    def is_outlier(col_name: str) -> Column:
        return is_anomaly(
            zscore(F.col(col_name), F.col("mean"), F.col("stddev")), threshold
        )

    has_outliers = is_outlier("least") | is_outlier("greatest")
    is_inlier = F.col("value").between(F.col("least"), F.col("greatest")) & ~is_outlier(
        "value"
    )
    remaining_df, converged_dfs = values_df, []
    for num_passes in itertools.count():
        stats_df = materialize(
            remaining_df.groupBy(*keys).agg(
                F.count("*").alias("kept"),
                F.avg("value").alias("mean"),
                sample_stddev("value").alias("stddev"),
                F.min("value").alias("least"),
                F.max("value").alias("greatest"),
            )
        )
        converged_dfs.append(
            stats_df.filter(~has_outliers).withColumn("passes", F.lit(num_passes))
        )
        unconverged_df = stats_df.filter(has_outliers)
        if unconverged_df.isEmpty():
            return reduce(DataFrame.unionByName, converged_dfs).drop(
                "least", "greatest"
            )
        remaining_df = null_safe_join(values_df, unconverged_df, keys, "inner").filter(
            is_inlier
        )
