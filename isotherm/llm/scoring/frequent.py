"""Select the most frequent entries of a count table for broadcasting to executors."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def most_frequent_filter(df: DataFrame, count_col: str, limit: int) -> Column:
    """Return a predicate selecting at most ``limit`` rows with the highest positive ``count_col``.

    The threshold comes from a histogram of at most 256 bins, which avoids sorting the rows.
    """
    log_bin = F.floor(4 * F.log2(count_col))
    histogram = sorted(df.groupBy(log_bin).count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in histogram)
    return log_bin > next(
        (row[0] for row, total in zip(histogram, running_totals) if total > limit), -1
    )
