"""Gap-based sessionization of time spans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F


def sessionize_spans(
    spans_df: DataFrame, keys: Sequence[str], start: Column, end: Column, max_gap: int
) -> GroupedData:
    """Group each key's spans into sessions, ready for ``agg``; ``run`` holds the session number.

    A span extends a session if it starts at most ``max_gap`` after the latest end so far. All
    spans for a key are processed in one task, so pre-aggregate events to one span per calendar
    period. The span count then grows with the time range rather than the event volume.
    """
    window = Window.partitionBy(*keys).orderBy(start, end)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn("_opens_run", start - previous_max_end > max_gap)
        .withColumn("run", F.count_if("_opens_run").over(window))
        .groupBy(*keys, "run")
    )
