"""Distributed nearest-neighbour search over any number of sites, using equi-joins.

Sites are sorted along a space-filling curve and packed into a tree of bounding boxes, with one
table per level. Every box has at most ``fan_out`` children, regardless of how the sites cluster.
A search descends the tree with one equi-join per level, pruning boxes that are farther from the
query point than an actual site already seen. Each point is therefore compared with a few dozen
sites instead of all of them, and the nearest site is never pruned.

Query points are deduplicated, so each distinct position is searched only once.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.operators.joins import null_safe_join, scalar_aggregate
from isotherm.operators.nearest.search import NearestNeighbourSearch, with_margin
from isotherm.operators.ranking import ascending, top_per_group
from isotherm.sources.scratch import materialize

FAN_OUT = 32
_BOXES_PER_TASK = 500_000
_Z_ORDER_STEPS = 2**26


class SiteTree:
    """Distributed site index that stores each tree level as a table on shared storage.

    For each axis, a box has ``low`` and ``high`` bounds and an ``anchor``: the coordinate of one
    actual site inside it. Every box and site references its ``parent`` on the level above.
    """

    def __init__(
        self,
        sites_df: DataFrame,
        search: NearestNeighbourSearch,
        fan_out: int = FAN_OUT,
    ):
        self._search = search
        self._axes = range(len(search.axes(search.coordinates)))

        leaves_df = self._sites_as_boxes(sites_df).repartitionByRange("box", "site")
        self._sites = _with_parents(
            leaves_df.sortWithinPartitions("box", "site"), fan_out
        )
        self._levels: list[DataFrame] = []
        self._top = self._parents(self._sites)
        while (box_count := self._top.count()) > fan_out:
            partitioned_df = self._top.repartitionByRange(
                math.ceil(box_count / _BOXES_PER_TASK), "box"
            )
            self._levels.insert(
                0, _with_parents(partitioned_df.sortWithinPartitions("box"), fan_out)
            )
            self._top = self._parents(self._levels[0])

    def attach(self, df: DataFrame, coordinates: Sequence[str]) -> DataFrame:
        points_df = df.select(*coordinates).dropna().distinct()
        return null_safe_join(df, self._nearest(points_df), coordinates)

    def _nearest(self, points_df: DataFrame) -> DataFrame:
        keys, search = points_df.columns, self._search
        point_axes = {f"at{i}": axis for i, axis in enumerate(search.axes(keys))}
        anchor_distance = _length(
            F.col(f"at{i}") - F.col(f"anchor{i}") for i in self._axes
        )
        axis_distances = (
            f"greatest(low{i} - at{i}, at{i} - high{i}, 0)" for i in self._axes
        )
        box_distance = _length(map(F.expr, axis_distances))
        is_within_bound = box_distance <= with_margin(F.col("bound"))
        anchor_window = Window.partitionBy(*keys).orderBy("to_anchor")
        kth_anchor_distance = F.nth_value("to_anchor", search.neighbours).over(
            anchor_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )

        # Safe to collect: the constructor ensures the top level has at most ``fan_out`` boxes.
        top_boxes = scalar_aggregate(
            self._top, F.collect_list(F.struct(*self._top.columns))
        )
        candidates_df = points_df.withColumns(
            {**point_axes, "bound": F.lit(math.inf), "top": top_boxes}
        )
        candidates_df = candidates_df.select(
            *keys, *point_axes, "bound", F.inline("top")
        )
        for level_df in [*self._levels, self._sites]:
            distances = anchor_distance.alias("to_anchor"), box_distance.alias("to_box")
            frontier_df = (
                candidates_df.select(
                    *keys,
                    *point_axes,
                    "bound",
                    F.col("box").alias("parent"),
                    *distances,
                )
                .withColumn("bound", F.least("bound", kth_anchor_distance))
                .filter(F.col("to_box") <= with_margin(F.col("bound")))
            )
            candidates_df = frontier_df.join(level_df, "parent").filter(is_within_bound)

        distance = search.distance(keys, F.col("site")).alias("distance")
        order_by = ascending("distance", *(f"site.{name}" for name in search.ties))
        nearest_df = top_per_group(
            candidates_df.select(*keys, "site", distance),
            keys,
            order_by,
            search.neighbours,
        )
        return nearest_df.withColumnRenamed("row_no", "site_rank")

    def _sites_as_boxes(self, sites_df: DataFrame) -> DataFrame:
        """Convert sites to zero-size boxes, keeping those at each position that can be nearest."""
        search = self._search
        tie_breakers = ascending(*self._search.ties)
        eligible_df = top_per_group(
            sites_df, search.coordinates, tie_breakers, search.neighbours
        )
        return eligible_df.select(
            _z_order(search.coordinates).alias("box"),
            F.struct(*sites_df.columns).alias("site"),
            *(
                axis.alias(f"{prefix}{i}")
                for i, axis in enumerate(search.axes(search.coordinates))
                for prefix in ("low", "high", "anchor")
            ),
        )

    def _parents(self, children_df: DataFrame) -> DataFrame:
        """Compute each parent's bounding box, using the anchor of its middle child."""
        parents_df = children_df.groupBy(F.col("parent").alias("box")).agg(
            *(F.min(f"low{i}").alias(f"low{i}") for i in self._axes),
            *(F.max(f"high{i}").alias(f"high{i}") for i in self._axes),
            *(
                F.min_by(f"anchor{i}", "from_middle").alias(f"anchor{i}")
                for i in self._axes
            ),
        )
        return materialize(parents_df)


def _with_parents(boxes_df: DataFrame, fan_out: int) -> DataFrame:
    """Group adjacent boxes under a parent. Input must be fully sorted for deterministic retries."""
    parent_cols = {
        "parent": F.expr(f"position div {fan_out}"),
        "from_middle": F.abs(F.col("position") % fan_out - fan_out / 2 + 0.25),
    }
    indexed_df = boxes_df.withColumn("position", F.monotonically_increasing_id())
    return materialize(indexed_df.withColumns(parent_cols).drop("position"))


def _z_order(coordinates: Sequence[str]) -> Column:
    """Interleave coordinate bits into a Z-order code. Affects box tightness, not correctness."""

    def spread_bits(col_name: str) -> Column:
        bucket = F.width_bucket(
            col_name, F.lit(-180.0), F.lit(180.0), F.lit(_Z_ORDER_STEPS)
        )
        return F.conv(F.bin(bucket), 4, 10).cast("long")

    return reduce(
        lambda acc, col_name: acc * 2 + spread_bits(col_name), coordinates, F.lit(0)
    )


def _length(components: Iterable[Column]) -> Column:
    return F.sqrt(reduce(operator.add, (x * x for x in components)))
