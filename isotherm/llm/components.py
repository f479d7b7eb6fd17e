"""Distributed connected components for graphs whose edges do not fit on one machine.

Each iteration contracts edges locally in tasks of bounded size and then, if components still span
tasks, applies the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). A node's neighbours are only combined through a min aggregation, so
high-degree nodes are not a bottleneck.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.arrays import to_numpy_columns
from isotherm.operators.joins import null_safe_join
from isotherm.sources.scratch import ScratchDir

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``least``, the minimum id in its component.

    The minimum node of each component is omitted. Duplicate edges and self-loops have no effect.
    """
    scratch = ScratchDir(edges.sparkSession, "components")
    edges = edges.toDF("node", "least")
    for iteration in count():
        edges = scratch.stage(f"links-{iteration}", edges)
        num_partitions = edges.count() // edges_per_task + 1
        contracted_edges = edges.repartition(num_partitions).mapInArrow(
            _compute_local_stars, "node long, least long"
        )
        stars = scratch.stage(f"stars-{iteration}", contracted_edges)
        if num_partitions == 1 or _are_stars_disjoint(stars):
            return stars.distinct()
        edges = _small_star(_large_star(stars))


def union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run union-find over the ``left``/``right`` pairs. A set's label is its minimum index."""
    while True:
        left, right = labels[left], labels[right]
        needs_merge = left != right
        if not needs_merge.any():
            return labels
        left = left[needs_merge]
        right = right[needs_merge]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels


def _compute_local_stars(batches):
    endpoints = [
        np.stack(to_numpy_columns(batch, "node", "least")) for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = nodes[
            union_components(np.arange(len(nodes)), *node_indices.reshape(2, -1))
        ]
        yield pa.record_batch({"node": nodes, "least": roots}).filter(nodes != roots)


def _are_stars_disjoint(stars: DataFrame) -> bool:
    """Return whether every node belongs to exactly one star, as either a leaf or the centre."""
    members = stars.select(F.explode(F.array("node", "least")).alias("member"), "least")
    in_multiple_stars = (F.min("least") < F.max("least")).alias("in_several")
    return (
        members.groupBy("member").agg(in_multiple_stars).filter("in_several").isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if lower."""
    min_neighbours = edges.groupBy("node").agg(F.min("least")).toDF("least", "lower")
    return null_safe_join(edges, min_neighbours, ["least"]).select(
        "node", F.least("least", "lower").alias("least")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("least").alias("lower"))
    neighbour_edges = (
        null_safe_join(edges, min_neighbours, ["node"])
        .filter("least > lower")
        .select("least", "lower")
    )
    return min_neighbours.union(neighbour_edges).distinct().toDF("node", "least")
