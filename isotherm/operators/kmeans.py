"""K-means warm-started from an existing grouping, so the result is never worse than that grouping.

MLlib's DataFrame estimator does not accept initial centres and may return fewer than k clusters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

_MAX_ITERATIONS = 300
_COST_EPSILON = 1e-15


@dataclass(frozen=True)
class Clustering:
    """Assigns points to the nearest of ``centres``; ``means`` holds the mean of each cluster."""

    centres: list[list[float]]
    means: list[list[float]]

    def cluster(self, vector: Column) -> Column:
        """Return the index of the vector's cluster in ``centres`` and ``means``."""
        return _nearest(vector, self.centres)["cluster"]


def refine_clusters(
    points_df: DataFrame,
    vector_col: str,
    dimensions: int,
    start: Column,
    k: int,
    tolerance: float = 0.01,
) -> Clustering:
    """Run Lloyd's algorithm, initialised with the means of the ``start`` groups (at most ``k``).

    Each iteration is one aggregation with ``k`` result rows, so ``points_df`` should be
    materialised. All ``k`` clusters are used if there are that many distinct vectors. Stops when
    reassigning every point to its nearest mean would save less than ``tolerance`` of the cost.
    """
    mean = F.array(*(F.avg(F.col(vector_col)[i]) for i in range(dimensions))).alias(
        "mean"
    )
    aggregations = [
        mean,
        F.count("*").alias("size"),
        F.sum("cost").alias("cost"),
        F.max(F.struct("cost", vector_col))[vector_col].alias("farthest"),
        (F.min(vector_col) != F.max(vector_col)).alias("is_mixed"),
    ]
    centres = sorted(row.mean for row in points_df.groupBy(start).agg(mean).collect())
    if not centres:
        return Clustering([[0.0] * dimensions], [[0.0] * dimensions])

    candidate, candidate_cost = None, 0.0
    for _ in range(_MAX_ITERATIONS):
        assigned_df = points_df.select(
            vector_col, F.inline(F.array(_nearest(F.col(vector_col), centres)))
        )
        clusters = sorted(assigned_df.groupBy("cluster").agg(*aggregations).collect())
        cost = sum(cluster.cost for cluster in clusters)
        if candidate and candidate_cost <= cost * (1 + tolerance) + _COST_EPSILON:
            return candidate

        means = [cluster.mean for cluster in clusters]
        splittable = sorted((c for c in clusters if c.is_mixed), key=lambda c: -c.cost)
        new_centres = [cluster.farthest for cluster in splittable[: k - len(clusters)]]
        used_centres = [centres[cluster.cluster] for cluster in clusters]
        candidate = None if new_centres else Clustering(used_centres, means)
        candidate_cost = sum(map(_cost_around_mean, clusters, used_centres))
        centres = means + new_centres
    raise RuntimeError(f"k-means did not settle in {_MAX_ITERATIONS} iterations")


def _cost_around_mean(cluster: Row, centre: list[float]) -> float:
    return cluster.cost - cluster.size * float(
        np.square(np.subtract(cluster.mean, centre)).sum()
    )


def _nearest(vector: Column, centres: list[list[float]]) -> Column:
    """Return a struct of the nearest centre's squared distance (``cost``) and ``cluster`` index."""

    def score_centre(centre: Column, index: Column) -> Column:
        squared_diffs = F.zip_with(vector, centre, lambda a, b: (a - b) * (a - b))
        cost = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(cost.alias("cost"), index.alias("cluster"))

    return F.array_min(F.transform(F.lit(centres), score_centre))
