"""Nearest-neighbour search for site tables that are small enough to broadcast.

Sites are partitioned into spatial blocks. Each task finds the candidate nearest sites for a whole
Arrow batch at once; Spark then computes the distances and ranks the candidates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from isotherm.operators.nearest.search import NearestNeighbourSearch, with_margin
from isotherm.operators.ranking import ascending, top_per_group
from isotherm.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Limits each task's distance matrices to a few megabytes.
_POINT_BATCH_SIZE = 512


class _SiteBlocks(NamedTuple):
    """Site indices (``numbers``) and NaN-padded coordinates (``axes``), by block and slot."""

    numbers: np.ndarray
    axes: np.ndarray


class BroadcastSites:
    """In-memory site index. The caller must check that ``sites_df`` is non-empty and fits."""

    def __init__(self, sites_df: DataFrame, search: NearestNeighbourSearch):
        self._search = search
        neighbours = search.neighbours
        tie_breakers = ascending(*search.ties)
        # With so few rows, sorting in a single partition is faster than a shuffle.
        table = (
            top_per_group(
                sites_df.coalesce(1), search.coordinates, tie_breakers, neighbours
            )
            .orderBy(*tie_breakers)
            .select(
                F.struct(*sites_df.columns).alias("site"),
                *search.axes(search.coordinates),
            )
            .toArrow()
        )
        blocks = _partition_sites(
            np.stack([axis.to_numpy() for axis in table.columns[1:]]), neighbours
        )
        broadcast_sites = sites_df.sparkSession.sparkContext.broadcast(
            (table[0].combine_chunks(), *blocks)
        )

        @F.arrow_udf(ArrayType(sites_df.schema.toNullable()))
        def find_candidates(*axes: pa.Array) -> pa.Array:
            records, *block_arrays = broadcast_sites.value
            points = np.stack([axis.to_numpy(zero_copy_only=False) for axis in axes])
            site_indices = _find_candidate_sites(
                points, _SiteBlocks(*block_arrays), neighbours
            )
            return pa.ListArray.from_arrays(
                site_indices.offsets, records.take(site_indices.values)
            )

        self._shortlist = find_candidates

    def attach(self, df: DataFrame, coordinates: Sequence[str]) -> DataFrame:
        def score_candidate(site: Column, tie_rank: Column) -> Column:
            distance = self._search.distance(coordinates, site)
            return F.struct(
                distance.alias("distance"), tie_rank.alias("tie"), site.alias("site")
            )

        ranked = F.sort_array(F.transform("_shortlist", score_candidate))
        nearest = F.posexplode_outer(F.slice(ranked, 1, self._search.neighbours))
        return (
            df.withColumn(
                "_shortlist", self._shortlist(*self._search.axes(coordinates))
            )
            .select(*df.columns, nearest.alias("_position", "_match"))
            .select(
                *df.columns,
                "_match.site",
                "_match.distance",
                (F.col("_position") + 1).alias("site_rank"),
            )
        )


def _partition_sites(axes: np.ndarray, neighbours: int) -> _SiteBlocks:
    """Bisect blocks along their widest axis until each holds roughly sqrt(n) of the n sites."""
    block_size = max(math.isqrt(axes.shape[1]), 2 * neighbours)
    blocks = [np.arange(axes.shape[1])]
    while len(blocks[0]) > block_size:
        sorted_blocks = (
            b[np.argsort(axes[np.ptp(axes[:, b], axis=1).argmax(), b])] for b in blocks
        )
        blocks = [half for block in sorted_blocks for half in np.array_split(block, 2)]
    num_slots = len(blocks[0])
    site_indices = np.stack(
        [np.pad(b, (0, num_slots - len(b)), constant_values=-1) for b in blocks]
    )
    return _SiteBlocks(
        site_indices, np.where(site_indices >= 0, axes[:, site_indices], np.nan)
    )


def _find_candidate_sites(
    points: np.ndarray, blocks: _SiteBlocks, neighbours: int
) -> pa.ListArray:
    """Return the indices of each point's nearest sites, including ties, sorted by index."""
    unique_points, inverse_indices = np.unique(points, axis=1, return_inverse=True)
    chunks = np.array_split(
        unique_points, unique_points.shape[1] // _POINT_BATCH_SIZE + 1, axis=1
    )
    boxes = (
        np.nanmin(blocks.axes, axis=2)[:, None],
        np.nanmax(blocks.axes, axis=2)[:, None],
    )
    candidates = [
        _find_chunk_candidates(chunk[:, :, None], blocks, boxes, neighbours)
        for chunk in chunks
    ]
    return pa.concat_arrays(candidates).take(inverse_indices.ravel())


def _find_chunk_candidates(
    points: np.ndarray,
    blocks: _SiteBlocks,
    boxes: tuple[np.ndarray, np.ndarray],
    neighbours: int,
) -> pa.ListArray:
    # The block with the nearest bounding box has enough sites to give an upper bound on distance.
    box_distances = _length(points - np.clip(points, *boxes))
    initial_distances = np.sort(
        _length(points - blocks.axes[:, box_distances.argmin(axis=1)])
    )
    kth_idx = min(neighbours, initial_distances.shape[1]) - 1
    upper_bound = with_margin(initial_distances[:, [kth_idx]])

    point_idx, block_idx = np.nonzero(box_distances <= upper_bound)
    site_distances = _length(points[:, point_idx] - blocks.axes[:, block_idx])
    pair, slot = np.nonzero(site_distances <= upper_bound[point_idx])
    point_idx = point_idx[pair]
    site_idx = blocks.numbers[block_idx[pair], slot]
    distances = site_distances[pair, slot]

    sorted_distances = distances[np.lexsort((distances, point_idx))]
    is_candidate = distances <= with_margin(
        sorted_distances[np.searchsorted(point_idx, point_idx) + kth_idx]
    )
    point_idx = point_idx[is_candidate]
    site_idx = site_idx[is_candidate]
    offsets = np.searchsorted(point_idx, np.arange(points.shape[1] + 1))
    return pa.ListArray.from_arrays(
        offsets, site_idx[np.lexsort((site_idx, point_idx))]
    )


def _length(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors).sum(axis=0))
