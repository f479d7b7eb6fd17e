"""Base case of the recursive similarity join: join two blocks of sorted vectors within a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from isotherm.llm.components import union_components

_MAX_LEAF_SIZE = 256

# Well above the rounding error of a single-precision cosine similarity.
_PREFILTER_MARGIN = 1e-3


def to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a float64 matrix with one row per list."""
    return (
        list_array.flatten().to_numpy().astype(np.float64).reshape(len(list_array), -1)
    )


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, to avoid overflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Block:
    """Consecutive vectors in sort order. Each member's ``point`` holds its PCA coordinates."""

    def __init__(self, members: pa.StructArray):
        self.ids = members.field("vec_id").to_numpy()
        self.copies = members.field("copies").to_numpy()
        self.vectors = rescale_vectors(to_matrix(members.field("embedding")))
        self.squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.rough_units = (self.vectors / np.sqrt(self.squares)[:, None]).astype(
            np.float32
        )
        self.whole = Interval(to_matrix(members.field("point")), 0)


class Interval:
    """A row range of a block with its bounding box, recursively halved down to the leaf size."""

    def __init__(self, points: np.ndarray, start: int):
        self.rows = slice(start, start + len(points))
        self.low = points.min(axis=0)
        self.high = points.max(axis=0)
        mid = len(points) // 2
        self.halves = []
        if len(points) > _MAX_LEAF_SIZE:
            self.halves = [
                Interval(points[:mid], start),
                Interval(points[mid:], start + mid),
            ]


def join_blocks(
    left: Block, right: Block, threshold: float, epsilon: float
) -> pa.RecordBatch:
    """Return the link count and component representative of each vector linked across the blocks.

    Individual links are not returned, because a group of near-duplicates has too many.
    """
    right_offset = 0 if left is right else len(left.ids)
    ids = np.append(left.ids[:right_offset], right.ids)
    link_counts = np.zeros(len(ids), np.int64)
    labels = np.arange(len(ids))
    for a, b in _find_candidate_leaf_pairs(left.whole, right.whole, epsilon):
        approx_cosines = left.rough_units[a.rows] @ right.rough_units[b.rows].T
        is_candidate = approx_cosines >= threshold - _PREFILTER_MARGIN
        if a is b:
            is_candidate = np.triu(is_candidate, 1)
        if not is_candidate.any():
            continue
        i = np.flatnonzero(is_candidate.any(axis=1))
        j = np.flatnonzero(is_candidate.any(axis=0))
        is_candidate = is_candidate[np.ix_(i, j)]
        i = i + a.rows.start
        j = j + b.rows.start
        norms = np.sqrt(np.outer(left.squares[i], right.squares[j]))
        is_linked = is_candidate & (
            left.vectors[i] @ right.vectors[j].T / norms >= threshold
        )
        link_counts[i] += is_linked @ right.copies[j]
        link_counts[j + right_offset] += left.copies[i] @ is_linked
        new_i, new_j = np.nonzero(
            is_linked & (labels[i, None] != labels[j + right_offset])
        )
        labels = union_components(labels, i[new_i], j[new_j] + right_offset)
    result = pa.record_batch(
        {"vec_id": ids, "links": link_counts, "reached": ids[labels]}
    )
    return result.filter(link_counts > 0)


def _find_candidate_leaf_pairs(
    a: Interval, b: Interval, epsilon: float
) -> Iterator[tuple[Interval, Interval]]:
    gap = np.maximum(np.maximum(a.low - b.high, b.low - a.high), 0)
    if gap @ gap > epsilon * epsilon:
        return
    if not a.halves and not b.halves:
        yield a, b
        return
    for child_a in a.halves or [a]:
        for child_b in b.halves or [b]:
            if a is not b or child_a.rows.start <= child_b.rows.start:
                yield from _find_candidate_leaf_pairs(child_a, child_b, epsilon)
