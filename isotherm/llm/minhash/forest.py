"""An LSH forest over MinHash labels, based on Bawa, Condie and Ganesan (2005).

In each tree, a set has a 12-digit label with one digit per MinHash function. Sorting by label
flattens the tree: sets with a common prefix are adjacent, and more similar sets share longer
prefixes. Candidate pairs come from the shortest prefix whose bucket holds only a few sets, so
sparse buckets are scanned at depth four and dense ones at a greater depth.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm import arrays
from isotherm.llm.minhash.shingles import Similarity

# A label is two 64-bit integers: a root of four 16-bit digits and a branch of eight 8-bit digits.
ROOT_DEPTH, BRANCH_DEPTH = 4, 8

# Values of the ``kind`` column returned by ``Forest.scan``.
NEIGHBOUR, UNDER_ELDEST, CROWDED = 0, 1, 2

_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class Forest:
    """An LSH forest of ``trees`` trees that splits buckets with more than ``leaf_size`` sets.

    Two sets with Jaccard similarity ``s`` share a root in each tree with probability ``s ** 4``.
    """

    trees: int = 32
    leaf_size: int = 8

    def __post_init__(self) -> None:
        if not 2 <= self.trees <= 128 or self.leaf_size < 2:
            raise ValueError(
                "a forest needs 2 to 128 trees and leaves of at least 2 sets"
            )

    def labels(self, shingle_sets: Iterable[np.ndarray]) -> np.ndarray:
        """Return one row per shingle set, with the root and branch of each tree interleaved."""
        num_hashes = self.trees * (ROOT_DEPTH + BRANCH_DEPTH)
        multipliers = arrays.hash_uint64(
            np.arange(1, num_hashes + 1, dtype=np.uint64)
        ).astype(np.uint32)
        signatures = np.stack(
            [_compute_minhashes(shingles, multipliers | 1) for shingles in shingle_sets]
        )
        digits = arrays.hash_uint64(signatures.astype(np.uint64)).reshape(
            len(signatures), self.trees, -1
        )
        roots = digits[:, :, :ROOT_DEPTH].astype(np.uint16).view(np.uint64)
        branches = digits[:, :, ROOT_DEPTH:].astype(np.uint8).view(np.uint64)
        # Prefix each root with its tree index so that a single sort keeps each tree contiguous.
        roots = np.arange(self.trees, dtype=np.uint64)[:, None] << 56 | roots >> 8
        return (
            np.concatenate([roots, branches], axis=2)
            .view(np.int64)
            .reshape(len(signatures), -1)
        )

    def scan(self, labelled_docs: DataFrame, similarity: Similarity) -> DataFrame:
        """Sort and scan the trees for candidates, returning ``doc_id``, ``other`` and ``kind``.

        - ``NEIGHBOUR``: ``other`` is a candidate with a smaller id.
        - ``UNDER_ELDEST``: ``other`` is a candidate with the smallest id under their shared root.
        - ``CROWDED``: the document was not paired with every other document under its root.

        The trees are range-partitioned, so a label shared by many sets does not cause task skew.
        """
        exploded = labelled_docs.select(
            "*", F.explode(F.lit(list(range(self.trees)))).alias("tree")
        )
        entries = exploded.selectExpr(
            "labels[2 * tree] AS root",
            "labels[2 * tree + 1] AS branch",
            "doc_id",
            "size",
        )

        def scan_partition(batches):
            for batch in batches:
                yield from self._read_stretch(batch, similarity)

        sorted_entries = entries.orderBy("root", "branch", "doc_id")
        return sorted_entries.mapInArrow(
            scan_partition, "doc_id long, other long, kind byte"
        )

    def _read_stretch(self, batch: pa.RecordBatch, similarity: Similarity) -> Iterator:
        root, branch, ids, size = arrays.to_numpy_columns(
            batch, "root", "branch", "doc_id", "size"
        )

        def build_pairs(
            left: np.ndarray, right: np.ndarray, kind: int
        ) -> pa.RecordBatch:
            size_mask = similarity.sizes_fit(size[left], size[right])
            pair_ids = np.sort([ids[left[size_mask]], ids[right[size_mask]]], axis=0)
            kinds = np.full(pair_ids.shape[1], kind, np.int8)
            return pa.record_batch(
                {"doc_id": pair_ids[1], "other": pair_ids[0], "kind": kinds}
            )

        prefix_lengths = _common_prefix_lengths(root, branch)
        depth = self._leaf_depths(prefix_lengths)
        overflow_idx = np.flatnonzero(depth > ROOT_DEPTH)
        yield build_pairs(overflow_idx, overflow_idx, CROWDED)

        # Always pair a set with its predecessor under the same root, which shares the longest
        # prefix. Pair it with earlier sets only if they are in the same leaf.
        right = np.flatnonzero(prefix_lengths)
        common_len = prefix_lengths[right]
        for distance in range(1, self.leaf_size):
            yield build_pairs(right - distance, right, NEIGHBOUR)
            common_len = np.minimum(common_len, prefix_lengths[right - distance])
            right, common_len = (
                right[common_len >= depth[right]],
                common_len[common_len >= depth[right]],
            )

        root_group = np.cumsum(prefix_lengths == 0) - 1
        min_id_idx = np.lexsort((ids, root_group))[np.flatnonzero(prefix_lengths == 0)][
            root_group
        ]
        member_idx = np.flatnonzero(min_id_idx != np.arange(len(ids)))
        yield build_pairs(min_id_idx[member_idx], member_idx, UNDER_ELDEST)

    def _leaf_depths(self, prefix_lengths: np.ndarray) -> np.ndarray:
        """Return the minimum depth at which each entry's bucket fits within ``leaf_size``.

        The first and last buckets may extend beyond the batch, so they always count as oversized.
        """
        depth = np.full(len(prefix_lengths), ROOT_DEPTH)
        for level in range(ROOT_DEPTH, ROOT_DEPTH + BRANCH_DEPTH + 1):
            bucket = np.cumsum(prefix_lengths < level) - 1
            is_oversized = np.bincount(bucket) > self.leaf_size
            is_oversized[[0, -1]] = True
            depth += is_oversized[bucket]
        return depth


def _compute_minhashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature of a shingle set.

    The shingles are already hashed, so multiplying by an odd number is an adequate permutation.
    """
    odd_hashes = (shingles >> 32).astype(np.uint32) | 1
    signature = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
        np.minimum(
            signature,
            (odd_hashes[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers).min(
                axis=0
            ),
            out=signature,
        )
    return signature


def _common_prefix_lengths(root: np.ndarray, branch: np.ndarray) -> np.ndarray:
    """Count the leading digits each label shares with the previous one; 0 if the roots differ."""
    diff_bits = (branch ^ np.roll(branch, 1)).view(np.uint64)
    equal_digits = sum(
        diff_bits >> 8 * byte_shift == 0 for byte_shift in range(BRANCH_DEPTH)
    )
    return np.where(arrays.is_run_start(root), 0, ROOT_DEPTH + equal_digits)
