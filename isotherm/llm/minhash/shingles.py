"""Hashed word shingles and the Jaccard similarity threshold for matching shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from isotherm.llm import arrays

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Match criteria: shingle size in ``words`` and minimum Jaccard similarity in ``percent``."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent from 1 to 100")

    def largest_partner(self, size: Column, overlap: Column) -> Column:
        """Return the largest set size that matches a set of ``size``, given their ``overlap``."""
        return (
            F.floor((100 + self.percent) * overlap.cast("long") / self.percent) - size
        )

    def sizes_fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return 100 * np.minimum(left, right) >= self.percent * np.maximum(left, right)


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than ``shingle_size`` words produces a single shingle of all its words. A text
    with no words produces an empty set.
    """
    hashes, offsets = _word_hashes(*arrays.get_bytes_and_offsets(texts))
    padded = np.insert(hashes, np.repeat(offsets[1:], shingle_size - 1), 0)
    shingles = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        shingles = shingles * _GOLDEN_RATIO_64 + padded[shift : shift + len(shingles)]
    starts = offsets[:-1] + (shingle_size - 1) * np.arange(len(texts))
    counts = np.maximum(np.diff(offsets) - shingle_size + 1, np.diff(offsets) > 0)
    for start, count in zip(starts.tolist(), counts.tolist()):
        sorted_shingles = np.sort(shingles[start : start + count])
        yield sorted_shingles[arrays.is_run_start(sorted_shingles)]


def _word_hashes(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash, summed over its 8-byte chunks, and each text's word offsets."""
    delimited = np.insert(
        arrays.normalize_case_and_whitespace(data), offsets, arrays.SPACE
    )
    is_space = delimited == arrays.SPACE
    starts, ends = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    chunk_counts = (ends - starts + 7) >> 3
    chunk_idx = arrays.positions_in_sequence(chunk_counts)
    chunk_starts = np.repeat(starts, chunk_counts) + 8 * chunk_idx
    padding_bits = 8 * np.maximum(chunk_starts + 8 - np.repeat(ends, chunk_counts), 0)
    content_hashes = arrays.hash_uint64(
        arrays.sliding_uint64(delimited)[chunk_starts] << padding_bits.view(np.uint64)
    )
    chunk_hashes = arrays.hash_uint64(
        content_hashes
        + (64 * chunk_idx + padding_bits + 1).view(np.uint64) * _GOLDEN_RATIO_64
    )
    word_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    return (
        arrays.sum_per_sequence(
            chunk_hashes, arrays.lengths_to_offsets(chunk_counts), np.uint64
        ),
        word_offsets,
    )
