"""Fixed-depth suffix sorting using bucket-pointer refinement.

Based on Schürmann and Stoye, "An Incomplex Algorithm for Fast Suffix Array Construction" (2007).
"""

from __future__ import annotations

import numpy as np

from isotherm.llm.arrays import sliding_uint64, is_run_start

# Two bucket pointers and a position must fit in one 64-bit sort key.
MAX_BYTES = (1 << 21) - 1


def bucket_pointers(
    data: np.ndarray, suffix_lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Return the start of each suffix's bucket in the suffix array sorted on ``depth`` bytes.

    ``suffix_lengths`` holds the number of bytes from each position to the end of its own string.
    For suffixes of at least ``depth`` bytes, comparing pointers is equivalent to comparing their
    first ``depth`` bytes. Pointers of shorter suffixes are undefined.

    Suffixes are initially bucketed by their first few bytes. A bucket sorted on ``sorted_depth``
    bytes is then split by the pointers of the suffixes at offset ``sorted_depth`` and beyond. Each
    iteration reuses the pointers refined by the previous one, so the depth grows geometrically.
    """
    if len(data) > MAX_BYTES:
        raise ValueError(f"at most {MAX_BYTES} bytes can be sorted at once")
    bits = max(len(data).bit_length(), 1)
    sorted_depth = min(depth, (64 - bits) // 8)
    pointers = np.zeros(len(data), np.uint64)
    suffixes = np.flatnonzero(suffix_lengths >= sorted_depth)
    keys = sliding_uint64(data, ">")[suffixes] >> (64 - 8 * sorted_depth)
    while len(suffixes):
        packed = np.sort(keys << bits | suffixes.view(np.uint64))
        suffixes = (packed & ((1 << bits) - 1)).view(np.int64)
        old_pointers = pointers[suffixes]
        is_bucket_start = is_run_start(packed >> bits)
        pointers[suffixes] = (
            old_pointers
            + _run_starts(is_bucket_start)
            - _run_starts(is_run_start(old_pointers))
        )
        if sorted_depth == depth:
            break
        next_depth = min(depth, sorted_depth * (64 // bits - 1))
        is_singleton = is_bucket_start & np.append(is_bucket_start[1:], True)
        suffixes = suffixes[~is_singleton & (suffix_lengths[suffixes] >= next_depth)]
        keys = pointers[suffixes]
        for offset in range(sorted_depth, next_depth, sorted_depth):
            keys = (
                keys << bits
                | pointers[suffixes + min(offset, next_depth - sorted_depth)]
            )
        sorted_depth = next_depth
    return pointers


def first_occurrences(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Return the first position of each distinct window of ``length`` bytes, in ascending order."""
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    window_starts = np.flatnonzero(suffix_lengths >= length)
    buckets = bucket_pointers(data, suffix_lengths, length)[window_starts].view(
        np.int64
    )
    first_positions = np.full(len(data), len(data))
    np.minimum.at(first_positions, buckets, window_starts)
    return window_starts[first_positions[buckets] == window_starts]


def _run_starts(is_start: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(is_start), dtype=np.uint32) * is_start)
