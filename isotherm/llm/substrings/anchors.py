"""Minimizer anchors for matching duplicate substrings without shuffling every substring.

A window is the fixed-length substring at a given position. Its anchor is the hash of a
content-defined part of the window (a minimizer), so identical windows have the same anchor.
Consecutive windows usually share a minimizer, so they form a run that is shuffled as one short text
segment.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from isotherm.llm.arrays import sliding_uint64, is_run_start, hash_uint64

ANCHOR_BYTES = 32

# Periodic text repeats the same anchor. Its runs are merged up to roughly this many windows.
MAX_JOINED_WINDOWS = 1024

_STRIDE = 1 << 15


class WindowRuns(NamedTuple):
    """Runs of consecutive windows, each with its ``document``, ``start`` and number of ``windows``.

    ``weight`` is the number of times the ``anchor`` was selected. A run can contain duplicate
    windows only if its weight is greater than 1.
    """

    document: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    weight: np.ndarray


def find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> WindowRuns:
    """Group all windows of ``window_size`` bytes that lie within a single document into runs."""
    words = sliding_uint64(data)
    minimizer_pos = _select_minimizers(words, window_size)
    start_limits = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    is_boundary = np.append(is_run_start(minimizer_pos), True)
    is_boundary[np.minimum(np.append(offsets, start_limits), len(minimizer_pos))] = True
    boundaries = np.flatnonzero(is_boundary)
    doc_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < start_limits[doc_idx]
    doc_idx = doc_idx[in_bounds]
    start = boundaries[:-1][in_bounds]
    window_counts = np.diff(boundaries)[in_bounds]
    anchor = hash_substrings(words, minimizer_pos[start], ANCHOR_BYTES)
    start -= offsets[doc_idx]
    is_new_run = (
        is_run_start(anchor)
        | is_run_start(doc_idx)
        | is_run_start(start // MAX_JOINED_WINDOWS)
    )
    run_starts = np.flatnonzero(is_new_run)
    window_counts = np.add.reduceat(window_counts, run_starts)
    weight = np.diff(run_starts, append=len(start))
    return WindowRuns(
        doc_idx[run_starts],
        start[run_starts],
        window_counts,
        anchor[run_starts],
        weight,
    )


def hash_substrings(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-byte substrings at ``starts``, using words from ``sliding_uint64``."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, length, 8):
        hashes = hash_uint64(hashes + words[starts + min(offset, length - 8)])
    return hashes.view(np.int64)


def _select_minimizers(words: np.ndarray, window_size: int) -> np.ndarray:
    """Return each window's leftmost minimum-hash position among those where an anchor fits."""
    num_candidates = window_size - ANCHOR_BYTES + 1
    minimizer_pos = np.empty(max(len(words) - window_size + 1, 0), np.uint32)
    positions = np.arange(_STRIDE + num_candidates, dtype=np.uint32)
    for start in range(0, len(minimizer_pos), _STRIDE):
        end = min(start + _STRIDE, len(minimizer_pos))
        hashes = words[start : end + num_candidates - 1] * np.uint64(0x9E3779B97F4A7C15)
        sliding_min = (hashes >> 48).astype(np.uint32) << 16 | positions[: len(hashes)]
        width = 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
            width += step
        minimizer_pos[start:end] = (sliding_min & 0xFFFF) + start
    return minimizer_pos
