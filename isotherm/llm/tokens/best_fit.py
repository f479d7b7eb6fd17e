"""Best-fit decreasing bin packing, computed from a length histogram rather than individual items.

Items of equal length are interchangeable, as are identically filled windows, so the plan assigns
whole ranges of them at once. The result is equivalent to placing the items one by one, but the
plan's size and cost depend only on the window capacity.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assignment of ``count`` items of equal ``length``, starting at ``first_item``, to consecutive windows.

    Each window from ``first_window`` onward gets ``per_window`` items, starting at ``first_offset``.
    """

    length: int
    first_item: int
    count: int
    first_window: int
    per_window: int
    first_offset: int


class OpenWindows:
    """Ranges of partially filled windows, indexed by remaining capacity in a segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = {}

    def add(self, free_space: int, windows: range) -> None:
        if free_space and windows:
            self._runs.setdefault(free_space, []).append(windows)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fit range for ``length`` as ``(free_space, windows)``, or return None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._leaves
        windows = self._runs[free_space].pop()
        self._refresh(free_space)
        return free_space, windows

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(self._most_room[2 * node : 2 * node + 2])


def plan_best_fit(counts: Mapping[int, int], capacity: int) -> Iterator[Placement]:
    """Assign ``counts[length]`` items of each length, longest first, to windows numbered from 0."""
    if not all(1 <= length <= capacity for length in counts):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    open_windows, n_windows = OpenWindows(capacity), 0
    for length in sorted(counts, reverse=True):
        n_placed = 0
        while n_remaining := counts[length] - n_placed:
            best_fit = open_windows.take_tightest(length)
            if best_fit is None:
                new_windows = range(
                    n_windows, n_windows + max(1, n_remaining // (capacity // length))
                )
                best_fit = (capacity, new_windows)
                n_windows = new_windows.stop
            free_space, windows = best_fit
            # Adding an item only reduces free space, so a window stays the best fit until no more fit.
            per_window = min(free_space // length, n_remaining)
            used = windows[: n_remaining // per_window]
            yield Placement(
                length,
                n_placed,
                per_window * len(used),
                used.start,
                per_window,
                capacity - free_space,
            )
            n_placed += per_window * len(used)
            open_windows.add(free_space, windows[len(used) :])
            open_windows.add(free_space - per_window * length, used)
