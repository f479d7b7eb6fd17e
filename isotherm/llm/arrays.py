"""Numpy helpers for the work inside a task.

Many short sequences are held as one flat array and ``offsets``: sequence ``i`` runs from
``offsets[i]`` to ``offsets[i + 1]``. That is also Arrow's layout, so nothing needs copying.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEGABYTE = 1 << 20
SPACE = 0x20


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The raw bytes of each sequence."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_numpy_columns(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_sequence(lengths: np.ndarray) -> np.ndarray:
    """For each element, its position in its own sequence."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def sum_per_sequence(
    values: np.ndarray, offsets: np.ndarray, dtype=np.float64
) -> np.ndarray:
    """The sum of each sequence; 0 for an empty one."""
    totals = np.zeros(len(offsets) - 1, dtype)
    filled = offsets[:-1] < offsets[1:]
    totals[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return totals


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    opens = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=opens[1:])
    return opens


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Slices of consecutive items, each no larger in total than ``limit`` plus its first item."""
    starts = np.flatnonzero(is_run_start(np.cumsum(sizes, dtype=np.int64) // limit))
    return (slice(*ends) for ends in pairwise([*starts.tolist(), len(sizes)]))


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in blocks of about ``limit`` bytes of ``text``, to bound memory."""
    for batch in batches:
        for rows in slice_by_size(pc.binary_length(batch["text"]).to_numpy(), limit):
            yield batch[rows]
    # The worker lives on, and would otherwise keep the peak of every job that it has served.
    pa.default_memory_pool().release_unused()


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """For each position, the eight bytes from there as one number. Zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of unsigned 64-bit values that never collides."""
    # The shifts and multipliers of the SplitMix64 finalizer.
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def normalize_case_and_whitespace(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case, and tab to carriage return as spaces."""
    lowered = data | ((data - ord("A") < 26).view(np.uint8) << 5)
    lowered[data - ord("\t") < 5] = SPACE
    return lowered
