"""Normalize text for the scoring models into a sequence of words followed by an end marker."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from isotherm.llm.arrays import (
    SPACE,
    to_binary_array,
    get_bytes_and_offsets,
    normalize_case_and_whitespace,
)

END_BYTE = ord("\n")


def token_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized bytes and offsets of the texts.

    Each word is followed by one space, and each text ends with ``END_BYTE``. Words are split on
    ASCII whitespace (space, and tab through carriage return), and A-Z is lowercased.
    """
    data, offsets = get_bytes_and_offsets(texts)
    terminators = np.tile(np.uint8([SPACE, END_BYTE]), len(texts))
    data = np.insert(
        normalize_case_and_whitespace(data), np.repeat(offsets[1:], 2), terminators
    )
    data = data[(data != SPACE) | ~np.roll(_is_token_end(data), 1)]
    return data, np.append(0, np.flatnonzero(data == END_BYTE) + 1)


def split_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split ``token_bytes`` output into tokens (with trailing delimiters) and per-text offsets."""
    boundaries = np.append(0, np.flatnonzero(_is_token_end(data)) + 1)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _is_token_end(data: np.ndarray) -> np.ndarray:
    return (data == SPACE) | (data == END_BYTE)
