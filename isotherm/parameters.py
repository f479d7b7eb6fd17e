"""Validation of caller-supplied query parameters."""

from __future__ import annotations


def validate_int_range(name: str, value: int, low: int, high: int) -> int:
    """Return ``value`` if it is an integer in ``[low, high]``; otherwise raise ``ValueError``."""
    if (
        isinstance(value, bool)
        or not isinstance(value, int)
        or not low <= value <= high
    ):
        raise ValueError(
            f"{name} must be a whole number from {low} to {high}, not {value!r}"
        )
    return value
