"""Exact byte-level substring deduplication: remove every passage that has occurred before."""

from isotherm.llm.substrings.dedup import cut_repeats, drop_repeats, repeated_spans

__all__ = ["cut_repeats", "drop_repeats", "repeated_spans"]
