"""Exact token counts for a byte-level BPE tokenizer, with merges vectorized across pre-tokens."""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.arrays import (
    rebatch_by_bytes,
    lengths_to_offsets,
    is_run_start,
    sum_per_sequence,
)
from isotherm.llm.rows import sanitize_utf8
from isotherm.llm.tokens.words import (
    BLOCK_BYTES,
    WordCache,
    load,
    read_tokenizer_json,
    split_words,
)
from isotherm.llm.workers import WorkerSingleton

_NO_MERGE = np.iinfo(np.int32).max
_UNSUPPORTED_BPE_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8 text size) and ``n_tokens`` for each row.

    No BOS or EOS token is added, and a special token that appears in the text counts as one token.
    Null and empty texts have zero tokens, and long texts are not truncated. Each input row produces
    one output row, even if its id is null or duplicated. No shuffle is required.
    """
    tokenizer_json = read_tokenizer_json(tokenizer_file)
    config = json.loads(tokenizer_json)
    model = config["model"]
    if (
        model["type"] != "BPE"
        or config["normalizer"]
        or any(map(model.get, _UNSUPPORTED_BPE_OPTIONS))
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    counter = WorkerSingleton(docs.sparkSession, TokenCounter, tokenizer_json)

    def count_partition(batches):
        for batch in rebatch_by_bytes(batches, BLOCK_BYTES):
            counts = pa.array(counter.get().count(batch["text"]))
            yield batch.drop_columns("text").append_column("n_tokens", counts)

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    texts = docs.select(
        F.col("doc_id").cast("long"), n_bytes, sanitize_utf8().alias("text")
    )
    return texts.mapInArrow(count_partition, "doc_id long, n_bytes long, n_tokens long")


class TokenCounter:
    """Counts tokens by running the tokenizer's own pre-tokenizer and applying BPE merges in NumPy."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        special_tokens = sorted(
            (x["content"] for x in config["added_tokens"]), key=len, reverse=True
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._split = load(tokenizer_json).pre_tokenizer.pre_tokenize_str
        self._merges = MergeTable(config["model"]["vocab"], config["model"]["merges"])
        self._cache = WordCache(self._count_words)

    def count(self, texts: pa.Array) -> np.ndarray:
        words, offsets = split_words(texts)
        return sum_per_sequence(
            self._cache.results(words).to_numpy(), offsets, np.int64
        )

    def _count_words(self, words: list[str]) -> pa.Array:
        pre_tokens, offsets, special_counts = [], [0], []
        for word in words:
            text_parts = self._specials.split(word)
            pre_tokens += [
                pre_token for part in text_parts for pre_token, _ in self._split(part)
            ]
            offsets.append(len(pre_tokens))
            special_counts.append(len(text_parts) - 1)
        bpe_counts = sum_per_sequence(
            self._merges.surviving_symbols(pre_tokens), np.array(offsets), np.int32
        )
        return pa.array(bpe_counts + np.array(special_counts, np.int32))


class MergeTable:
    """BPE merge rules stored as sorted arrays for vectorized pair lookups."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        keys = np.array(
            [vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64
        )
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)
        self._merged = np.array([vocabulary[a + b] for a, b in pairs], np.int32)
        char_to_id = {
            ord(token): token_id
            for token, token_id in vocabulary.items()
            if len(token) == 1
        }
        self._symbols = np.zeros(max(char_to_id) + 1, np.int32)
        self._symbols[list(char_to_id)] = list(char_to_id.values())

    def surviving_symbols(self, pre_tokens: list[str]) -> np.ndarray:
        """Return the number of symbols in each pre-token after all merges are applied.

        The pre-tokens are stored in one ragged array, and ``ranks`` holds the merge rank of each
        symbol paired with the next. Each iteration merges every occurrence of each pre-token's
        lowest-ranked pair. Pre-tokens with no mergeable pair are dropped from the array.
        """
        lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        symbols = self._symbols[
            np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        ]
        ranks = self._rank(symbols, np.roll(symbols, -1))
        ranks[lengths_to_offsets(lengths)[1:] - 1] = _NO_MERGE
        symbol_counts = lengths.copy()
        active_idx = np.arange(len(pre_tokens))
        while len(active_idx):
            starts = lengths_to_offsets(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            can_merge = min_ranks != _NO_MERGE
            keep_mask = np.repeat(can_merge, lengths)
            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero((ranks == np.repeat(min_ranks, lengths)) & keep_mask)
            )
            symbols[merge_idx] = self._merged[ranks[merge_idx]]
            ranks[merge_idx] = -1
            keep_mask[merge_idx + 1] = False
            lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)[can_merge]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            active_idx = active_idx[can_merge]
            symbol_counts[active_idx] = lengths
            self._rank_around(np.flatnonzero(ranks < 0), symbols, ranks)
            ranks[np.cumsum(lengths) - 1] = _NO_MERGE
        return symbol_counts

    def _rank_around(
        self, positions: np.ndarray, symbols: np.ndarray, ranks: np.ndarray
    ) -> None:
        ranks[positions - 1] = self._rank(symbols[positions - 1], symbols[positions])
        ranks[positions] = self._rank(
            symbols[positions], symbols.take(positions + 1, mode="wrap")
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        idx = np.searchsorted(self._keys, keys)
        return np.where(self._keys[idx] == keys, self._ranks[idx], _NO_MERGE)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of consecutive positions (as in ``aaaa``), starting with the first."""
    index = np.arange(len(positions))
    run_start = np.maximum.accumulate(
        np.where(is_run_start(positions - index), index, 0)
    )
    return positions[(index - run_start) & 1 == 0]
