"""Encode full texts to token ids, matching the output of the ``tokenizers`` library."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from isotherm.llm.tokens.words import WordCache, load, read_tokenizer_json, split_words
from isotherm.llm.workers import WorkerSingleton

ID_TYPE = np.dtype("<u4")

_ID_LIST_TYPE = pa.list_(pa.uint32())
_WORDS_PER_CALL = 256
_SEPARATOR = " ~"


class Encoder:
    """Encodes texts and appends ``eos_id`` to each, without adding other special tokens."""

    def __init__(self, tokenizer_json: str, eos_id: int):
        # Spark already runs one task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = load(tokenizer_json)
        self._end_id = eos_id
        self._separator_ids = self._ids(_SEPARATOR)
        self._cache = WordCache(self._encode_words)
        self.greatest_id = max(eos_id, *self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and each text's offsets into it."""
        words, word_offsets = split_words(texts)
        encoded = self._cache.results(words)
        offsets = encoded.offsets.to_numpy()[word_offsets]
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], self._end_id)
        return ids.astype(ID_TYPE, copy=False), offsets + np.arange(len(offsets))

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Encode words, batching those a separator can safely delimit since per-call overhead dominates."""
        is_unbatchable = np.array(
            [word[0] != " " or _SEPARATOR[1] in word for word in words], bool
        )
        order = np.argsort(is_unbatchable, kind="stable")
        ordered_words = [words[i] for i in order.tolist()]
        n_batchable = int((~is_unbatchable).sum())
        encoded_batches = [
            self._together(
                ordered_words[start : min(start + _WORDS_PER_CALL, n_batchable)]
            )
            for start in range(0, n_batchable, _WORDS_PER_CALL)
        ]
        encoded = pa.concat_arrays(
            [*encoded_batches, self._one_by_one(ordered_words[n_batchable:])]
        )
        return encoded.take(np.argsort(order))

    def _together(self, words: list[str]) -> pa.Array:
        ids = np.array(self._ids(_SEPARATOR.join(["", *words, ""])), np.uint32)
        separator_idx = np.flatnonzero(ids == self._separator_ids[-1])
        if len(self._separator_ids) > 1 or len(separator_idx) != len(words) + 1:
            return self._one_by_one(words)
        offsets = separator_idx - np.arange(len(separator_idx))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.delete(ids, separator_idx)
        )

    def _one_by_one(self, words: list[str]) -> pa.Array:
        return pa.array([self._ids(word) for word in words], _ID_LIST_TYPE)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, eos_id: int
) -> WorkerSingleton:
    """Make an ``Encoder`` available on the executors. Only the driver needs the tokenizer file."""
    return WorkerSingleton(spark, Encoder, read_tokenizer_json(tokenizer_file), eos_id)
