"""Word-level caching, so that each distinct word is tokenized once rather than per occurrence.

If a tokenizer never merges across the space before a word, tokenizing word by word gives the same
tokens as tokenizing the full text. Most words in a corpus are duplicates, so this saves most of the work.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from isotherm.llm.arrays import (
    MEGABYTE,
    SPACE,
    to_binary_array,
    get_bytes_and_offsets,
    slice_by_size,
)

BLOCK_BYTES = 8 * MEGABYTE

_CACHE_BYTES = 48 * MEGABYTE
_UNCACHED_BATCH_BYTES = 128 * 1024

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

# Whitespace edge cases that tokenize differently after splitting if the tokenizer looks across spaces.
_PROBE_TEXT = (
    "It's one of the  two\n\n in a row . . . 1 000 'll\t and é ́ ΟΣ Σ in the end "
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON, raising ``ValueError`` if splitting a text into words changes its tokens."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    words = split_words(pa.array([_PROBE_TEXT]))[0].cast(pa.string()).to_pylist()
    tokenizer = load(tokenizer_json)
    text_ids, *ids_per_word = (
        tokenizer.encode(x, add_special_tokens=False).ids for x in [_PROBE_TEXT, *words]
    )
    if text_ids != sum(ids_per_word, []):
        raise ValueError(f"{path} forms tokens across the spaces between words")
    return tokenizer_json


def load(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each word's leading space; return the words and each text's offsets into them."""
    data, offsets = get_bytes_and_offsets(texts)
    space_idx = np.flatnonzero((data[:-1] == SPACE) & (data[1:] > SPACE))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_idx[~np.isin(data[space_idx + 1], _UNICODE_SPACE_LEAD_BYTES)]] = (
        True
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class WordCache:
    """Memoizes ``compute`` per word. New results are no longer cached once the size limit is reached."""

    def __init__(self, compute: Callable[[list[str]], pa.Array]):
        self._compute = compute
        self._words = pa.array([], pa.binary())
        self._results = compute([])

    def results(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        # Probe with the cached words so the hash table is no larger than the current batch.
        dict_idx = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(dict_idx >= 0)
        is_miss = np.ones(len(dict_encoded.dictionary), bool)
        is_miss[dict_idx[cache_hits]] = False
        new_words = dict_encoded.dictionary.filter(is_miss)
        new_results = [
            self._compute(new_words[chunk].cast(pa.string()).to_pylist())
            for chunk in slice_by_size(
                pc.binary_length(new_words).to_numpy(), _UNCACHED_BATCH_BYTES
            )
        ]
        word_results = pa.concat_arrays([self._results.take(cache_hits), *new_results])
        if self._words.nbytes + self._results.nbytes < _CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._results = pa.concat_arrays([self._results, *new_results])
        result_idx = np.empty(len(word_results), np.int32)
        result_idx[np.append(dict_idx[cache_hits], np.flatnonzero(is_miss))] = (
            np.arange(len(word_results))
        )
        return word_results.take(result_idx[dict_encoded.indices.to_numpy()])
