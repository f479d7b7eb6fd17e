import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from isotherm.llm import queries
from isotherm.llm.tokens import arrow_files, packing
from isotherm.llm.tokens.best_fit import plan_best_fit
from isotherm.llm.tokens.counting import TokenCounter, count_tokens
from isotherm.llm.tokens.encoding import Encoder
from isotherm.llm.tokens.words import read_tokenizer_json, tokenizer_path
from tests.llm.support import (
    edge_case_rows,
    collect_by_id,
    write_corpus,
    document_table,
    documents,
    edge_case_texts,
    generate_text,
)
from tests.support import assert_rows_equal

BYTES, WORDS = map(tokenizer_path, [queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER])
REFERENCE_TOKENIZERS = {path: Tokenizer.from_file(path) for path in (BYTES, WORDS)}

FRAGMENTS = [
    *"  \n\t'~aas1.é\u0301\u00a0\u2003\x85Σİ",
    "'ll",
    " the",
    "<|endoftext|>",
    "<|end",
]
EDGE_CASE_TEXTS = st.lists(
    st.lists(
        st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
    ).map("".join),
    min_size=1,
    max_size=6,
)


def reference_token_ids(path, text):
    return REFERENCE_TOKENIZERS[path].encode(text or "", add_special_tokens=False).ids


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(read_tokenizer_json(BYTES))


@pytest.fixture(scope="module")
def encoders():
    return {
        path: Encoder(read_tokenizer_json(path), 7) for path in REFERENCE_TOKENIZERS
    }


@pytest.fixture(scope="module")
def texts(sample_texts):
    return (
        sample_texts | edge_case_texts() | {20_000: "a<|endoftext|> b <|startoftext|>"}
    )


@pytest.fixture(scope="module")
def folder(texts, tmp_path_factory):
    table = document_table(edge_case_rows(texts))
    return write_corpus(tmp_path_factory.mktemp("tokens"), documents=table)


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(batch=EDGE_CASE_TEXTS)
def test_vectorized_bpe_counts_match_reference_tokenizer(counter, batch):
    assert counter.count(pa.array(batch)).tolist() == [
        len(reference_token_ids(BYTES, text)) for text in batch
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(batch=EDGE_CASE_TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoders, batch):
    for path, encoder in encoders.items():
        ids, offsets = encoder.encode(pa.array(batch))
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [reference_token_ids(path, text) + [7] for text in batch]


def test_rejects_unsupported_tokenizers(session, tmp_path):
    non_splitting_tokenizer = Tokenizer.from_file(WORDS)
    non_splitting_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    non_splitting_tokenizer.save(str(tmp_path / "across.json"))
    with pytest.raises(ValueError, match="across the spaces"):
        read_tokenizer_json(str(tmp_path / "across.json"))
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(session, {}), WORDS)


def test_counts_tokens_for_every_row(session, folder, texts):
    counts = [
        (doc_id, text or "", len(reference_token_ids(BYTES, text)))
        for doc_id, text in edge_case_rows(texts)
    ]
    expected = [(doc_id, len(text.encode()), n, n > 1024) for doc_id, text, n in counts]
    assert_rows_equal(queries.token_counts(session, folder), expected)


def test_token_ids_round_trip_in_corpus_order(session, folder, texts):
    expected, start = {}, 0
    for doc_id in sorted(texts):
        ids = reference_token_ids(BYTES, texts[doc_id]) + [0]
        expected[doc_id], start = (start, len(ids), checksum(ids)), start + len(ids)
    actual_df = queries.stored_tokens(session, folder)
    assert collect_by_id(actual_df, "start", "n_tokens", "ids_crc32") == expected


def test_sequences_and_masks_support_zero_copy_random_access(session, tmp_path):
    texts = {n: "!" + generate_text(n, n * 7 % 40) for n in range(30)} | {30: None}
    output_dir = tmp_path / "a folder"
    layout = arrow_files.TokenFileLayout(8, sequences_per_batch=3)
    arrow_files.write_token_files(
        documents(session, texts), str(output_dir), BYTES, 0, layout
    )
    token_stream = []
    for path in sorted(output_dir.glob("*.arrow")):
        with arrow_files.TokenFile(str(path)) as file:
            allocated_before = pa.total_allocated_bytes()
            sequences = [file.sequence(index) for index in reversed(range(len(file)))][
                ::-1
            ]
            assert pa.total_allocated_bytes() - allocated_before < 1024
            assert all(len(ids) == len(mask) == 8 for ids, mask in sequences)
            assert not any(ids.flags.owndata for ids, _ in sequences)
            assert all(mask.false_count == 0 for _, mask in sequences[:-1])
            token_stream += [
                x for ids, mask in sequences for x in ids[: mask.true_count].tolist()
            ]
    expected = {
        doc_id: reference_token_ids(BYTES, text) + [0] for doc_id, text in texts.items()
    }
    assert token_stream == sum(expected.values(), [])
    stored = collect_by_id(arrow_files.read_documents(session, str(output_dir)), "ids")
    assert {
        doc_id: np.frombuffer(ids, "<u4").tolist() for doc_id, ids in stored.items()
    } == expected


def test_rejects_non_empty_output_directory(session, tmp_path):
    Path(tmp_path, "keep.txt").touch()
    with pytest.raises(ValueError, match="not empty"):
        arrow_files.write_token_files(documents(session, {}), str(tmp_path), BYTES, 0)


def reference_bin_packing(lengths, capacity):
    """Return the sorted bin loads produced by standard best-fit decreasing."""
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, load in enumerate(bin_loads) if load + length <= capacity
        ]
        if candidate_bins:
            bin_loads[max(candidate_bins, key=bin_loads.__getitem__)] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


@pytest.mark.parametrize("capacity", [1, 7, 16, 100])
def test_batched_best_fit_plan_matches_per_item_packing(capacity):
    rng = random.Random(capacity)
    for _ in range(50):
        lengths = rng.choices(
            [rng.randint(1, capacity) for _ in range(6)], k=rng.randint(0, 80)
        )
        bin_loads = Counter()
        for run in plan_best_fit(Counter(lengths), capacity):
            for item in range(run.count):
                window, slot = divmod(item, run.per_window)
                assert (
                    bin_loads[run.first_window + window]
                    == run.first_offset + slot * run.length
                )
                bin_loads[run.first_window + window] += run.length
        assert sorted(bin_loads) == list(range(len(bin_loads)))
        assert sorted(bin_loads.values()) == reference_bin_packing(lengths, capacity)


def test_packed_chunks_are_contiguous_and_cover_each_token_once(session, folder, texts):
    chunks = queries.packed_pieces(session, folder).orderBy("offset").collect()
    expected = []
    for doc_id, text in texts.items():
        ids = reference_token_ids(WORDS, text) + [2]
        doc_chunks = {
            start: ids[start : start + 4096] for start in range(0, len(ids), 4096)
        }
        expected += [
            (doc_id, offset, len(tokens), checksum(tokens), len(ids))
            for offset, tokens in doc_chunks.items()
        ]
    actual = [(c.doc_id, c.start, c.length, c.ids_crc32, c.doc_tokens) for c in chunks]
    assert_rows_equal(actual, expected)
    sequence_lengths = defaultdict(int)
    for chunk in chunks:
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert sorted(sequence_lengths.values()) == reference_bin_packing(
        [chunk.length for chunk in chunks], 4096
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(session):
    docs_df = documents(session, {1: "a " * 9, 2: "b " * 4, 3: "c " * 4, 4: None})
    packed_df = packing.pack_chunks(
        packing.chunk_documents(docs_df, WORDS, 2, window=6), window=6
    )
    sequences = collect_by_id(
        packing.assemble_sequences(packed_df, pad_id=1, window=6), "doc_ids", "ids"
    )
    a, b, c = reference_token_ids(WORDS, "a b c")
    actual = {
        n: (doc_ids, np.frombuffer(ids, "<u4").tolist())
        for n, (doc_ids, ids) in sequences.items()
    }
    assert actual == {
        0: ([1], [a] * 6),
        1: ([2, 4], [b, b, b, b, 2, 2]),
        2: ([3], [c, c, c, c, 2, 1]),
        3: ([1], [a, a, a, 2]),
    }
