import hashlib
import random
import re

import numpy as np
import pytest

from isotherm.llm import queries
from isotherm.llm.substrings import drop_repeats, repeated_spans
from isotherm.llm.substrings.suffix_sort import bucket_pointers
from tests.llm.support import (
    edge_case_rows,
    collect_by_id,
    write_corpus,
    document_table,
    documents,
    edge_case_texts,
    generate_text,
)


def brute_force_duplicate_spans(texts, length=100):
    """Return the duplicate byte spans in each document by tracking all previously seen windows."""
    seen, spans = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
    return spans


def texts_with_duplicate_spans():
    passage = generate_text(7, 80)
    return {
        20_001: f"{generate_text(2, 30)}<{passage}>{generate_text(3, 30)}",
        20_002: f"[{passage[:99]}]",
        20_003: f"({passage[5:105]})",
        20_004: passage[:100] + passage[300:400] + "|" + passage[150:260],
        20_005: passage[200:260],
        20_006: passage[260:320],
        20_007: f"{generate_text(4, 40)} + {generate_text(4, 40)}",
        20_008: "a" * 101,
        **{
            21_000
            + n: f"{generate_text(n, 9)} {passage[n:250]} {generate_text(-n - 50, 9)}"
            for n in range(30)
        },
    }


@pytest.mark.parametrize("depth", [1, 9, 100])
@pytest.mark.parametrize("size", [150, 70_000])
def test_bucket_pointers_order_suffixes_lexicographically(depth, size):
    rng = random.Random(depth)
    data = b"".join(rng.choices([b"ab" * 30, b"a" * 45, b"\xff\x00", b"c"], k=size))[
        :size
    ]
    suffix_lengths = np.append(np.arange(120, 0, -1), np.arange(size - 120, 0, -1))
    pointers = bucket_pointers(
        np.frombuffer(data, np.uint8), suffix_lengths, depth
    ).tolist()
    ranked = sorted(
        {
            (data[i : i + depth], pointers[i])
            for i in np.flatnonzero(suffix_lengths >= depth)
        }
    )
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(ranked, ranked[1:]))


def test_digests_match_brute_force(session, sample_texts, tmp_path):
    texts = sample_texts | edge_case_texts() | texts_with_duplicate_spans()
    expected = {}
    for doc_id, spans in brute_force_duplicate_spans(texts).items():
        retained_bytes = bytearray((texts[doc_id] or "").encode())
        size = len(retained_bytes)
        for start, end in reversed(spans):
            del retained_bytes[start:end]
        expected[doc_id] = (
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
    assert [expected[doc_id][1:3] for doc_id in (20_002, 20_003, 20_004)] == [
        (0, 0),
        (100, 1),
        (310, 2),
    ]
    corpus_dir = write_corpus(tmp_path, documents=document_table(edge_case_rows(texts)))
    actual_df = queries.repeated_substrings(session, corpus_dir)
    assert (
        collect_by_id(actual_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


@pytest.mark.parametrize("length, crowd", [(100, 3), (32, 1)])
def test_finds_all_duplicate_spans_with_skewed_anchors(session, length, crowd):
    texts = texts_with_duplicate_spans() | {1: "ab " * 3000, 2: "a" * 3000}
    actual = collect_by_id(
        repeated_spans(documents(session, texts), length, crowd), "spans"
    )
    expected = {
        doc_id: spans
        for doc_id, spans in brute_force_duplicate_spans(texts, length).items()
        if spans
    }
    assert {
        doc_id: list(map(tuple, spans)) for doc_id, spans in actual.items()
    } == expected


def test_drop_repeats_preserves_utf8_boundaries_and_other_columns(session):
    # In documents 1 and 2, the duplicate span extends one byte into the multibyte character on each side.
    shared = generate_text(7, 30)
    docs_df = documents(
        session, {1: f"xé{shared}éy", 2: f"xĩ{shared}èy", 3: shared, 4: None}
    )
    deduplicated_df = drop_repeats(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_by_id(deduplicated_df, "text", "spans") == {
        1: (f"xé{shared}éy", "extra"),
        2: ("xy", "extra"),
        3: ("", "extra"),
        4: (None, "extra"),
    }
