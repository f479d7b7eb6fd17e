from itertools import combinations

import numpy as np
import pyarrow as pa

from isotherm.llm import queries
from isotherm.llm.minhash import Forest, Similarity, crowds, near_copy_groups
from isotherm.llm.minhash.shingles import shingle_sets
from tests.llm.support import (
    edge_case_rows,
    collect_by_id,
    write_corpus,
    document_table,
    documents,
    least_reachable,
    edge_case_texts,
    split_words,
    generate_text,
)


def shingles(text):
    words = split_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def find_similar_pairs(sets):
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    return [
        (a, b)
        for a, b, n in overlaps
        if n and 4 * n >= 3 * (len(sets[a]) + len(sets[b]) - n)
    ]


def brute_force_groups(texts):
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    component_ids = least_reachable(sets, find_similar_pairs(sets))
    return {
        doc_id: (
            len(sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in texts
    }


def make_boilerplate_texts():
    """Build texts with a shared boilerplate prefix. Only those with short suffixes are near-duplicates."""
    return {
        n: f"{generate_text(9, 64)} {generate_text(1000 + n, 7 + n * 5 % 23)}"
        for n in range(120)
    }


def test_groups_match_brute_force(session, sample_texts, tmp_path):
    words = generate_text(8, 400).split()
    texts = sample_texts | edge_case_texts()
    texts |= {30_000 - n: " ".join(words[10 * n : 10 * n + 104]) for n in range(12)}
    texts |= {
        20_001: generate_text(2, 44),
        20_002: generate_text(2, 34),
        20_003: generate_text(3, 44),
        20_004: generate_text(3, 33),
        20_005: "ONE\n",
        20_006: "É",
        20_007: "é",
        20_008: "one \x00",
    }
    expected = brute_force_groups(texts)
    assert [expected[doc_id][1] for doc_id in (20_002, 20_004, 20_005, 30_000)] == [
        20_001,
        20_004,
        10_003,
        29_989,
    ]
    corpus_dir = write_corpus(tmp_path, documents=document_table(edge_case_rows(texts)))
    groups_df = queries.document_groups(session, corpus_dir)
    assert collect_by_id(groups_df, "n_shingles", "component_id", "kept") == expected


def test_groups_match_brute_force_with_oversized_buckets(session):
    words = generate_text(4, 150).split()
    texts = make_boilerplate_texts()
    texts |= {
        200 + n: " ".join([*words[:n], f"edit{n}", *words[n + 1 :]]) for n in range(150)
    }
    texts |= {400 + n: texts[200] for n in range(100)}
    groups_df = near_copy_groups(documents(session, texts), forest=Forest(leaf_size=2))
    assert collect_by_id(
        groups_df, "n_shingles", "component_id", "kept"
    ) == brute_force_groups(texts)


def test_exact_search_returns_only_similar_cross_component_pairs(session):
    texts = make_boilerplate_texts()
    shingle_hashes = [
        hashes.view(np.int64).tolist()
        for hashes in shingle_sets(pa.array(texts.values()), 5)
    ]
    rows = [
        (doc_id, doc_id % 7, len(hashes), hashes)
        for doc_id, hashes in zip(texts, shingle_hashes)
    ]
    shingles_df = session.createDataFrame(
        rows, ["doc_id", "component", "size", "shingles"]
    )
    pairs_df = crowds.find_cross_component_pairs(
        crowds.build_prefix_index(shingles_df, Similarity())
    )
    similar_pairs = find_similar_pairs(
        {doc_id: shingles(text) for doc_id, text in texts.items()}
    )
    assert set(map(tuple, pairs_df.collect())) == {
        (b, a) for a, b in similar_pairs if a % 7 != b % 7
    }


def test_root_collision_rate_matches_recall_bound_assumption():
    rng = np.random.default_rng(1)
    unions = [rng.integers(0, 2**64, 80, np.uint64) for _ in range(500)]
    left, right = (
        Forest().labels(x[subset] for x in unions)
        for subset in (slice(70), slice(10, 80))
    )
    collisions = (left == right)[:, ::2].sum(axis=1)
    collision_prob = 0.75**4
    assert abs(collisions.mean() - 32 * collision_prob) < 0.4
    assert abs(collisions.var() - 32 * collision_prob * (1 - collision_prob)) < 1.5
