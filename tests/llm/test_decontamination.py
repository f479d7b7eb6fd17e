import re
from collections import defaultdict
from itertools import combinations

import pytest

from isotherm.llm import queries
from isotherm.llm.decontamination import (
    OverlapRule,
    find_benchmark_overlaps,
    contamination_report,
)
from tests.llm.support import (
    edge_case_rows,
    collect_by_id,
    documents,
    edge_case_texts,
    generate_text,
    read_table_rows,
)

BENCHMARK_ITEMS = [
    (1, generate_text(101, 13)),
    (2, generate_text(102, 40)),
    (3, generate_text(103, 8)),
    (4, generate_text(104, 5)),
    (5, None),
    (6, ""),
    (7, "ab " * 20),
]


def make_benchmark_df(session, items=(*BENCHMARK_ITEMS, BENCHMARK_ITEMS[0])):
    return session.createDataFrame(list(items), "item_id long, text string")


def replace_words(text, positions):
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(text.split())
    )


def brute_force_contamination(texts, items):
    """Find overlaps by comparing every benchmark n-gram with every document n-gram."""
    overlaps = defaultdict(list)
    for doc_id, text in texts.items():
        doc_tokens = re.findall(r"[^\W_]+", (text or "").lower())
        for item_id, item_text in items:
            item_tokens = re.findall(r"[^\W_]+", (item_text or "").lower())
            width = min(len(item_tokens), 13)
            if width < 6:
                continue
            in_item = list(map(set(item_tokens).__contains__, doc_tokens))
            for doc_start in range(len(doc_tokens) - width + 1):
                if sum(in_item[doc_start : doc_start + width]) >= width - 2:
                    for item_start in range(len(item_tokens) - width + 1):
                        mismatches = sum(
                            doc_tokens[doc_start + k] != item_tokens[item_start + k]
                            for k in range(width)
                        )
                        if mismatches <= (2 if width == 13 else 0):
                            overlaps[doc_id, item_id, doc_start].append(mismatches)
    return sorted((*key, min(counts)) for key, counts in overlaps.items())


@pytest.mark.parametrize("limits", [{}, {"broadcast_seeds": 0}])
@pytest.mark.parametrize("seeds_per_pass", [60, 250_000])
def test_overlaps_match_brute_force_for_substitutions_at_any_position(
    session, seeds_per_pass, limits
):
    position_sets = [*combinations(range(13), 2), *combinations(range(0, 13, 2), 3)]
    texts = [
        f"{generate_text(n, n % 3)} {replace_words(BENCHMARK_ITEMS[0][1], p)}"
        for n, p in enumerate(position_sets)
    ]
    texts += [
        f"{generate_text(1, 20)} {BENCHMARK_ITEMS[1][1].upper().replace(' ', ', ')}! {generate_text(2, 20)}",
        replace_words(BENCHMARK_ITEMS[1][1], range(0, 40, 7)),
        replace_words(BENCHMARK_ITEMS[1][1], range(0, 40, 4)),
        " ".join(BENCHMARK_ITEMS[1][1].split()[5:17]),
        f"before {BENCHMARK_ITEMS[2][1]} after",
        replace_words(BENCHMARK_ITEMS[2][1], [7]),
        BENCHMARK_ITEMS[3][1],
        "ab " * 50,
    ]
    texts = dict(enumerate(texts))
    docs_df = documents(session, texts)
    benchmark_df = make_benchmark_df(session)
    actual = find_benchmark_overlaps(
        docs_df, benchmark_df, seeds_per_pass=seeds_per_pass, **limits
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_contamination(
        texts, BENCHMARK_ITEMS
    )
    assert {row.doc_id for row in actual} >= set(range(78))


def test_sample_contamination_matches_brute_force(session, small_dir, sample_texts):
    items = [tuple(row.values()) for row in read_table_rows(small_dir, "benchmark")]
    overlaps = brute_force_contamination(sample_texts, items)
    expected = {
        doc_id: sorted({row[1] for row in overlaps if row[0] == doc_id})
        for doc_id in sample_texts
    }
    actual = collect_by_id(
        queries.benchmark_contamination(session, small_dir), "item_ids"
    )
    assert overlaps and actual == expected


def test_report_handles_edge_cases_and_detects_overlap_at_end_of_long_text(session):
    texts = edge_case_texts() | {
        1: f"{generate_text(5, 30_000)} {BENCHMARK_ITEMS[0][1]}"
    }
    report_df = contamination_report(
        documents(session, edge_case_rows(texts)), make_benchmark_df(session)
    )
    assert collect_by_id(report_df, "contaminated") == {
        doc_id: doc_id in (1, 10_006) for doc_id in texts
    }


def test_empty_benchmark_reports_no_contamination(session):
    report_df = contamination_report(
        documents(session, {1: generate_text(1, 20)}), make_benchmark_df(session, [])
    )
    assert collect_by_id(report_df, "contaminated", "item_ids", "n_overlaps") == {
        1: (False, [], 0)
    }


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="no mask avoids"):
        OverlapRule(masks=("111111",))
