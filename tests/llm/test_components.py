import random

import pytest

from isotherm.llm.components import connected_components
from isotherm.llm.rows import (
    deduplicate_by_id,
    only,
    split_by_bloom_filter,
    drop_rejected,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    collect_by_id,
    documents,
    least_reachable,
)


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_finds_chain_and_star_components_within_and_across_tasks(
    session, links_per_task
):
    chain = random.Random(3).sample(range(100), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(480, 540)),
        (7000, 7000),
    ]
    expected = least_reachable({node for edge in edges for node in edge}, edges)
    edges_df = session.createDataFrame(edges + edges[:5], "a long, b long")
    actual = collect_by_id(connected_components(edges_df, links_per_task), "least")
    assert actual == {
        node: min_id for node, min_id in expected.items() if node != min_id
    }


def test_deduplicate_by_id_keeps_row_with_min_text(session):
    rows = [
        (1, "b", "de"),
        (1, "a", "en"),
        (1, "a", "en"),
        (2, "x"),
        (2, None),
        (None, "y"),
    ]
    deduplicated_df = deduplicate_by_id(documents(session, rows))
    assert deduplicated_df.columns == [*DOCUMENT_SCHEMA.names, *CONFLICTING_COLUMNS]
    assert collect_by_id(deduplicated_df, "text", "lang") == {
        1: ("a", "en"),
        2: (None, None),
    }


@pytest.mark.parametrize("languages", [("de", "en", "fr"), ("fr", "en", "de")])
def test_deduplicate_by_id_breaks_ties_independently_of_row_order(session, languages):
    rows = [(1, "same", {"lang": language}) for language in languages] + [
        (2, "alone", None)
    ]
    docs_df = session.createDataFrame(
        rows, "doc_id long, text string, tags map<string, string>"
    )
    assert collect_by_id(deduplicate_by_id(docs_df.coalesce(1)), "tags") == {
        1: {"lang": "de"},
        2: None,
    }


def test_bloom_filter_false_positives_do_not_affect_results(session, monkeypatch):
    monkeypatch.setattr("isotherm.llm.rows._SIEVE_WORDS", 2)
    docs_df = documents(session, dict.fromkeys(range(-500, 500)))
    ids_df = session.range(-500, 600, 13).toDF("doc_id")
    assert 77 < split_by_bloom_filter(docs_df, ids_df)[0].count() < 1000
    assert collect_by_id(only(docs_df, ids_df), "text").keys() == set(
        range(-500, 500, 13)
    )
    assert collect_by_id(drop_rejected(docs_df, ids_df), "text").keys() == {
        n for n in range(-500, 500) if n % 13 != 7
    }
