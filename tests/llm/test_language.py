import re

import pytest

from isotherm.llm import language, queries
from isotherm.llm.language import UNKNOWN, TextModel
from tests.llm.support import collect_by_id, documents, read_table_rows

EVIDENCE_SCHEMA = "id long, text string, declared string, host string"


@pytest.fixture(scope="module")
def twins(session):
    """Train a model on two synthetic languages in which the word ``same`` is equally likely."""
    rows = [
        (1, "same aaaa", "de"),
        (2, "same bbbb", "fr"),
        (3, "cccc", None),
        (4, None, "de"),
    ]
    return TextModel.train(documents(session, rows))


def test_identifies_language_of_held_out_documents(session, tables_dir):
    docs_df = queries.read_corpus(session, tables_dir)
    model = TextModel.train(docs_df.filter("doc_id % 5 > 0"))
    held_out_df = docs_df.filter("doc_id % 5 = 0")
    predictions_df = language.identify_languages(
        language.document_evidence(held_out_df), model
    )
    predictions = collect_by_id(predictions_df, "language")
    labels = collect_by_id(held_out_df, "lang")
    assert sum(
        predictions[doc_id] == label for doc_id, label in labels.items()
    ) >= 0.98 * len(labels)


def test_predicts_language_for_every_document_and_page(
    session, small_dir, sample_texts
):
    rows = queries.corpus_languages(session, small_dir).collect()
    assert sorted(row.doc_id for row in rows if row.page_id is None) == sorted(
        sample_texts
    )
    predictions = {row.page_id: row.language for row in rows if row.doc_id is None}
    pages = read_table_rows(small_dir, "pages")
    num_correct = sum(
        predictions[page["page_id"]] == re.search(r"\w/(\w\w)/", page["url"])[1]
        for page in pages
    )
    assert len(predictions) == len(pages) and num_correct >= 0.96 * len(pages)


def test_metadata_resolves_ambiguous_text_without_overriding_clear_text(session, twins):
    host_prior_rows = [(100 + n, "aaaa " * 9, None, "a.one.example") for n in range(30)]
    host_prior_rows += [
        (200 + n, "bbbb " * 9, None, "b.two.example") for n in range(30)
    ]
    cases = {
        ("same", "fr", None): "fr",
        ("same", "de", None): "de",
        ("same", None, "new.fr"): "fr",
        ("same", None, "new.at"): "de",
        ("same", None, "a.one.example"): "de",
        ("same", None, "b.two.example"): "fr",
        ("same", None, "new.one.example"): "de",
        ("same", "xx", "new.two.example"): "fr",
        ("bbbb " * 9, "de", "a.one.example"): "fr",
        ("東京 ελληνικά текст", "de", "a.one.example"): UNKNOWN,
        ("12 + 34", "de", "a.one.example"): UNKNOWN,
        (None, None, None): UNKNOWN,
    }
    evidence_df = session.createDataFrame(
        [(n, *x) for n, x in enumerate(cases)] + host_prior_rows, EVIDENCE_SCHEMA
    )
    predictions = collect_by_id(
        language.identify_languages(evidence_df, twins), "language"
    )
    assert [predictions[n] for n in range(len(cases))] == list(cases.values())


def test_posterior_matches_manual_calculation(session, twins):
    rows = [
        (1, "same " * 20, "fr", "h"),
        (2, "aaaa " * 20, None, "h"),
        (None, "", None, None),
    ]
    predictions_df = language.identify_languages(
        session.createDataFrame(rows, EVIDENCE_SCHEMA), twins
    )
    # Corpus soft counts are 1.5 (de) and 0.5 (fr) before add-one smoothing; the host's other row is German.
    german_weight = (1 + 10 * 2.5 / 5) * (0.2 / 3)
    french_weight = (0 + 10 * 1.5 / 5) * (0.8 + 0.2 / 3)
    predictions = collect_by_id(predictions_df, "language", "confidence")
    assert predictions[1] == (
        "fr",
        pytest.approx(french_weight / (german_weight + french_weight)),
    )
    assert predictions[None] == (UNKNOWN, 0.0)


def test_ties_resolve_to_first_language_and_duplicate_rows_are_preserved(
    session, twins
):
    evidence_df = session.createDataFrame(
        [(1, "same " * 20, None, None)] * 2, EVIDENCE_SCHEMA
    )
    predictions = language.identify_languages(evidence_df, twins).collect()
    assert [row.language for row in predictions] == ["de", "de"]


def test_page_evidence_extracts_text_declared_language_and_host(session):
    pages = [
        (
            1,
            "https://me@WWW.A.de:80/x",
            "<HTML id=a LANG='DE-at'><nav>menu</nav>eins&amp;<b>zwei",
        ),
        (
            2,
            "a.de",
            '<meta http-equiv="Content-Language" content="fr"><!-- x -->un<script>"</p>"',
        ),
        (3, None, None),
        (4, "http://b.org", "<script>" * 20_000),
    ]
    pages_df = session.createDataFrame(pages, "page_id long, url string, html string")
    actual = collect_by_id(language.page_evidence(pages_df), "text", "declared", "host")
    assert {
        page_id: ((text or "").split(), *rest)
        for page_id, (text, *rest) in actual.items()
    } == {
        1: (["eins", "zwei"], "de", "www.a.de"),
        2: (["un"], "fr", None),
        3: ([], None, None),
        4: ([], None, "b.org"),
    }


def test_keeps_only_requested_languages(session, twins):
    docs_df = documents(
        session, {1: "aaaa aaaa", 2: "bbbb bbbb", 3: "same same", 4: None}
    )
    filtered_df = language.keep_languages(docs_df, twins, ["de"], min_confidence=0.9)
    assert filtered_df.columns == docs_df.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [1]
