import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from isotherm.llm import queries
from isotherm.llm.tokens.words import tokenizer_path
from isotherm.sources.scratch import ScratchDir
from tests.llm.support import (
    edge_case_rows,
    collect_by_id,
    write_corpus,
    documents,
    generate_text,
    read_table_rows,
)

QUERY_FUNCTIONS = [
    queries.benchmark_contamination,
    queries.token_counts,
    queries.embedding_groups,
    queries.corpus_languages,
    queries.stored_tokens,
    queries.model_scores,
    queries.repeated_substrings,
    queries.document_groups,
    queries.packed_pieces,
    queries.url_verdicts,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory):
    names = ["documents", "embeddings", "pages", "benchmark"]
    tables = {
        name: pq.read_schema(f"{small_dir}/{name}.parquet").empty_table()
        for name in names
    }
    return write_corpus(tmp_path_factory.mktemp("empty"), **tables)


def test_each_stage_processes_previous_stage_output(session, small_dir):
    passage = generate_text(7, 60)
    benchmark_text = read_table_rows(small_dir, "benchmark")[0]["text"]
    texts = {
        1: generate_text(1, 200),
        2: generate_text(1, 195),
        3: f"{generate_text(2, 100)} {passage}",
        4: f"{generate_text(3, 100)}:{passage}",
        5: f"{generate_text(4, 200)} {benchmark_text}",
        6: "東京 ελληνικά текст",
        7: None,
        8: "",
        9: generate_text(5, 30_000),
    }
    docs_df = documents(session, edge_case_rows(texts))
    scratch = ScratchDir(session, "test")
    columns, stage_outputs = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = scratch.stage(name, stage(session, docs_df, small_dir))
        stage_outputs[name] = collect_by_id(docs_df, "text", "n_chars")
        assert docs_df.columns == columns
    assert {name: sorted(rows) for name, rows in stage_outputs.items()} == {
        "language_id": [1, 2, 3, 4, 5, 9],
        "near_dedup": [1, 3, 4, 5, 9],
        "substring_dedup": [1, 3, 4, 5, 9],
        "decontamination": [1, 3, 4, 9],
    }
    expected = {doc_id: texts[doc_id] for doc_id in (1, 3, 9)} | {
        4: f"{generate_text(3, 100)}:"
    }
    assert stage_outputs["decontamination"] == {
        doc_id: (text, len(text)) for doc_id, text in expected.items()
    }
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    packed_df = corpus_pipeline.pack_sequences(session, docs_df, small_dir)
    token_counts_df = (
        packed_df.selectExpr("doc_id", "length(ids) DIV 4 AS n")
        .groupBy("doc_id")
        .sum("n")
    )
    assert dict(token_counts_df.collect()) == {
        doc_id: len(tokenizer.encode(x)) + 1 for doc_id, x in expected.items()
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_downstream_stages_keep_null_and_empty_texts_once_per_id(
    session, small_dir, name, stage
):
    rows = [(1, None), (2, None), (3, ""), (3, ""), (4, ""), (None, "no id")]
    output_df = stage(session, documents(session, rows), small_dir)
    assert sorted(row.doc_id for row in output_df.collect()) == [1, 2, 3, 4]


def test_end_to_end_pipeline_packs_most_sample_documents(
    spark, small_dir, sample_texts
):
    packed_ids = {row.doc_id for row in corpus_pipeline.run(spark, small_dir).collect()}
    assert (
        0.7 * len(sample_texts)
        < len(packed_ids)
        == len({sample_texts[doc_id] for doc_id in packed_ids})
    )


@pytest.mark.parametrize("result", QUERY_FUNCTIONS)
def test_returns_no_rows_for_empty_tables(spark, empty_dir, result):
    assert result(spark, empty_dir).collect() == []
