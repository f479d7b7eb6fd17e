import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from isotherm.llm import queries
from isotherm.llm.scoring import mixing
from isotherm.llm.scoring.context_model import ContextModel
from isotherm.llm.scoring.frequent import most_frequent_filter
from isotherm.llm.scoring.tokens import token_bytes
from isotherm.llm.scoring.unigram import UnigramModel
from tests.llm.support import (
    edge_case_rows,
    collect_by_id,
    write_corpus,
    document_table,
    documents,
    edge_case_texts,
    split_words,
    generate_text,
)
from tests.support import assert_rows_equal


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 10 == 0


def reference_scores(texts, training):
    """Return (doc_id, n_tokens, n_known, unigram score) rows and the total training token count."""
    counts = Counter(token for text in training for token in [*split_words(text), None])
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    rows = []
    for doc_id, text in texts.items():
        frequencies = [counts[token] for token in [*split_words(text), None]]
        score = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in frequencies
        )
        rows.append((doc_id, len(frequencies), sum(map(bool, frequencies)), score))
    return rows, counts.total()


def grams(texts):
    return mixing.extract_grams(*token_bytes(pa.array(list(texts))))


@pytest.fixture(scope="module")
def training(sample_texts):
    return {
        doc_id: text for doc_id, text in sample_texts.items() if not is_held_out(doc_id)
    }


@pytest.fixture(scope="module")
def unseen(sample_texts, training):
    return [text for text in sample_texts.values() if text not in training.values()]


@pytest.fixture(scope="module")
def model(session, training):
    return ContextModel.train(documents(session, training), grams_per_shard=40_000)


@pytest.fixture(scope="module")
def predictors(training):
    """Build unsharded reference predictors from the full training set."""
    gram_counts = np.unique(grams(training.values()), return_counts=True)
    return [
        mixing.Predictor.of(order, *gram_counts)
        for order in range(mixing.NUM_PREDICTORS)
    ]


def test_scores_match_reference_for_sample_and_edge_case_rows(
    session, sample_texts, tmp_path
):
    texts = sample_texts | edge_case_texts()
    corpus_dir = write_corpus(tmp_path, documents=document_table(edge_case_rows(texts)))
    rows = queries.model_scores(session, corpus_dir).collect()
    expected, train_tokens = reference_scores(
        texts, [text for doc_id, text in texts.items() if not is_held_out(doc_id)]
    )
    assert_rows_equal(
        [(r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in rows], expected
    )
    assert all(
        r.held_out == is_held_out(r.doc_id) and r.train_tokens == train_tokens
        for r in rows
    )
    assert all(-math.inf < r.score < 0 < r.bits_per_byte for r in rows)


def test_scores_match_reference_when_rare_tokens_are_joined(
    session, sample_texts, training
):
    unigram_model = UnigramModel.train(documents(session, training))
    scores_df = unigram_model.score(
        documents(session, sample_texts), frequent_tokens=200
    )
    assert_rows_equal(scores_df, reference_scores(sample_texts, training.values())[0])


@pytest.mark.parametrize("limit, kept", [(0, 0), (2, 1), (3, 3), (4, 4), (9, 4)])
def test_most_frequent_filter_respects_row_limit(session, limit, kept):
    counts = [(2**62,), (7,), (7,), (1,)]
    counts_df = session.createDataFrame(counts, "n long")
    assert_rows_equal(
        counts_df.filter(most_frequent_filter(counts_df, "n", limit)), counts[:kept]
    )


def test_model_counts_all_training_ngrams(model, training):
    assert dict(model.grams.collect()) == Counter(grams(training.values()).tolist())


@pytest.mark.parametrize("order", range(mixing.NUM_PREDICTORS))
def test_predictor_counts_bits_per_context(order):
    def split_into_bit_steps(gram):
        *history, byte = int(gram).to_bytes(mixing.NUM_PREDICTORS, "little")
        context = bytes(history[mixing.MAX_ORDER - order :])
        bits = f"{byte:08b}"
        return [(context, bits[:i], bits[i]) for i in range(8)]

    train_grams = grams([generate_text(1, 200), "é\x00"])
    query_grams = grams([generate_text(2, 40), "é\x00 ü"])
    counts = Counter(
        step for gram in train_grams for step in split_into_bit_steps(gram)
    )
    expected = [
        [[counts[*step[:2], bit] for bit in "01"] for step in split_into_bit_steps(g)]
        for g in query_grams
    ]
    predictor = mixing.Predictor.of(order, *np.unique(train_grams, return_counts=True))
    assert (
        predictor.seen(query_grams, mixing.BitDecisions.of(query_grams))
        .swapaxes(0, 1)
        .tolist()
        == expected
    )


@pytest.mark.parametrize("frequent_grams", [0, 5000])
def test_sharding_and_join_do_not_affect_scores(
    session, model, predictors, unseen, frequent_grams
):
    texts = dict(enumerate(unseen)) | edge_case_texts()
    mixer = mixing.Mixer(model.parameters)
    small_shard_model = replace(model, grams_per_shard=3000)
    scores_df = small_shard_model.score(
        documents(session, edge_case_rows(texts)), frequent_grams
    )
    expected = {
        doc_id: mixer.bits(predictors, grams([text or ""])).mean()
        for doc_id, text in texts.items()
    }
    assert collect_by_id(scores_df, "bits_per_byte") == pytest.approx(
        expected, rel=1e-5
    )


def test_next_byte_probabilities_sum_to_one(model, predictors):
    for history in [b" the ", b"\n\n\n\n\n", b"zq\x00\xff!"]:
        candidate_grams = np.uint64(
            [int.from_bytes(history + bytes([b]), "little") for b in range(256)]
        )
        bits = mixing.Mixer(model.parameters).bits(predictors, candidate_grams)
        assert (2.0**-bits).sum() == pytest.approx(1, abs=1e-4)


def test_mixer_training_reduces_held_out_loss(model, predictors, unseen):
    trained_loss = mixing.Mixer(model.parameters).bits(predictors, grams(unseen)).mean()
    assert trained_loss < mixing.Mixer().bits(predictors, grams(unseen)).mean() - 0.05
    assert trained_loss < 2.4


def test_document_score_depends_only_on_its_own_tokens(
    session, model, predictors, unseen
):
    text = unseen[0].encode().lower().decode()
    texts = [
        text,
        text[::-1],
        f" \n{text.encode().upper().decode()}\t",
        None,
        "",
        *unseen,
    ]
    scores = collect_by_id(model.score(documents(session, enumerate(texts))), "score")
    standalone_bits = (
        mixing.Mixer(model.parameters)
        .bits(predictors, grams([text]))
        .sum(dtype=np.float64)
    )
    assert (
        scores[0]
        == pytest.approx(scores[2])
        == pytest.approx(-standalone_bits * math.log10(2))
    )
    assert scores[1] < 2 * scores[0] and scores[3] == pytest.approx(scores[4])


def test_training_is_independent_of_partitioning(session, model, training):
    single_partition_model = ContextModel.train(
        documents(session, training).coalesce(1), grams_per_shard=40_000
    )
    assert np.allclose(single_partition_model.parameters, model.parameters, atol=1e-6)


def test_untrained_model_scores_eight_bits_per_byte(session):
    untrained_model = ContextModel.train(documents(session, {}))
    assert collect_by_id(
        untrained_model.score(documents(session, {1: "a b"})), "bits_per_byte"
    ) == {1: 8.0}
