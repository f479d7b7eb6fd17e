"""Unigram baseline using exact token counts and additive smoothing, with no vocabulary limit."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.arrays import MEGABYTE, rebatch_by_bytes, sum_per_sequence
from isotherm.llm.rows import prepare_documents, utf8_bytes
from isotherm.llm.scoring.frequent import most_frequent_filter
from isotherm.llm.scoring.tokens import split_tokens, token_bytes
from isotherm.operators.joins import null_safe_join
from isotherm.sources.scratch import ScratchDir

SMOOTHING = 0.1

# Limit the number and length of broadcast tokens to keep the broadcast under 20 MB.
MAX_FREQUENT_TOKENS = 1 << 18
_MAX_FREQUENT_TOKEN_BYTES = 64

_BLOCK_BYTES = 8 * MEGABYTE


@dataclass(frozen=True)
class UnigramModel:
    """A unigram model holding the ``count`` of each ``token``, plus total and distinct counts."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int

    @classmethod
    def train(cls, docs: DataFrame) -> UnigramModel:
        """Count the tokens in all rows. A null or empty text contributes only its end marker."""
        texts = docs.select(utf8_bytes().alias("text"))
        partial_counts = texts.mapInArrow(_count_tokens, "token binary, n long")
        counts = partial_counts.groupBy("token").agg(F.sum("n").alias("count"))
        counts = ScratchDir(docs.sparkSession, "unigrams").stage("counts", counts)
        n_tokens, n_distinct = counts.agg(F.sum("count"), F.count("*")).first()
        return cls(counts, n_tokens or 0, n_distinct)

    def score(
        self, docs: DataFrame, frequent_tokens: int = MAX_FREQUENT_TOKENS
    ) -> DataFrame:
        """Return ``n_tokens``, ``n_known`` and the log10 probability ``score`` per ``doc_id``.

        Frequent tokens are looked up map-side. Only the remaining tokens are joined to their
        counts, which keeps the join small and free of hot keys. Ids are handled as in
        ``deduplicate_by_id``.
        """
        spark = docs.sparkSession
        is_frequent = most_frequent_filter(self.counts, "count", frequent_tokens)
        is_frequent &= F.length("token") <= _MAX_FREQUENT_TOKEN_BYTES
        frequent_counts = spark.sparkContext.broadcast(
            self.counts.filter(is_frequent).toArrow()
        )
        partial_scores = prepare_documents(docs, utf8_bytes()).mapInArrow(
            lambda batches: _score_frequent_tokens(frequent_counts.value, batches),
            "doc_id long, n_tokens long, n_known long, gain double, others array<binary>",
        )
        scratch = ScratchDir(spark, "unigram-scores")
        partial_scores = scratch.stage("partly", partial_scores)

        rare_tokens = partial_scores.select(
            "doc_id", F.explode("others").alias("token")
        )
        rare_counts = null_safe_join(
            rare_tokens, self.counts.filter(~is_frequent), ["token"], "inner"
        )
        rare_scores = rare_counts.select(
            "doc_id", F.lit(0), F.lit(1), F.log10(1 + F.col("count") / SMOOTHING)
        )
        unseen_log_prob = np.log10(
            SMOOTHING / (self.n_tokens + SMOOTHING * (self.n_distinct + 1))
        )
        scores = (
            partial_scores.drop("others")
            .union(rare_scores)
            .groupBy("doc_id")
            .agg(
                F.sum("n_tokens").alias("n_tokens"),
                F.sum("n_known").alias("n_known"),
                (F.sum("n_tokens") * float(unseen_log_prob) + F.sum("gain")).alias(
                    "score"
                ),
            )
        )
        return scratch.conclude(scores)


def _count_tokens(batches):
    for batch in rebatch_by_bytes(batches, _BLOCK_BYTES):
        counts = split_tokens(*token_bytes(batch["text"]))[0].value_counts()
        yield pa.record_batch(counts.flatten(), names=["token", "n"])


def _score_frequent_tokens(frequent_counts: pa.Table, batches):
    """Score each document's frequent tokens and list the remaining tokens in ``others``.

    ``gain`` is the total log10 probability of the frequent tokens relative to unseen tokens.
    """
    gains = np.append(np.log10(1 + frequent_counts["count"].to_numpy() / SMOOTHING), 0)
    for batch in rebatch_by_bytes(batches, _BLOCK_BYTES):
        tokens, offsets = split_tokens(*token_bytes(batch["text"]))
        vocab_idx = (
            pc.index_in(tokens, frequent_counts["token"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        missing_idx = np.flatnonzero(vocab_idx < 0)
        missing_offsets = np.searchsorted(missing_idx, offsets)
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "n_known": np.diff(offsets - missing_offsets),
            "gain": sum_per_sequence(gains[vocab_idx], offsets),
            "others": pa.ListArray.from_arrays(
                missing_offsets.astype(np.int32), tokens.take(missing_idx)
            ),
        }
        yield pa.record_batch(columns)
