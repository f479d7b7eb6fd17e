"""Naive Bayes language classifier over hashed byte trigrams."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm import arrays
from isotherm.llm.rows import utf8_bytes

# The ISO 639 code for an undetermined language.
UNKNOWN = "und"

# At one float per language and bucket, these limits cap the model size at 64 MB.
MAX_LANGUAGES = 256
_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS

# Fraction of each language's trigrams assumed to be noise, spread uniformly over the buckets.
_SMOOTHING = 0.01
_BLOCK_BYTES = arrays.MEGABYTE // 4


@dataclass(frozen=True)
class TextModel:
    """Log probabilities per language and trigram bucket, relative to a uniform distribution.

    ``UNKNOWN`` is modeled as the uniform distribution, so it scores highest when no language fits.
    """

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    @classmethod
    def train(cls, labeled_docs: DataFrame) -> TextModel:
        """Fit the model from trigram counts, skipping rows without a ``text`` or a ``lang``."""
        label = F.col("lang").cast("string")
        training_docs = labeled_docs.filter(label != UNKNOWN).select(
            label, utf8_bytes().alias("text")
        )
        distinct_labels = (
            training_docs.select("lang").distinct().limit(MAX_LANGUAGES + 1)
        )
        languages = sorted(row.lang for row in distinct_labels.collect())
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"a model can hold at most {MAX_LANGUAGES} languages")
        partial_counts = training_docs.mapInArrow(
            _count_trigrams, "lang string, bucket long, n long"
        )
        totals = (
            partial_counts.groupBy("lang", "bucket")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        language_indices = pc.index_in(
            totals["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        counts = np.zeros((len(languages), _BUCKETS))
        counts[language_indices, totals["bucket"].to_numpy()] = totals["n"].to_numpy()
        counts[:, 0] = 0
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        log_ratios = np.log(
            (1 - _SMOOTHING) * frequencies * _BUCKETS + _SMOOTHING
        ).astype(np.float32)
        log_ratios[:, 0] = 0
        return cls(tuple(languages), log_ratios)

    @property
    def classes(self) -> list[str]:
        return [*self.languages, UNKNOWN]

    def with_likelihoods(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with a ``log_likelihoods`` array in the order of ``classes``."""
        log_ratios = df.sparkSession.sparkContext.broadcast(self.log_ratios)

        def score_batches(batches):
            for batch in arrays.rebatch_by_bytes(batches, _BLOCK_BYTES):
                buckets, offsets = _trigram_buckets(batch["text"])
                totals = [
                    arrays.sum_per_sequence(row.take(buckets), offsets)
                    for row in log_ratios.value
                ]
                # Each byte appears in three trigrams, so divide by 3 to avoid triple counting.
                scores = np.column_stack([*totals, np.zeros(len(batch))]) / 3
                score_offsets = np.arange(
                    0, scores.size + 1, scores.shape[1], dtype=np.int32
                )
                log_likelihoods = pa.ListArray.from_arrays(
                    score_offsets, scores.ravel()
                )
                yield batch.drop_columns("text").append_column(
                    "log_likelihoods", log_likelihoods
                )

        schema = f"{df.drop('text').schema.toDDL()}, log_likelihoods array<double>"
        return df.withColumn("text", utf8_bytes()).mapInArrow(score_batches, schema)


def _trigram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash byte trigrams and return their bucket indices with per-text offsets.

    Non-letter ASCII bytes are zeroed. All-zero trigrams hash to bucket 0, which the model ignores.
    """
    data, offsets = arrays.get_bytes_and_offsets(texts)
    data = arrays.normalize_case_and_whitespace(data)
    data *= (data - ord("a") < 26) | (data >= 0x80)
    data = np.insert(data, np.repeat(offsets, 2), 0).astype(np.uint32)
    trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    buckets = trigrams * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS
    return buckets.astype(np.intp), offsets + 2 * np.arange(len(offsets))


def _count_trigrams(batches):
    counts = defaultdict(int)
    for batch in arrays.rebatch_by_bytes(batches, 4 * _BLOCK_BYTES):
        for language in batch["lang"].unique():
            buckets, _ = _trigram_buckets(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            counts[language.as_py()] += np.bincount(buckets, minlength=_BUCKETS)
    for language, totals in counts.items():
        nonzero_buckets = np.flatnonzero(totals)
        labels = pa.repeat(language, len(nonzero_buckets))
        yield pa.record_batch(
            {"lang": labels, "bucket": nonzero_buckets, "n": totals[nonzero_buckets]}
        )
