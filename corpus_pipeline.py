"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory of the corpus tables. Every stage except the last returns documents
and preserves any extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.decontamination import drop_contaminated
from isotherm.llm.language import TextModel, keep_languages
from isotherm.llm.minhash import drop_near_copies
from isotherm.llm.queries import build_document_chunks, read_corpus
from isotherm.llm.substrings import drop_repeats
from isotherm.llm.tokens.packing import pack_chunks
from isotherm.sources.scratch import ScratchDir


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labelled languages.

    Texts without letters, including null and empty ones, are dropped. ``lang`` and ``source`` may
    be null. Like every stage, this drops rows with a null id and deduplicates the rest by id.
    """
    return keep_languages(docs, TextModel.train(read_corpus(spark, sf_dir)))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts without words are always kept."""
    return drop_near_copies(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 100+ bytes that duplicate earlier text, and recompute ``n_chars``.

    Documents are kept even if their text becomes empty. ``n_chars`` is null for a null text.
    """
    return drop_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a sequence.

    A null or empty text produces a chunk containing only the end token id.
    """
    return pack_chunks(build_document_chunks(docs))


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", remove_near_copies),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to storage."""
    scratch = ScratchDir(spark, "corpus-pipeline")
    docs = read_corpus(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    for name, stage in cleaning_stages:
        docs = scratch.stage(name, stage(spark, docs, sf_dir))
    return scratch.conclude(final_stage(spark, docs, sf_dir))
