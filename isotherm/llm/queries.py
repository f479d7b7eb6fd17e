"""Queries that run each corpus operator on a full table, replacing large outputs with digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm import language, urls
from isotherm.llm.decontamination import contamination_report
from isotherm.llm.embeddings import near_vector_groups
from isotherm.llm.minhash import near_copy_groups
from isotherm.llm.rows import prepare_documents
from isotherm.llm.scoring.context_model import ContextModel
from isotherm.llm.scoring.unigram import UnigramModel
from isotherm.llm.substrings import cut_repeats
from isotherm.llm.tokens import arrow_files, packing
from isotherm.llm.tokens.counting import count_tokens
from isotherm.llm.tokens.words import tokenizer_path
from isotherm.sources.landed import table_path
from isotherm.sources.scratch import ScratchDir

BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 0
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 2

CONTEXT_TOKENS = 1024
NUM_FOLDS = 10

# Each URL rule is a (verdict, host, path) tuple.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_corpus(
    spark: SparkSession, tables_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table, inferring the schema from its Parquet files."""
    return spark.read.parquet(table_path(tables_dir, table_name))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, and which items it matches."""
    benchmark = read_corpus(spark, tables_dir, "benchmark")
    return contamination_report(read_corpus(spark, tables_dir), benchmark)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts = count_tokens(
        read_corpus(spark, tables_dir), tokenizer_path(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and connected component."""
    return near_vector_groups(read_corpus(spark, tables_dir, "embeddings"))


def corpus_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify the language of each document and page with a model trained on labelled documents.

    Each row has either a ``doc_id`` or a ``page_id``.
    """
    docs = read_corpus(spark, tables_dir)
    pages = read_corpus(spark, tables_dir, "pages")
    null_id = "cast(null AS long)"
    doc_evidence = language.document_evidence(docs).withColumn(
        "id", F.expr(f"struct(id AS doc_id, {null_id} AS page_id)")
    )
    page_evidence = language.page_evidence(pages).withColumn(
        "id", F.expr(f"struct({null_id} AS doc_id, id AS page_id)")
    )
    predictions = language.identify_languages(
        doc_evidence.union(page_evidence), language.TextModel.train(docs)
    )
    return predictions.select("id.*", "*").drop("id")


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write token ids to Arrow files, then read back each document's location and checksum."""
    output_dir = ScratchDir(spark, "token-files").root
    docs = read_corpus(spark, tables_dir)
    arrow_files.write_token_files(
        docs, output_dir, tokenizer_path(BYTE_TOKENIZER), BYTE_END_ID
    )
    return _with_checksum(arrow_files.read_documents(spark, output_dir)).drop("ids")


def model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document with the context model and the unigram baseline.

    Both models are trained on about 90% of the documents; the rest are flagged as ``held_out``.
    """
    docs = prepare_documents(read_corpus(spark, tables_dir), F.col("text"))
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0
    unigram_model = UnigramModel.train(docs.filter(~is_held_out))
    baseline_scores = unigram_model.score(docs).withColumnRenamed("score", "base_score")
    context_scores = ContextModel.train(docs.filter(~is_held_out)).score(docs)
    return baseline_scores.join(context_scores, "doc_id").select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(unigram_model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a digest of the remainder."""
    return cut_repeats(read_corpus(spark, tables_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "cast(size(spans) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and the document retained from that group."""
    return near_copy_groups(read_corpus(spark, tables_dir))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing.pack_chunks(
        build_document_chunks(read_corpus(spark, tables_dir)).drop("ids")
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether the URL rules allow each page, and which rule was applied."""
    pages = read_corpus(spark, tables_dir, "pages").select("page_id", "url")
    return urls.apply_url_rules(pages, urls.create_rule_table(spark, URL_RULES)).drop(
        "url"
    )


def build_document_chunks(docs: DataFrame) -> DataFrame:
    """Split documents into chunks for packing, each with its token ids and their checksum."""
    chunks = packing.chunk_documents(docs, tokenizer_path(WORD_TOKENIZER), WORD_END_ID)
    return _with_checksum(chunks)


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids"))
