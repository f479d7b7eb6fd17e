"""Pack documents into training sequences with little padding, splitting only those that cannot fit.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Best-fit decreasing is
applied globally across the corpus, so the result does not depend on input partitioning.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.arrays import (
    to_binary_array,
    rebatch_by_bytes,
    lengths_to_offsets,
    positions_in_sequence,
)
from isotherm.llm.rows import prepare_documents, sanitize_utf8
from isotherm.llm.tokens.best_fit import Placement, plan_best_fit
from isotherm.llm.tokens.encoding import ID_TYPE, broadcast_encoder
from isotherm.llm.tokens.words import BLOCK_BYTES
from isotherm.operators.ranking import with_row_number
from isotherm.sources.scratch import ScratchDir

CONTEXT_WINDOW = 4096


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, eos_id: int, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it into ``window``-sized chunks plus a remainder.

    Each chunk has ``doc_id``, ``start`` (its offset in the document), ``length``, ``doc_tokens`` (the
    document's total token count) and ``ids`` (little-endian unsigned 32-bit integers). A null or empty
    text produces one chunk with only the EOS token. Document ids are handled as in ``deduplicate_by_id``.
    """
    if window < 1:
        raise ValueError("the window must be positive")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file, eos_id)

    def chunk_partition(batches):
        for batch in rebatch_by_bytes(batches, BLOCK_BYTES):
            ids, offsets = encoder.get().encode(batch["text"])
            n_chunks = -(-np.diff(offsets) // window)
            doc_tokens = np.repeat(np.diff(offsets), n_chunks)
            start = positions_in_sequence(n_chunks) * window
            length = np.minimum(doc_tokens - start, window)
            columns = {
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), n_chunks),
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens,
                "ids": to_binary_array(ids, lengths_to_offsets(length)),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return prepare_documents(docs, sanitize_utf8()).mapInArrow(chunk_partition, schema)


def pack_chunks(chunks: DataFrame, window: int = CONTEXT_WINDOW) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    Requires the ``doc_id``, ``start`` and ``length`` columns; other columns are passed through. Chunks
    of equal length are placed in ``doc_id``, ``start`` order. Only the length histogram is collected
    and only the plan is broadcast, and ``window`` bounds the size of both.
    """
    spark = chunks.sparkSession
    chunks = ScratchDir(spark, "packing").stage(
        "pieces", chunks.drop("sequence_id", "offset")
    )
    sizes = chunks.select("doc_id", "start", "length")
    placements = plan_best_fit(dict(sizes.groupBy("length").count().collect()), window)
    columns = np.array(list(placements), np.int64).reshape(-1, len(Placement._fields)).T
    plan = spark.createDataFrame(pa.table(dict(zip(Placement._fields, columns))))
    assignments = (
        with_row_number(
            sizes, [F.col("doc_id"), F.col("start")], ["length"], kind="long"
        )
        .join(F.broadcast(plan), "length")
        .withColumn("item", F.col("row_no") - 1 - F.col("first_item"))
        .filter("item >= 0 AND item < count")
        .selectExpr(
            "doc_id",
            "start",
            "first_window + item DIV per_window AS sequence_id",
            "first_offset + item % per_window * length AS offset",
        )
    )
    return chunks.join(assignments, ["doc_id", "start"])


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, ``doc_ids``, their ``offsets`` and ``ids``.

    Token ids are padded to ``window`` unless the token count is a power of two.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    n_tokens = F.col("n_tokens")
    padded_size = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(window)
        * ID_TYPE.itemsize
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.rpad(concatenated_ids, padded_size.cast("int"), padding).alias("ids"),
    )
