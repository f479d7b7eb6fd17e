"""DataFrame helpers shared by all operators: text preparation, deduplication and id filtering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.sources.scratch import ScratchDir

# Maximum number of 64-bit words (one per row) in a Bloom filter. Caps the broadcast at about 50 MB.
_SIEVE_WORDS = 1 << 20


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the smallest ``content_col`` for each id.

    Ties are broken by the smallest JSON encoding of the other columns, so task retries pick the
    same row. The ids are checked first, so only potential duplicates are shuffled as full rows.
    """
    df = df.filter(F.col(id_col).isNotNull())
    duplicate_ids = df.groupBy(id_col).count().filter("count > 1")
    if duplicate_ids.isEmpty():
        return df
    duplicate_ids = ScratchDir(df.sparkSession, "ids").stage("repeated", duplicate_ids)
    candidates, unique_rows = split_by_bloom_filter(df, duplicate_ids, id_col)
    row = F.struct("*")
    min_row = F.min_by(
        row, F.struct(content_col, F.to_json(row.dropFields(content_col)))
    )
    return unique_rows.union(
        candidates.groupBy(id_col).agg(min_row.alias("row")).select("row.*")
    )


def utf8_bytes(text: str = "text") -> Column:
    """Cast a text column to binary, treating null as empty."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def sanitize_utf8(text: str = "text") -> Column:
    """Make a text column decodable in Python: null becomes empty, invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(text), F.lit("")))


def prepare_documents(docs: DataFrame, text: Column) -> DataFrame:
    """Select ``doc_id`` as a long and the given ``text`` expression, then deduplicate by id."""
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    )


def split_by_bloom_filter(
    docs: DataFrame, ids: DataFrame, id_col: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose ``id_col`` may be in ``ids`` and definite non-matches.

    The ids are broadcast as a Bloom filter of bounded size, so only the possible matches need to be
    shuffled for an exact join. The false positive rate grows with the number of ids: with hundreds
    of millions, nearly every document passes the filter.
    """

    def get_bit_position(doc_id: Column) -> tuple[Column, Column]:
        # Adjacent ids share a word, which keeps the filter small for dense id ranges.
        doc_id = doc_id.cast("long")
        hashed = F.xxhash64(F.shiftright(doc_id, 6))
        bit = doc_id.bitwiseXOR(F.shiftright(hashed, 32)).bitwiseAND(63).cast("int")
        return F.pmod(hashed, F.lit(_SIEVE_WORDS)), bit

    bit_positions = ids.select(*get_bit_position(F.col(id_col))).toDF("word", "bit")
    bloom_filter = bit_positions.groupBy("word").agg(
        F.expr("bit_or(shiftleft(1L, bit))").alias("bits")
    )
    word, bit = get_bit_position(docs[id_col])
    might_contain = (word == bloom_filter["word"]) & (
        F.getbit(bloom_filter["bits"], bit) == 1
    )
    return tuple(
        docs.join(F.broadcast(bloom_filter), might_contain, how)
        for how in ("left_semi", "left_anti")
    )


def only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``ids``."""
    return split_by_bloom_filter(docs, ids)[0].join(
        ids.select("doc_id").distinct(), "doc_id", "left_semi"
    )


def drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``doc_id`` is in ``rejected``, preserving all columns."""
    candidates, unmatched = split_by_bloom_filter(docs, rejected)
    rejected_ids = rejected.select(F.col("doc_id").alias("rejected_id"))
    return unmatched.union(
        candidates.join(
            rejected_ids,
            candidates["doc_id"] == rejected_ids["rejected_id"],
            "left_anti",
        )
    )
