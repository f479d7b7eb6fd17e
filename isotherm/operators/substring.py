"""Match many search terms against many texts with an equi-join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.operators.joins import null_safe_join, scalar_aggregate


def substring_join(
    df: DataFrame, text: str, terms_df: DataFrame, term_col: str
) -> DataFrame:
    """Return one row for each input row and each distinct, non-empty term found in its text.

    Each text is split into character n-grams for every term length, and the n-grams are joined
    to the terms. The cost grows with the sum of the two input sizes rather than their product.
    """
    term_lengths = scalar_aggregate(terms_df, F.collect_set(F.length(term_col)))
    full_text, length = F.col(text), F.col("_length")
    start_positions = F.sequence(F.lit(1), F.length(full_text) - length + 1)
    ngrams = F.array_distinct(
        F.transform(start_positions, lambda start: full_text.substr(start, length))
    )
    candidates_df = (
        df.withColumn("_lengths", term_lengths)
        .withColumn("_length", F.explode("_lengths"))
        .filter(length.between(1, F.length(full_text)))
        .select(*df.columns, F.explode(ngrams).alias(term_col))
    )
    return null_safe_join(
        candidates_df, terms_df.select(term_col).distinct(), [term_col], "left_semi"
    )
