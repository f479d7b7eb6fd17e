"""Add expensive columns without re-evaluating their expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add or replace ``columns``, placing them last and evaluating each exactly once per row.

    Catalyst inlines a column's expression into every downstream filter on it and pushes the filter
    down towards the scan. That would re-parse the same text for each filter and make two branches
    of a plan scan separately. Using a generator avoids this, as Catalyst does not push filters on
    generator output below the generator.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select(*passthrough_cols, F.inline(F.array(values)))
