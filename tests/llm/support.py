"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "at count cut_id id ids kept node rejected_id row row_no seed size spans start".split()
CONFLICTING_COLUMNS += ["tokens", "word", "bits", "a.b"]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a deterministic pseudo-random word sequence that differs for each seed."""
    choice = random.Random(seed).choice
    syllables = "th er on an re he in ed nd ha at en es or nt ea ti st ing tion".split()
    return " ".join(
        choice(syllables) + choice(syllables) + choice(syllables)
        for _ in range(num_words)
    )


def edge_case_texts() -> dict[int, str | None]:
    """Return edge-case texts keyed by document ID, including the int64 boundary IDs."""
    return {
        -(2**63): "lowest id",
        -7: None,
        10_001: "",
        10_002: " \t\r\n\x0b\x0c ",
        10_003: "One",
        10_004: "ÉCOLE Straße İstanbul ΟΔΟΣ 東京 🙂 e\u0301 a\u00a0b  \u2003c\x00d \x85 \x1c~ ~",
        10_005: "a" * 5000,
        10_006: "ab " * 3000,
        10_007: generate_text(1, 30_000),
        10_008: None,
        2**63 - 1: "highest id",
    }


def edge_case_rows(texts: Mapping[int, str | None]) -> list[tuple]:
    """Return the texts as rows, plus duplicate-ID and null-ID rows that must not affect results."""
    doc_id, text = next(row for row in texts.items() if row[1])
    return [*texts.items(), (doc_id, text), (doc_id, text + " later"), (None, text)]


def documents(spark: SparkSession, rows: Iterable[tuple] | Mapping) -> DataFrame:
    """Build a three-partition DataFrame of (doc_id, text, ...) plus ``CONFLICTING_COLUMNS``."""
    df = spark.createDataFrame(document_table(rows)).repartition(3)
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def document_table(rows: Iterable[tuple] | Mapping) -> pa.Table:
    rows = rows.items() if isinstance(rows, Mapping) else rows
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def write_corpus(corpus_dir: Path, **tables: pa.Table) -> str:
    """Write each named table as two Parquet files, with ``CONFLICTING_COLUMNS`` added."""
    for name, table in tables.items():
        for col_name in CONFLICTING_COLUMNS:
            table = table.append_column(col_name, pa.repeat("extra", len(table)))
        (corpus_dir / f"{name}.parquet").mkdir()
        for part in range(2):
            row_indices = pa.array(range(part, len(table), 2), pa.int64())
            pq.write_table(
                table.take(row_indices),
                corpus_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(corpus_dir)


def read_table_rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by the first column of ``df``, which must be unique."""
    rows = df.select(df.columns[0], *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def least_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
