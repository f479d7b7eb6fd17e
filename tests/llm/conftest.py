"""Fixtures for the corpus operators."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from tests.llm.support import read_table_rows


@pytest.fixture(scope="session")
def session(spark: SparkSession) -> SparkSession:
    """Return a session with a few shuffle partitions and no coalescing, so groups span tasks."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "3")
    new_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return new_session


@pytest.fixture(scope="session")
def small_dir(data_dir: str) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def sample_texts(small_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")
    }
