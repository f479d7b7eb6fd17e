import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from isotherm.operators import ranking
from isotherm.operators.ranking import RankingSpec, ascending
from isotherm.session import overridden
from tests.support import assert_rows_equal, get_executed_plan

RNG = random.Random(3)
ROWS = [
    (RNG.choice(["hot", "hot", "hot", "b", None]), float(RNG.randrange(40)), row_id)
    for row_id in range(600)
] + [("lone", 5.0, 600)]


@pytest.fixture
def rows(spark):
    """Yield test data with partition coalescing disabled so the hot key spans multiple tasks."""
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark.createDataFrame(ROWS, "key string, value double, id long")


def test_group_row_numbers_are_consecutive_across_partitions(rows):
    row_numbers = Counter()
    group_sizes = Counter(key for key, _, _ in ROWS)
    expected = []
    for key, value, row_id in sorted(ROWS, key=lambda row: (-row[1], row[2])):
        row_numbers[key] += 1
        expected.append((key, value, row_id, group_sizes[key], row_numbers[key]))

    result_df = ranking.with_row_number(
        rows, [F.desc("value"), F.asc("id")], ["key"], size_column="size"
    )
    assert_rows_equal(result_df, expected)
    partitioned_rows = result_df.withColumn("task", F.spark_partition_id()).collect()
    assert len({row.task for row in partitioned_rows if row.key == "hot"}) > 2


def test_strings_are_ordered_by_code_point_with_nulls_last(spark):
    names = ["Z", "a", "é", "～", "\U0001f30d", None]
    df = spark.createDataFrame([(name,) for name in reversed(names)], "name string")
    assert_rows_equal(
        ranking.with_row_number(df, ascending("name")), zip(names, range(1, 7))
    )


def test_exact_quantile_interpolates_like_numpy(rows):
    groups = {
        key: [value for row_key, value, _ in ROWS if row_key == key]
        for key, _, _ in ROWS
    }
    expected = [
        (key, len(values), float(np.mean(values)), float(np.quantile(values, 0.95)))
        for key, values in groups.items()
    ]
    assert_rows_equal(
        ranking.exact_quantile(rows, ["key"], "value", "id", 0.95), expected
    )


def test_top_n_limit_is_applied_before_shuffle(rows):
    value = F.col("value")
    specs = {
        "high": RankingSpec(value),
        "low": RankingSpec(-value, only=F.col("key") == "lone"),
    }
    result_df = ranking.build_rankings(rows, specs, ["id"], 2)
    first, second = sorted(ROWS, key=lambda row: (-row[1], row[2]))[:2]
    assert_rows_equal(
        result_df, [("high", 1, *first), ("high", 2, *second), ("low", 1, *ROWS[-1])]
    )
    assert ", 2, Partial" in get_executed_plan(result_df)
