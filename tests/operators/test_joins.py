from pyspark.sql import functions as F

from isotherm.operators.joins import null_safe_join
from isotherm.operators.substring import substring_join
from isotherm.session import overridden
from tests.support import assert_rows_equal, get_executed_plan

# Lower Spark's thresholds so that the small test data is treated as a large table.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
}


def test_join_to_group_aggregate_splits_skewed_partition(spark):
    key = F.when(F.col("id") % 3 > 0, F.col("id") % 1000).alias("key")
    skewed_df = spark.range(30_000, numPartitions=6).select(
        key, F.xxhash64("id").alias("load")
    )
    with overridden(spark, LARGE_TABLE_CONF):
        joined_df = null_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_executed_plan(joined_df)
        assert joined_df.filter("key IS NULL AND count = 10000").count() == 10_000


def test_substring_join_matches_brute_force(spark):
    texts = ["banana", "ban", "", None, "50% .*", "\U0001f30dé", "x" * 500 + "end"]
    terms = [
        "an",
        "an",
        "ana",
        "banana",
        "bananas",
        ".*",
        "_",
        "\U0001f30dé",
        "xend",
        "",
        None,
    ]
    result_df = substring_join(
        spark.createDataFrame([(text,) for text in texts], "text string"),
        "text",
        spark.createDataFrame([(term,) for term in terms], "term string"),
        "term",
    )
    assert_rows_equal(
        result_df, {(a, b) for a in texts for b in terms if a and b and b in a}
    )
