"""Tests for sigma clipping, connected regions and sessionization."""

import random
import statistics

from pyspark.sql import functions as F

from isotherm.operators.clipping import sigma_clip
from isotherm.operators.regions import connected_cells
from isotherm.operators.spans import sessionize_spans
from tests.support import assert_rows_equal


def reference_sigma_clip(values):
    retained, passes = values, 0
    while True:
        mean = statistics.fmean(retained)
        stddev = statistics.stdev(retained) if len(retained) > 1 else None
        inliers = [
            value for value in retained if not stddev or abs(value - mean) <= 2 * stddev
        ]
        if len(inliers) == len(retained):
            return passes, len(retained), len(values) - len(retained), mean, stddev
        retained, passes = inliers, passes + 1


def test_sigma_clip_iterates_until_convergence(spark):
    rng = random.Random(5)
    groups = {
        "bell": [rng.gauss(0, 1) for _ in range(300)],
        "one outlier for each of many passes": [0.0] * 10 + [8.0**i for i in range(14)],
        "constant": [0.1] * 30,
        "lone": [4.0],
        None: [1.0, 2.0, 1.0, 2.0, 1.0, 2.0, 90.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    values_df = spark.createDataFrame(rows, "key string, x double")
    result_df = sigma_clip(values_df, ["key"], "x")
    assert_rows_equal(
        result_df,
        [(key, *reference_sigma_clip(values)) for key, values in groups.items()],
    )


def test_regions_wrap_at_the_date_line_but_not_over_the_poles(spark):
    diagonal = [72 * (5 + step) + 10 + step for step in range(25)]
    regions = {1: [[0, 71, 72 + 70], [36], [72 * 35], diagonal], 2: [[1]]}
    expected = [
        (year, cell, min(region), len(region))
        for year in regions
        for region in regions[year]
        for cell in region
    ]
    cells_df = spark.createDataFrame(
        [row[:2] for row in expected], "year int, cell_id int"
    )
    assert_rows_equal(connected_cells(cells_df, ["year"]), expected)


def test_nested_spans_do_not_split_session(spark):
    spans = [("a", 0, 50), ("a", 2, 3), ("a", 52, 53), ("a", 56, 56), ("b", 54, 55)]
    spans_df = spark.createDataFrame(spans, "key string, first int, last int")
    sessions = sessionize_spans(
        spans_df, ["key"], F.col("first"), F.col("last"), max_gap=2
    )
    result_df = sessions.agg(F.min("first"), F.max("last")).drop("run")
    assert_rows_equal(result_df, [("a", 0, 53), ("a", 56, 56), ("b", 54, 55)])
