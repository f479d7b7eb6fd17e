"""Tests for ridge regression and k-means clustering."""

import pytest
from pyspark.sql import functions as F

from isotherm.operators.kmeans import refine_clusters
from isotherm.operators.regression import LinearModel, fit_ridge


def test_ridge_recovers_coefficients_and_ignores_constant_feature(spark):
    features_df = spark.range(5000).selectExpr(
        "id % 7 * 1d AS a", "id % 11 * 1d AS b", "1d AS same"
    )
    model = fit_ridge(
        features_df.withColumn("y", F.expr("3 + 2 * a - b")), ["a", "b", "same"], "y"
    )
    assert model.intercept == pytest.approx(3, abs=0.01)
    assert model.weights == pytest.approx({"a": 2, "b": -1, "same": 0}, abs=0.01)

    outlier_df = spark.sql("SELECT 1e9 AS a, 0d AS b, 1d AS same")
    assert outlier_df.select(model.prediction()).first()[0] == pytest.approx(
        3 + 2 * 6, abs=0.01
    )


def test_ridge_predicts_zero_for_empty_training_data(spark):
    assert (
        fit_ridge(spark.createDataFrame([], "a double, y double"), ["a"], "y")
        == LinearModel()
    )


@pytest.mark.parametrize(
    "values, means",
    [([0, 1, 50, 51, 100, 101], [0.5, 50.5, 100.5]), ([4, 4, 4, 9], [4, 9])],
    ids=["three clusters", "too few distinct points"],
)
def test_kmeans_finds_up_to_k_clusters(spark, values, means):
    points_df = spark.createDataFrame(
        [([float(value)],) for value in values], "at array<double>"
    )
    clustering = refine_clusters(points_df, "at", 1, start=F.lit("one group"), k=3)
    assert sorted(clustering.means) == [[mean] for mean in means]
