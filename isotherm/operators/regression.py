"""Ridge regression from a single aggregation over the training rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.stats import MIN_STDDEV


@dataclass(frozen=True)
class LinearModel:
    """A linear model with a weight and a training range for each feature column."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)
    ranges: Mapping[str, tuple[float, float]] = field(default_factory=dict)

    def prediction(self) -> Column:
        """Return the prediction, clamping features to the training range to avoid extrapolation."""
        total = F.lit(self.intercept)
        for name, weight in self.weights.items():
            min_value, max_value = map(F.lit, self.ranges[name])
            total += weight * F.greatest(min_value, F.least(F.col(name), max_value))
        return total


def fit_ridge(
    df: DataFrame, feature_cols: Sequence[str], target_col: str, penalty: float = 1.0
) -> LinearModel:
    """Regress ``target_col`` on ``feature_cols``. With no usable rows, the model predicts 0.

    Spark computes the means and covariances, and only that small system is solved on the driver.
    ``penalty`` applies to standardised features and carries the same weight as that many rows.
    """
    columns = [*feature_cols, target_col]
    upper_indices = np.triu_indices(len(columns))
    count, means, min_values, max_values, covariances = (
        df.dropna(subset=columns)
        .agg(
            F.count("*"),
            F.array(*map(F.avg, columns)),
            F.array(*map(F.min, feature_cols)),
            F.array(*map(F.max, feature_cols)),
            F.array(
                *(F.covar_pop(columns[i], columns[j]) for i, j in zip(*upper_indices))
            ),
        )
        .first()
    )
    if count == 0 or not np.isfinite([*means, *covariances]).all():
        return LinearModel()

    cov_matrix = np.zeros((len(columns), len(columns)))
    cov_matrix[upper_indices] = cov_matrix.T[upper_indices] = covariances
    feature_cov = cov_matrix[:-1, :-1]
    target_cov = cov_matrix[:-1, -1]
    ridge = np.diag(feature_cov.diagonal() * penalty / count + MIN_STDDEV)
    weights = np.linalg.solve(feature_cov + ridge, target_cov)
    return LinearModel(
        intercept=float(means[-1] - weights @ means[:-1]),
        weights=dict(zip(feature_cols, weights.tolist())),
        ranges=dict(zip(feature_cols, zip(min_values, max_values))),
    )
