"""Standard deviations, z-scores, anomaly labels and report rounding."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

ANOMALY_THRESHOLD = 2.0

# A standard deviation below this is treated as floating-point noise from a constant series.
MIN_STDDEV = 1e-9

# Decimal places beyond this precision depend on the order in which partitions were summed.
ROUNDING_DIGITS = 9

# Floating-point error can push a z-score that equals the threshold this far above it.
SCORE_TOLERANCE = 1e-12


class AnomalyLabels(NamedTuple):
    hot: str
    cold: str
    normal: str


# Anomaly labels for the yearly history, the current snapshot and the poll stream.
HISTORY_LABELS = AnomalyLabels("Exceptionally Hot", "Exceptionally Cold", "Normal")
CURRENT_LABELS = AnomalyLabels(
    "Currently Exceptionally Hot", "Currently Exceptionally Cold", "Normal"
)
STREAM_LABELS = AnomalyLabels(
    "🔥 Exceptionally Hot", "❄️ Exceptionally Cold", "✓ Normal"
)


def sample_stddev(values: Column | str) -> Column:
    """Aggregate to the sample standard deviation: null for one value, exactly 0 if constant."""
    stddev = F.stddev_samp(values)
    return F.when(stddev < MIN_STDDEV, 0.0).otherwise(stddev)


def zscore(value: Column, mean: Column, stddev: Column) -> Column:
    """Return the z-score, or null if any input is null or the series is constant."""
    return (value - mean) / F.when(stddev >= MIN_STDDEV, stddev)


def is_anomaly(z: Column, threshold: float = ANOMALY_THRESHOLD) -> Column:
    """Return whether ``abs(z)`` strictly exceeds the threshold; false if ``z`` is null."""
    return F.coalesce(F.abs(z) > threshold + SCORE_TOLERANCE, F.lit(False))


def anomaly_status(
    z: Column, labels: AnomalyLabels, threshold: float = ANOMALY_THRESHOLD
) -> Column:
    anomaly_label = F.when(z > 0, labels.hot).otherwise(labels.cold)
    return F.when(is_anomaly(z, threshold), anomaly_label).otherwise(labels.normal)


def max_by_abs(z: Column | str) -> Column:
    """Aggregate to the value with the largest magnitude, preserving its sign."""
    return F.max_by(z, F.abs(z))


def rank_key(value: Column) -> Column:
    """Return a sort key for ``value`` that treats floating-point noise as a tie."""
    return F.rint(value * 10**ROUNDING_DIGITS)


def rounded(value: Column | str, digits: int = 2) -> Column:
    """Round half away from zero, with the same result regardless of input partitioning.

    A mean that is exactly 2.675 may be computed as 2.67499999999. Rounding to ``ROUNDING_DIGITS``
    first makes such ties deterministic.
    """
    return F.round(F.round(value, ROUNDING_DIGITS), digits)
