"""Monthly aggregations of the readings.

The data has one row per place and year with a 12-element array of months. This shuffles a twelfth
of the rows and bounds each place's window partition by the number of calendar years.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions import stats
from isotherm.functions.geo import latitude_band
from isotherm.plans.history.readings import (
    PLACE_KEY,
    place_window,
    aggregate_by_place,
    parse_readings,
    valid_temperature,
)
from isotherm.plans.history.yearly import reading_aggregates

MONTHS_PER_YEAR = 12

# Limits the relative rank error of percentile_approx to 1/1000.
_QUANTILE_ACCURACY = 1000


def build_month_array(element_fn: Callable[[int], Column]) -> Column:
    """Build an array of ``element_fn(i)`` for month indices 0 (January) to 11 (December)."""
    return F.array(*map(element_fn, range(MONTHS_PER_YEAR)))


def monthly_means(raw: DataFrame, periods: Sequence[str] = ("year",)) -> DataFrame:
    """Compute ``months`` per place and period: each calendar month's mean valid reading, or null.

    Also includes the period's ``reading_aggregates``, so yearly means need no second pass.
    """
    month_aggs = {}
    for i in range(MONTHS_PER_YEAR):
        month_temperature = F.when(
            F.col("month") == i + 1, F.col("average_temperature")
        )
        month_aggs |= {
            f"sum_{i}": F.sum(month_temperature),
            f"count_{i}": F.count(month_temperature),
        }
    months = build_month_array(lambda i: F.try_divide(f"sum_{i}", f"count_{i}"))
    aggregated = aggregate_by_place(
        raw, periods, month_aggs | reading_aggregates(), for_windows=True
    )
    return aggregated.withColumn("months", months).drop(*month_aggs)


def monthly_normals(monthly: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation across years per place and calendar month."""

    def build_normal(month_index: int) -> Column:
        temperature = F.col("months")[month_index]
        return F.struct(
            F.lit(month_index + 1).alias("month"),
            F.avg(temperature).alias("normal_temperature"),
            F.stddev_samp(temperature).alias("stddev_temperature"),
        )

    normals = monthly.groupBy(*PLACE_KEY).agg(
        build_month_array(build_normal).alias("normals")
    )
    return normals.select(*PLACE_KEY, F.inline("normals"))


def monthly_anomalies(
    monthly: DataFrame, threshold: float = stats.ANOMALY_THRESHOLD
) -> DataFrame:
    """Return the months with an anomalous z-score for their place and calendar month."""
    window = place_window()
    months = F.col("months")
    month_index = F.col("slot")
    normal = F.col("normals")[month_index]
    stddev = F.col("stddevs")[month_index]
    z = stats.zscore(F.col("temperature"), normal, stddev)
    return (
        monthly.withColumns(
            {
                "normals": build_month_array(lambda i: F.avg(months[i]).over(window)),
                "stddevs": build_month_array(
                    lambda i: F.stddev_samp(months[i]).over(window)
                ),
            }
        )
        .select("*", F.posexplode(months).alias("slot", "temperature"))
        .filter(stats.is_anomaly(z, threshold))
        .select(
            *PLACE_KEY,
            "year",
            (month_index + 1).alias("month"),
            "temperature",
            normal.alias("normal_temperature"),
            stddev.alias("stddev_temperature"),
            z.alias("temperature_zscore"),
            stats.anomaly_status(z, stats.HISTORY_LABELS, threshold).alias(
                "anomaly_status"
            ),
        )
    )


def temperature_records(monthly: DataFrame) -> DataFrame:
    """Count record highs and lows per country and year.

    Each value is compared with the same place and calendar month in all prior years. In a stable
    climate the n-th value is a record high with probability 1/n, which gives ``expected_records``.
    """
    prior_window = (
        place_window().orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    )
    months = F.col("months")
    month_index = F.col("slot")
    temperature = F.col("temperature")
    tolerance = 10.0**-stats.ROUNDING_DIGITS

    def agg_prior_years(agg_fn: Callable[[Column], Column]) -> Column:
        return build_month_array(lambda i: agg_fn(months[i]).over(prior_window))

    prior_stats = {
        "seen": agg_prior_years(F.count),
        "highest": agg_prior_years(F.max),
        "lowest": agg_prior_years(F.min),
    }
    return (
        monthly.withColumns(prior_stats)
        .select("*", F.posexplode(months).alias("slot", "temperature"))
        .filter(temperature.isNotNull() & (F.col("seen")[month_index] > 0))
        .groupBy("country", "year")
        .agg(
            F.count("*").alias("tested_months"),
            F.count_if(temperature > F.col("highest")[month_index] + tolerance).alias(
                "record_highs"
            ),
            F.count_if(temperature < F.col("lowest")[month_index] - tolerance).alias(
                "record_lows"
            ),
            F.sum(1 / (F.col("seen")[month_index] + 1)).alias("expected_records"),
        )
    )


def coverage_gaps(monthly: DataFrame) -> DataFrame:
    """Find each place's runs of missing months between two months with valid readings."""
    year_offset = F.col("year") * MONTHS_PER_YEAR
    covered_months = F.array_compact(
        F.transform(
            "months", lambda value, i: F.when(value.isNotNull(), year_offset + i)
        )
    )
    window = place_window().orderBy("year")
    last_covered = F.max(F.array_max("covered")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_covered = F.coalesce(
        F.get("covered", F.col("position") - 1), F.col("last_covered")
    )
    next_covered = F.col("after")

    def to_month_start(month: Column) -> Column:
        return F.make_date(
            F.floor(month / MONTHS_PER_YEAR), month % MONTHS_PER_YEAR + 1, F.lit(1)
        )

    return (
        monthly.withColumn("covered", covered_months)
        .withColumn("last_covered", last_covered)
        .select("*", F.posexplode("covered").alias("position", "after"))
        .filter(next_covered - prev_covered > 1)
        .select(
            *PLACE_KEY,
            to_month_start(prev_covered + 1).alias("gap_start"),
            to_month_start(next_covered - 1).alias("gap_end"),
            (next_covered - prev_covered - 1).alias("missing_months"),
        )
    )


def band_quantiles(raw: DataFrame) -> DataFrame:
    """Approximate the p05, p50 and p95 of monthly readings per latitude band and decade.

    Quantile sketches are merged across tasks, so skewed bands need no extra memory.
    """
    readings = parse_readings(raw).select(
        latitude_band(F.col("latitude_numeric")).alias("latitude_band"),
        (F.col("year") - F.col("year") % 10).alias("decade"),
        valid_temperature().alias("temperature"),
    )
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    quantiles = F.percentile_approx(
        "temperature", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        readings.groupBy("latitude_band", "decade")
        .agg(
            F.count("temperature").alias("num_readings"),
            *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
        )
        .filter(F.col("num_readings") > 0)
    )
