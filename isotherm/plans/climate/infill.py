"""Impute a place's monthly temperature from its other months.

A month's departure from its normal is predicted from the departures in the rest of that year and
in the surrounding years. The two coefficients are fitted by ridge regression across all places.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.operators.regression import fit_ridge
from isotherm.plans.climate.monthly import MONTHS_PER_YEAR, build_month_array
from isotherm.plans.history.readings import PLACE_KEY, place_window
from isotherm.sources.scratch import materialize

SURROUNDING_YEARS = 7
_FEATURES = ["year_departure", "surrounding_departure"]


def evaluate_held_out(monthly: DataFrame, holdout_interval: int = 7) -> DataFrame:
    """Hold out every ``holdout_interval``-th month and return its predicted and actual values."""

    def is_held_out(month: Column | int) -> Column:
        return (MONTHS_PER_YEAR * F.col("year") + month) % holdout_interval == 0

    predictions = _fit_and_predict(monthly, is_held_out)
    return predictions.filter(is_held_out(F.col("month"))).dropna(
        subset="actual_temperature"
    )


def fill_missing_months(monthly: DataFrame) -> DataFrame:
    """Predict the months with no valid reading, for years that have at least one."""
    predictions = _fit_and_predict(monthly, lambda month: F.lit(False))
    return predictions.filter(F.col("actual_temperature").isNull()).drop(
        "actual_temperature"
    )


def _fit_and_predict(
    monthly: DataFrame, is_held_out: Callable[[int], Column]
) -> DataFrame:
    """Fit on the months that are not held out and predict every month that has a normal."""
    month_features = _build_month_features(
        materialize(_build_year_features(monthly, is_held_out))
    )
    model = fit_ridge(month_features, _FEATURES, "departure")
    return month_features.dropna(subset="normal_temperature").select(
        *PLACE_KEY,
        "year",
        "month",
        "actual_temperature",
        "normal_temperature",
        (F.col("normal_temperature") + model.prediction()).alias(
            "predicted_temperature"
        ),
    )


def _build_year_features(
    monthly: DataFrame, is_held_out: Callable[[int], Column]
) -> DataFrame:
    """Compute monthly normals and departures per place and year, excluding held-out months."""
    window = place_window()
    surrounding_window = window.orderBy("year").rangeBetween(
        -SURROUNDING_YEARS, SURROUNDING_YEARS
    )
    known_departures = F.array_compact("departures")
    features = [
        "months",
        "normals",
        "departures",
        "total",
        "count",
        "surrounding_departure",
    ]

    def sum_surrounding_years(name: str) -> Column:
        return F.sum(name).over(surrounding_window) - F.col(name)

    return (
        monthly.filter(F.col("months_count") > 0)
        .withColumn(
            "visible",
            build_month_array(
                lambda i: F.when(~is_held_out(i + 1), F.col("months")[i])
            ),
        )
        .withColumn(
            "normals",
            build_month_array(lambda i: F.avg(F.col("visible")[i]).over(window)),
        )
        .withColumn("departures", F.zip_with("visible", "normals", lambda a, b: a - b))
        .withColumns(
            {
                "total": F.aggregate(
                    known_departures, F.lit(0.0), lambda acc, x: acc + x
                ),
                "count": F.size(known_departures),
            }
        )
        .withColumn(
            "surrounding_departure",
            _shrinkage_mean(
                sum_surrounding_years("total"), sum_surrounding_years("count")
            ),
        )
        .select(*PLACE_KEY, "year", *features)
    )


def _build_month_features(year_features: DataFrame) -> DataFrame:
    """Explode to one row per month, with leave-one-out features as if that month were missing."""
    month_index = F.col("slot")
    departure = F.col("departures")[month_index]
    leave_one_out_mean = _shrinkage_mean(
        F.col("total") - F.coalesce(departure, F.lit(0.0)),
        F.col("count") - departure.isNotNull().cast("int"),
    )
    months = year_features.select(
        "*", F.posexplode("months").alias("slot", "actual_temperature")
    )
    return months.withColumns(
        {
            "month": month_index + 1,
            "normal_temperature": F.col("normals")[month_index],
            "departure": departure,
            "year_departure": leave_one_out_mean,
        }
    )


def _shrinkage_mean(total: Column, count: Column) -> Column:
    """Return a mean that shrinks towards 0 for small sample sizes."""
    return total / (count + 3)
