"""Forecast verification against polled observations: error metrics and bias correction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR, add_seconds
from isotherm.operators.joins import null_safe_join, scalar_aggregate
from isotherm.operators.regression import LinearModel, fit_ridge
from isotherm.plans.polls.records import parse_polls
from isotherm.sources.scratch import materialize

_STEP_KEY = ["latitude", "longitude", "forecast_time"]


def join_forecasts_to_polls(forecasts: DataFrame, raw_polls: DataFrame) -> DataFrame:
    """Join each forecast step to the mean observed temperature at its location and time."""
    observed = (
        parse_polls(raw_polls, "forecast_time")
        .select("poll_id", *_STEP_KEY, "temperature_celsius")
        .dropna()
        .distinct()
        .groupBy(*_STEP_KEY)
        .agg(F.avg("temperature_celsius").alias("observed_temp"))
    )
    pairs = null_safe_join(forecasts, observed, _STEP_KEY, "inner")
    return pairs.withColumn("error", F.col("forecast_temp") - F.col("observed_temp"))


def error_metrics_by_lead_time(pairs: DataFrame) -> DataFrame:
    """Compute bias, mean absolute error and root mean squared error for each lead time."""
    error = F.col("error")
    return pairs.groupBy("lead_hours").agg(
        F.count("*").alias("num_pairs"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    )


def fit_error_model(pairs: DataFrame) -> LinearModel:
    """Fit a ridge regression of error on lead time, local time of day, latitude and temperature."""
    features = _feature_columns()
    return fit_ridge(pairs.withColumns(features), list(features), "error", penalty=5.0)


def apply_bias_correction(forecasts: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``corrected_temp``: the forecast minus the model's predicted error."""
    corrected_temp = (F.col("forecast_temp") - model.prediction()).alias(
        "corrected_temp"
    )
    return forecasts.withColumns(_feature_columns()).select(
        *forecasts.columns, corrected_temp
    )


def correct_latest_forecasts(pairs: DataFrame, hours: int = 24) -> DataFrame:
    """Hold out the last ``hours`` hours and correct them with a model trained on earlier pairs."""
    pairs = materialize(pairs)
    max_forecast_time = scalar_aggregate(pairs, F.max("forecast_time"))
    is_held_out = F.col("forecast_time") > add_seconds(
        max_forecast_time, -hours * SECONDS_PER_HOUR
    )
    model = fit_error_model(pairs.filter(~is_held_out))
    return apply_bias_correction(pairs.filter(is_held_out), model).select(
        "response_id",
        "step_no",
        "forecast_time",
        "lead_hours",
        "forecast_temp",
        "observed_temp",
        "corrected_temp",
    )


def _feature_columns() -> dict[str, Column]:
    lead_hours = F.col("lead_hours").cast("double")
    solar_angle = F.radians(
        F.unix_seconds("forecast_time") % SECONDS_PER_DAY / SECONDS_PER_DAY * 360
        + F.col("longitude")
    )
    return {
        "lead": lead_hours,
        "root_of_lead": F.sqrt(F.abs(lead_hours)),
        "sun_sine": F.sin(solar_angle),
        "sun_cosine": F.cos(solar_angle),
        "degrees_from_equator": F.abs("latitude"),
        "warmth": F.col("forecast_temp"),
    }
