"""Temporal and spatial patterns in the yearly history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.geo import cell_weight, grid_cell
from isotherm.functions.stats import HISTORY_LABELS, max_by_abs
from isotherm.operators.clipping import sigma_clip
from isotherm.operators.regions import connected_cells
from isotherm.operators.spans import sessionize_spans
from isotherm.plans.history.readings import CITY_KEY, COORDINATE_COLUMNS, PLACE_KEY


def anomaly_streaks(history: DataFrame) -> DataFrame:
    """Find each place's streaks of consecutive anomalous years of the same status (hot or cold)."""
    year = F.col("year")
    anomalies = history.filter("is_anomaly")
    return (
        sessionize_spans(
            anomalies, [*PLACE_KEY, "anomaly_status"], year, year, max_gap=1
        )
        .agg(
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            F.count("*").cast("int").alias("num_years"),
            max_by_abs("temperature_zscore").alias("peak_zscore"),
        )
        .drop("run")
    )


def global_anomaly_series(history: DataFrame) -> DataFrame:
    """Compute the yearly global departure, area-weighting cells so dense regions don't dominate."""
    departure = F.col("temperature") - F.col("historical_mean_temperature")
    cells = (
        _with_cell_id(history.filter(departure.isNotNull()))
        .groupBy("year", "cell_id")
        .agg(F.avg(departure).alias("departure"), F.count("*").alias("places"))
    )
    weight = cell_weight(F.col("cell_id"))
    return cells.groupBy("year").agg(
        (F.sum(weight * F.col("departure")) / F.sum(weight)).alias("global_departure"),
        F.count("*").alias("num_cells"),
        F.sum("places").alias("num_places"),
    )


def hot_regions(history: DataFrame) -> DataFrame:
    """Group each year's grid cells with hot anomalies into connected components."""
    hot_anomalies = _with_cell_id(
        history.filter(F.col("anomaly_status") == HISTORY_LABELS.hot)
    )
    cells = hot_anomalies.groupBy("year", "cell_id").agg(
        F.count("*").alias("hot_places")
    )
    return connected_cells(cells, ["year"])


def clipped_baselines(yearly: DataFrame) -> DataFrame:
    """Compute city baselines after removing outlier years by iterative sigma clipping."""
    return sigma_clip(yearly.dropna(subset=CITY_KEY), CITY_KEY, "temperature").select(
        *CITY_KEY,
        F.col("passes").alias("num_rounds"),
        F.col("kept").alias("kept_years"),
        F.col("removed").alias("removed_years"),
        F.col("mean").alias("mean_temperature"),
        F.col("stddev").alias("stddev_temperature"),
    )


def _with_cell_id(df: DataFrame) -> DataFrame:
    return df.withColumn("cell_id", grid_cell(*map(F.col, COORDINATE_COLUMNS))).dropna(
        subset="cell_id"
    )
