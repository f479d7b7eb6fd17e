"""Spatial interpolation and change-point detection using neighbouring places' yearly series."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions import geo, stats
from isotherm.operators.joins import null_safe_join
from isotherm.plans.history.readings import COORDINATE_COLUMNS, PLACE_KEY

INTERPOLATION_RADIUS_KM = 1200.0
MIN_BREAK_YEARS = 30

_EPSILON = 10.0**-stats.ROUNDING_DIGITS


def warming_map(
    history: DataFrame, radius_km: float = INTERPOLATION_RADIUS_KM
) -> DataFrame:
    """Compute the distance-weighted mean departure within ``radius_km`` per year and grid point.

    Places that share coordinates are pre-aggregated, and distances are computed once per
    coordinate pair instead of once per year.
    """
    departure = F.col("temperature") - F.col("historical_mean_temperature")
    positions = (
        history.filter(
            departure.isNotNull()
            & geo.is_valid_coordinate(*map(F.col, COORDINATE_COLUMNS))
        )
        .groupBy(*COORDINATE_COLUMNS, "year")
        .agg(F.count("*").alias("places"), F.sum(departure).alias("departures"))
        .groupBy(*COORDINATE_COLUMNS)
        .agg(F.collect_list(F.struct("year", "places", "departures")).alias("years"))
    )
    weight = 1 - F.col("km") / radius_km
    mean = F.try_divide(
        F.sum(weight * F.col("departures")), F.sum(weight * F.col("places"))
    )
    return (
        _with_grid_points(positions, radius_km)
        .select("cell_latitude", "cell_longitude", "km", F.inline("years"))
        .groupBy("year", "cell_latitude", "cell_longitude")
        .agg(
            F.sum("places").alias("num_places"),
            F.when(F.abs(mean) <= _EPSILON, 0.0)
            .otherwise(mean)
            .alias("mean_departure"),
            F.min("km").alias("nearest_km"),
        )
    )


def series_breaks(yearly: DataFrame, min_years: int = MIN_BREAK_YEARS) -> DataFrame:
    """Find each place's most likely change point relative to the other places in its grid cell.

    Each split of the yearly difference series is scored by its squared mean shift, with the shift
    measured in standard errors. Ties go to the earliest year.
    """
    window = Window.partitionBy(*PLACE_KEY)
    cumulative_window = window.orderBy("year")
    n, k, total, prefix_sum = map(
        F.col, ["num_years", "earlier_years", "total", "earlier_total"]
    )
    shift = (total - prefix_sum) / (n - k) - prefix_sum / k
    score = F.pow(shift / F.col("deviation"), 2) * k * (n - k) / n
    splits = (
        _compute_neighbour_differences(yearly)
        .select(
            *PLACE_KEY,
            F.count("*").over(window).alias("num_years"),
            F.sum("difference").over(window).alias("total"),
            F.stddev_samp("difference").over(window).alias("deviation"),
            F.count("*").over(cumulative_window).alias("earlier_years"),
            F.sum("difference").over(cumulative_window).alias("earlier_total"),
            F.lead("year").over(cumulative_window).alias("break_year"),
        )
        .filter((n >= min_years) & (k < n) & (F.col("deviation") >= stats.MIN_STDDEV))
        .withColumns({"break_shift": shift, "break_score": score})
        .withColumn("best_score", F.max("break_score").over(window))
    )
    earliest_split = F.min(
        F.struct("num_years", "break_year", "break_shift", "break_score")
    )
    best_splits = splits.filter(F.col("break_score") >= F.col("best_score") - _EPSILON)
    return (
        best_splits.groupBy(*PLACE_KEY)
        .agg(earliest_split.alias("split"))
        .select(*PLACE_KEY, "split.*")
    )


def _with_grid_points(positions: DataFrame, radius_km: float) -> DataFrame:
    """Pair each position with every grid cell centre less than ``radius_km`` away."""
    latitude, longitude = map(F.col, COORDINATE_COLUMNS)

    def explode_centres(num_cells: int):
        return F.explode(
            F.lit(
                [(n + 0.5 - num_cells / 2) * geo.CELL_DEGREES for n in range(num_cells)]
            )
        )

    radius_degrees = math.degrees(radius_km / geo.EARTH_RADIUS_KM) + _EPSILON
    distance_km = geo.great_circle_km(
        latitude, longitude, F.col("cell_latitude"), F.col("cell_longitude")
    )
    return (
        positions.withColumn("cell_latitude", explode_centres(geo.GRID_ROWS))
        .filter(F.abs(F.col("cell_latitude") - latitude) <= radius_degrees)
        .withColumn("cell_longitude", explode_centres(geo.GRID_COLUMNS))
        .withColumn("km", distance_km)
        .filter(F.col("km") < radius_km)
    )


def _compute_neighbour_differences(yearly: DataFrame) -> DataFrame:
    """Compute each place's yearly departure minus the mean departure of others in its cell."""
    gridded = yearly.withColumn(
        "cell_id", geo.grid_cell(*map(F.col, COORDINATE_COLUMNS))
    )
    departure = F.col("temperature") - F.avg("temperature").over(
        Window.partitionBy(*PLACE_KEY)
    )
    departures = gridded.dropna(subset="cell_id").withColumn("departure", departure)
    cell_totals = departures.groupBy("cell_id", "year").agg(
        F.count("*").alias("places"), F.sum("departure").alias("departures")
    )
    neighbour_mean = (F.col("departures") - F.col("departure")) / (F.col("places") - 1)
    joined = null_safe_join(
        departures, cell_totals.filter("places > 1"), ["cell_id", "year"], "inner"
    )
    return joined.select(
        *PLACE_KEY, "year", (F.col("departure") - neighbour_mean).alias("difference")
    )
