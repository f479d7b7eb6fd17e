"""Unit conversions and wind calculations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_CELSIUS_IN_KELVIN = 273.15
CALM_BEARING = 270.0


def kelvin_to_celsius(kelvin: Column) -> Column:
    return kelvin - ZERO_CELSIUS_IN_KELVIN


def wind_speed(eastward: Column, northward: Column) -> Column:
    """Return the magnitude of the wind vector, or null if either component is null."""
    return F.hypot(eastward, northward)


def wind_direction(eastward: Column, northward: Column) -> Column:
    """Return the bearing the wind blows from, in [0, 360), or null if either component is null."""
    bearing = (270 - F.degrees(F.atan2(northward, eastward))) % 360
    return F.when((eastward == 0) & (northward == 0), CALM_BEARING).otherwise(bearing)
