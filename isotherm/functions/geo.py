"""Latitude bands, hemispheres, grid cells and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# (inclusive minimum latitude, label) for each band, ordered from north to south.
LATITUDE_BANDS = (
    (60.0, "Arctic (60°+)"),
    (30.0, "Northern Temperate (30-60°)"),
    (0.0, "Tropical North (0-30°)"),
    (-30.0, "Tropical South (0-30°)"),
    (-60.0, "Southern Temperate (30-60°)"),
    (float("-inf"), "Antarctic (60°-)"),
)

# Hemisphere labels as (north, south, equator); None leaves the equator unlabelled.
REPORT_HEMISPHERES = ("Northern", "Southern", None)
SERVED_HEMISPHERES = ("North", "South", None)
CURRENT_HEMISPHERES = ("North", "South", "Equatorial")

CELL_DEGREES = 5
GRID_ROWS = 180 // CELL_DEGREES
GRID_COLUMNS = 360 // CELL_DEGREES

# A DecimalFormat pattern with enough decimal places to print any double in full.
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 339


def latitude_band(latitude: Column) -> Column:
    """Return the latitude band label, or null if the latitude is null."""
    return F.coalesce(
        *(F.when(latitude >= min_lat, label) for min_lat, label in LATITUDE_BANDS)
    )


def hemisphere(latitude: Column, labels: tuple[str, str, str | None]) -> Column:
    """Return the hemisphere label, or null if the latitude is null."""
    north, south, equator = labels
    return (
        F.when(latitude > 0, north)
        .when(latitude < 0, south)
        .when(latitude == 0, equator)
    )


def coordinate_name(latitude: Column, longitude: Column) -> Column:
    """The stand-in name of an unnamed place, such as ``Lat48.5_Lon-2.0``."""

    def format_degrees(degrees: Column) -> Column:
        return F.call_function("format_number", degrees, F.lit(_PLAIN_DECIMAL_FORMAT))

    return F.concat(
        F.lit("Lat"), format_degrees(latitude), F.lit("_Lon"), format_degrees(longitude)
    )


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def grid_cell(latitude: Column, longitude: Column) -> Column:
    """Return a point's five-degree grid cell id, in row-major order from the south-west.

    A cell includes its south and west edges. Returns null for points outside the grid.
    """
    row = F.floor(latitude / CELL_DEGREES) + GRID_ROWS // 2
    column = F.floor(longitude / CELL_DEGREES) + GRID_COLUMNS // 2
    in_grid = (
        is_valid_coordinate(latitude, longitude) & (latitude < 90) & (longitude < 180)
    )
    return F.when(in_grid, (row * GRID_COLUMNS + column).cast("int"))


def cell_weight(cell_id: Column) -> Column:
    """Return a cell's area weight: the cosine of its central latitude."""
    return F.cos(F.radians((F.floor(cell_id / GRID_COLUMNS) + 0.5) * CELL_DEGREES - 90))


def planar_degrees(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the Euclidean distance in degrees, without wrapping at the antimeridian."""
    delta_lat = lat_a - lat_b
    delta_lon = lon_a - lon_b
    return F.sqrt(delta_lat * delta_lat + delta_lon * delta_lon)


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the great-circle distance in km, using the haversine formula."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    half_chord = F.sqrt(
        haversine(lat_a - lat_b) + cos_lat_product * haversine(lon_a - lon_b)
    )
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )


def unit_vector(latitude: Column, longitude: Column) -> list[Column]:
    """Return the point's Cartesian coordinates on the unit sphere."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
