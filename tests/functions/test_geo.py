import math
from functools import partial

import pytest

from isotherm.functions import geo
from tests.support import evaluate_column_function


def test_latitude_band_lower_bounds_are_inclusive(spark):
    cases = {
        60.0: "Arctic (60°+)",
        59.99: "Northern Temperate (30-60°)",
        30.0: "Northern Temperate (30-60°)",
        0.0: "Tropical North (0-30°)",
        -0.01: "Tropical South (0-30°)",
        -30.0: "Tropical South (0-30°)",
        -60.0: "Southern Temperate (30-60°)",
        -60.01: "Antarctic (60°-)",
        None: None,
    }
    assert evaluate_column_function(spark, geo.latitude_band, "double", cases) == list(
        cases.values()
    )


def test_null_latitude_is_not_equatorial(spark):
    hemisphere_fn = partial(geo.hemisphere, labels=geo.CURRENT_HEMISPHERES)
    actual = evaluate_column_function(
        spark, hemisphere_fn, "double", [0.1, -0.1, 0.0, None]
    )
    assert actual == ["North", "South", "Equatorial", None]


def test_coordinate_name_avoids_scientific_notation(spark):
    cases = {
        (48.5, -2.0): "Lat48.5_Lon-2.0",
        (0.00001, 179.9999): "Lat0.00001_Lon179.9999",
    }
    assert evaluate_column_function(
        spark, geo.coordinate_name, "double, double", cases
    ) == list(cases.values())


def test_grid_cells_include_south_and_west_edges(spark):
    cases = {
        (-90.0, -180.0): 0,
        (-85.0, -175.0): 73,
        (89.9, 179.9): 2591,
        (90.0, 0.0): None,
        (0.0, 180.0): None,
    }
    assert evaluate_column_function(
        spark, geo.grid_cell, "double, double", cases
    ) == list(cases.values())


def test_great_circle_distance_across_date_line_and_pole(spark):
    arc_degrees = {
        (0.0, 179.5, 0.0, -179.5): 1,
        (89.0, 0.0, 89.0, 180.0): 2,
        (8.0, 0.0, -8.0, 180.0): 180,
    }
    actual = evaluate_column_function(
        spark, geo.great_circle_km, "double, double, double, double", arc_degrees
    )
    assert actual == pytest.approx(
        [6371 * math.radians(arc) for arc in arc_degrees.values()]
    )
