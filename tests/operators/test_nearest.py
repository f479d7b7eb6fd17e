"""Compare broadcast and tree-based nearest-neighbour search with a brute-force reference."""

import math
import random

import pytest

from isotherm.operators.nearest import BY_LATITUDE, GREAT_CIRCLE, PLANAR, SiteIndex
from isotherm.operators.nearest.index import BROADCAST_BYTES_CONFIG_KEY
from isotherm.operators.nearest.search import NearestNeighbourSearch
from isotherm.operators.nearest.tree import SiteTree
from isotherm.session import overridden
from tests.support import assert_rows_equal, get_executed_plan

COLUMNS = "name string, lat double, lon double"


def haversine_km(a, b):
    lat_a = math.radians(a[0])
    lat_b = math.radians(b[0])
    hav_lat, hav_lon = (math.sin(math.radians(x - y) / 2) ** 2 for x, y in zip(a, b))
    return (
        2
        * 6371
        * math.asin(math.sqrt(hav_lat + math.cos(lat_a) * math.cos(lat_b) * hav_lon))
    )


def flat_degrees(a, b):
    return math.sqrt(sum((x - y) * (x - y) for x, y in zip(a, b)))


METRICS = {
    "latitude": (BY_LATITUDE, ["lat"], flat_degrees),
    "planar": (PLANAR, ["lat", "lon"], flat_degrees),
    "great_circle": (GREAT_CIRCLE, ["lat", "lon"], haversine_km),
}


def make_edge_case_positions():
    """Generate query points and sites that are scattered, clustered, co-located or exactly tied."""
    rng = random.Random(7)

    def sample_positions(count, lat=0, lon=0, spread=89):
        return [
            (lat + rng.uniform(-spread, spread), lon + 2 * rng.uniform(-spread, spread))
            for _ in range(count)
        ]

    tied_sites = [(-40.0, 60.5), (-40.0, 59.5)]
    sites = (
        sample_positions(150)
        + sample_positions(150, 45, 7, 0.01)
        + [(1.0, -179.9)] * 100
        + tied_sites
    )
    points = sample_positions(700) + sample_positions(30, 45, 7, 0.02) + sites[:5]
    points += [(1.0, 179.9), (-40.0, 60.0), (89.9, 10.0), (89.9, 10.0), (None, 1.0)]
    rng.shuffle(sites)
    named_sites = [(f"s{i}", *coords) for i, coords in enumerate(sites)] + [
        (None, 1.0, -179.9)
    ]
    return named_sites, [(f"p{i}", *coords) for i, coords in enumerate(points)]


def brute_force_nearest(sites, points, dimensions, distance_fn, neighbours):
    for point_name, *coords in points:
        if None in coords:
            yield point_name, None, None, None
            continue
        candidates = [
            (distance_fn(coords[:dimensions], site), name is None, name)
            for name, *site in sites
        ]
        for rank, (distance, _, name) in enumerate(sorted(candidates)[:neighbours], 1):
            yield point_name, rank, name, distance


def find_nearest_sites(index, spark, points, coordinates):
    result_df = index.attach(spark.createDataFrame(points, COLUMNS), coordinates)
    return result_df.select(
        "name", "site_rank", result_df["site.name"].alias("site"), "distance"
    )


@pytest.mark.parametrize("way", ["broadcast", "deep tree"])
@pytest.mark.parametrize(
    "name, neighbours", [("latitude", 1), ("planar", 1), ("great_circle", 3)]
)
def test_search_matches_brute_force(spark, name, neighbours, way):
    metric, coordinates, distance_fn = METRICS[name]
    sites, points = make_edge_case_positions()
    sites_df = spark.createDataFrame(sites, COLUMNS)
    if way == "broadcast":
        index = SiteIndex(sites_df, coordinates, metric, ["name"], neighbours)
    else:
        index = SiteTree(
            sites_df,
            NearestNeighbourSearch(coordinates, metric, ["name"], neighbours),
            fan_out=5,
        )
    expected = brute_force_nearest(
        sites, points, len(coordinates), distance_fn, neighbours
    )
    assert_rows_equal(find_nearest_sites(index, spark, points, coordinates), expected)


@pytest.mark.parametrize("broadcast_bytes", [10_000, 0])
def test_handles_fewer_sites_than_neighbours_and_null_coordinates(
    spark, broadcast_bytes
):
    sites_df = spark.createDataFrame(
        [("a", 3.0, 4.0), ("b", 0.0, 1.0), ("c", None, 0.0)], COLUMNS
    )
    with overridden(spark, {BROADCAST_BYTES_CONFIG_KEY: str(broadcast_bytes)}):
        index = SiteIndex(sites_df, ["lat", "lon"], PLANAR, ["name"], neighbours=3)
    result_df = find_nearest_sites(index, spark, [("p", 0.0, 0.0)], ["lat", "lon"])
    assert_rows_equal(result_df, [("p", 1, "b", 1.0), ("p", 2, "a", 5.0)])

    plan = get_executed_plan(result_df)
    assert ("Exchange" in plan) == (broadcast_bytes == 0)
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_preserves_rows_when_index_is_empty(spark):
    index = SiteIndex(
        spark.createDataFrame([], COLUMNS), ["lat", "lon"], PLANAR, ["name"]
    )
    result_df = find_nearest_sites(index, spark, [("p", 0.0, 0.0)], ["lat", "lon"])
    assert_rows_equal(result_df, [("p", None, None, None)])
