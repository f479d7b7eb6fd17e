"""Distance metrics and search parameters shared by the nearest-neighbour strategies."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from isotherm.functions import geo
from isotherm.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MARGIN = 1e-12
_Distances = TypeVar("_Distances", Column, np.ndarray)


@dataclass(frozen=True)
class Metric:
    """A distance function and a projection under which Euclidean distance ranks the same way."""

    distance: Callable[..., Column]
    axes: Callable[..., list[Column]]


BY_LATITUDE = Metric(lambda lat_a, lat_b: F.abs(lat_a - lat_b), lambda lat: [lat])
PLANAR = Metric(geo.planar_degrees, lambda lat, lon: [lat, lon])
GREAT_CIRCLE = Metric(geo.great_circle_km, geo.unit_vector)


@dataclass(frozen=True)
class NearestNeighbourSearch:
    """A search for the ``neighbours`` nearest sites by ``coordinates``, tie-broken by ``ties``."""

    coordinates: Sequence[str]
    metric: Metric
    ties: Sequence[str]
    neighbours: int

    def axes(self, coordinates: Sequence[str]) -> list[Column]:
        return self.metric.axes(*map(F.col, coordinates))

    def distance(self, coordinates: Sequence[str], site: Column) -> Column:
        site_coordinates = [site[name] for name in self.coordinates]
        return self.metric.distance(*map(F.col, coordinates), *site_coordinates)


def with_margin(bound: _Distances) -> _Distances:
    """Add a small tolerance to ``bound`` so that rounding errors cannot exclude a tied site."""
    return bound * (1 + _MARGIN) + _MARGIN
