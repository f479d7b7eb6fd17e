"""An exact nearest-neighbour join that supports large inputs on both sides."""

from isotherm.operators.nearest.index import SiteIndex
from isotherm.operators.nearest.search import BY_LATITUDE, GREAT_CIRCLE, PLANAR, Metric

__all__ = ["BY_LATITUDE", "GREAT_CIRCLE", "PLANAR", "Metric", "SiteIndex"]
