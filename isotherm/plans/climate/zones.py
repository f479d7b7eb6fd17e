"""Cluster places into climate zones by seasonal temperature profile."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.geo import LATITUDE_BANDS, latitude_band
from isotherm.functions.stats import ROUNDING_DIGITS
from isotherm.operators.kmeans import refine_clusters
from isotherm.plans.climate.monthly import MONTHS_PER_YEAR, monthly_means
from isotherm.plans.history.readings import PLACE_KEY
from isotherm.sources.scratch import materialize

NUM_ZONES = len(LATITUDE_BANDS)


def seasonal_profiles(raw: DataFrame) -> DataFrame:
    """Return the 12 monthly means of each place that has a latitude and readings in every month."""
    # Round so that equal readings give equal profiles regardless of floating-point summation order.
    profile = F.transform(
        F.array_compact("months"), lambda mean: F.round(mean, ROUNDING_DIGITS)
    )
    return (
        monthly_means(raw, periods=())
        .dropna(subset="latitude_numeric")
        .select(*PLACE_KEY, profile.alias("profile"))
        .filter(F.size("profile") == MONTHS_PER_YEAR)
    )


def climate_zones(profiles: DataFrame) -> DataFrame:
    """Assign each place a climate zone, numbered from coldest to warmest.

    K-means is initialized from the latitude bands, so the zones always fit the profiles at least
    as well as the bands do.
    """
    profiles = materialize(profiles)
    bands = latitude_band(F.col("latitude_numeric"))
    clustering = refine_clusters(profiles, "profile", MONTHS_PER_YEAR, bands, NUM_ZONES)
    coldest_first = np.argsort(np.mean(clustering.means, axis=1), kind="stable")
    cluster_to_zone = F.lit((np.argsort(coldest_first) + 1).tolist())
    annual_total = F.aggregate("profile", F.lit(0.0), lambda acc, x: acc + x)
    return profiles.select(
        *PLACE_KEY,
        (annual_total / MONTHS_PER_YEAR).alias("annual_mean"),
        cluster_to_zone[clustering.cluster(F.col("profile"))].alias("zone"),
    )
