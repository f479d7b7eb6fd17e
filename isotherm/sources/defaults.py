"""Default data for the two small lookup tables that a new deployment may not have yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotherm.schemas import LANDED_TABLE_SCHEMAS

# Default watched places as (name, latitude, longitude), used when no table is provided.
PLACES = (
    ("Paris", 48.8566, 2.3522),
    ("London", 51.5074, -0.1278),
    ("New York", 40.7128, -74.0060),
    ("Tokyo", 35.6762, 139.6503),
    ("Sydney", -33.8688, 151.2093),
    ("Moscow", 55.7558, 37.6173),
    ("Berlin", 52.5200, 13.4050),
    ("Rome", 41.9028, 12.4964),
    ("Beijing", 39.9042, 116.4074),
    ("São Paulo", -23.5505, -46.6333),
)

# Maximum number of rows per response for each client role.
ROLE_LIMITS = {"BASIC": 50, "ANALYST": 200, "LIVE": 200, "ADMIN": 1000}


def default_places(spark: SparkSession) -> DataFrame:
    rows = [(place_id, *place) for place_id, place in enumerate(PLACES, start=1)]
    return spark.createDataFrame(rows, LANDED_TABLE_SCHEMAS["watched_places"])


def default_role_limits(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        ROLE_LIMITS.items(), LANDED_TABLE_SCHEMAS["role_limits"]
    )
