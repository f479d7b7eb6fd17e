"""Batch processing of pending requests to the history service.

Each distinct query is evaluated once, up to the maximum row limit. Each request is then exploded
into the row numbers its limit and role allow. This mitigates join skew: even a query sent by a
third of all callers is spread over many join keys.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.parsing import empty_as_null
from isotherm.operators.joins import null_safe_join, scalar_aggregate
from isotherm.operators.ranking import ascending, top_per_group, top_rows
from isotherm.operators.substring import substring_join
from isotherm.plans.history.readings import CITY_KEY
from isotherm.plans.history.serving import (
    MIN_SEARCH_LENGTH,
    summarize_cities,
    newest_first,
)

log = logging.getLogger(__name__)

# Maximum rows per response for a caller whose role is not listed.
DEFAULT_ROLE_CAP = 50


class Endpoint(NamedTuple):
    """An endpoint's path and row limits. Without a ``max_limit``, any requested limit is ignored."""

    path: str
    default_limit: int | None = None
    max_limit: int | None = None


DATA_ENDPOINT = Endpoint("/data", default_limit=100, max_limit=1000)
SEARCH_ENDPOINT = Endpoint("/search", default_limit=50, max_limit=200)
STATS_ENDPOINT = Endpoint("/stats")


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that fail validation, each with its ``reason``."""
    with_reason = requests.select(
        "request_id", "endpoint", _reject_reason().alias("reason")
    )
    return with_reason.dropna(subset="reason")


def write_rejected_requests(requests: DataFrame, endpoint: Endpoint, path: str) -> None:
    """Write one endpoint's rejected requests to ``path``, which must not already exist."""
    rejected = get_rejected_requests(
        requests.filter(F.col("endpoint") == endpoint.path)
    )
    rejected.write.parquet(path)
    log.info("refused %s requests are listed in %s", endpoint.path, path)


def apply_role_cap(
    response: DataFrame, role: str | None, role_limits: DataFrame
) -> DataFrame:
    """Truncate a single response by ``row_no`` to the maximum rows allowed for ``role``."""
    cap = scalar_aggregate(
        role_limits.filter(F.col("client_role") == role), F.max("max_results")
    )
    return response.filter(F.col("row_no") <= F.coalesce(cap, F.lit(DEFAULT_ROLE_CAP)))


def build_city_responses(
    requests: DataFrame, role_limits: DataFrame, history: DataFrame
) -> DataFrame:
    """Return history rows for each lookup, newest years first; an omitted city matches all."""
    accepted = _get_accepted_requests(requests, role_limits, DATA_ENDPOINT)
    return _build_responses_by_city(
        accepted, history, newest_first(), DATA_ENDPOINT.max_limit
    )


def build_stats_responses(
    requests: DataFrame, role_limits: DataFrame, history: DataFrame
) -> DataFrame:
    """Return city summaries for each statistics request, ordered by city, up to the role cap."""
    accepted = _get_accepted_requests(requests, role_limits, STATS_ENDPOINT)
    max_rows = max(
        role_limits.agg(F.max("max_results")).first()[0] or 0, DEFAULT_ROLE_CAP
    )
    return _build_responses_by_city(
        accepted, summarize_cities(history), ascending(*CITY_KEY), max_rows
    )


def build_search_responses(
    requests: DataFrame, role_limits: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the cities whose name contains each search text literally, ignoring case."""
    accepted = _get_accepted_requests(requests, role_limits, SEARCH_ENDPOINT)
    accepted = accepted.withColumn("question", F.lower("search_text"))
    city_names = (
        history.select(*CITY_KEY).distinct().withColumn("name", F.lower("city"))
    )
    matches = substring_join(city_names, "name", accepted, "question").drop("name")
    return _join_requests_to_results(
        accepted,
        top_per_group(
            matches, ["question"], ascending(*CITY_KEY), SEARCH_ENDPOINT.max_limit
        ),
    )


def _reject_reason() -> Column:
    path = F.col("endpoint")
    limit = F.col("row_limit")
    max_limit = F.coalesce(
        *(F.when(path == e.path, e.max_limit) for e in (DATA_ENDPOINT, SEARCH_ENDPOINT))
    )
    text_length = F.coalesce(F.length("search_text"), F.lit(0))
    return (
        F.when(
            max_limit.isNull() & ~path.eqNullSafe(STATS_ENDPOINT.path),
            "unknown_endpoint",
        )
        .when(
            max_limit.isNotNull() & ~limit.between(1, max_limit), "limit_out_of_range"
        )
        .when(
            (path == SEARCH_ENDPOINT.path) & (text_length < MIN_SEARCH_LENGTH),
            "search_text_too_short",
        )
    )


def _get_accepted_requests(
    requests: DataFrame, role_limits: DataFrame, endpoint: Endpoint
) -> DataFrame:
    """Return the endpoint's valid requests, with the effective row limit in ``allowed``."""
    effective_limit = F.coalesce("max_results", F.lit(DEFAULT_ROLE_CAP))
    if endpoint.max_limit:
        effective_limit = F.least(
            effective_limit, F.coalesce("row_limit", F.lit(endpoint.default_limit))
        )
    valid_requests = requests.filter(
        (F.col("endpoint") == endpoint.path) & _reject_reason().isNull()
    )
    return valid_requests.join(role_limits, "client_role", "left").withColumn(
        "allowed", effective_limit
    )


def _build_responses_by_city(
    accepted: DataFrame, df: DataFrame, order_by: list[Column], max_rows: int
) -> DataFrame:
    """Build responses using the city name as the query key; a null key matches all cities."""
    accepted = accepted.withColumn("question", empty_as_null(F.col("city")))
    keyed_rows = df.dropna(subset="city").withColumn("question", F.col("city"))
    requested_rows = null_safe_join(
        keyed_rows, accepted.select("question").distinct(), ["question"], "left_semi"
    )
    results = top_per_group(
        requested_rows, ["question"], order_by, max_rows
    ).unionByName(top_rows(df, order_by, max_rows), allowMissingColumns=True)
    return _join_requests_to_results(accepted, results)


def _join_requests_to_results(accepted: DataFrame, results: DataFrame) -> DataFrame:
    exploded_requests = accepted.filter(F.col("allowed") >= 1).select(
        "request_id",
        "question",
        F.explode(F.sequence(F.lit(1), "allowed")).alias("row_no"),
    )
    return null_safe_join(
        exploded_requests, results, ["question", "row_no"], "inner"
    ).drop("question")
