"""Check standalone queries against their reference SQL on sample, edge-case and empty inputs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from isotherm.operators.nearest.index import BROADCAST_BYTES_CONFIG_KEY
from isotherm.plain_sql import has_sql_query
from isotherm.results import discover_queries
from isotherm.schemas import LANDED_TABLE_SCHEMAS
from tests.support import write_landing_file

RESULTS = discover_queries()
RESULTS_WITH_REFERENCE_SQL = [name for name in RESULTS if has_sql_query(name)]

# These queries use a different join strategy when their tables are too large to broadcast.
RESULTS_WITH_JOINS = [
    "yearly_history",
    "history_revision_merge",
    "serve_city_requests",
    "serve_search_requests",
    "current_snapshot_etl",
    "nearest_cities_great_circle",
    "forecast_verification",
    "poll_seasonal_anomalies",
    "stream_poll_etl",
    "stream_anomaly_episodes",
    "log_latency",
]
CASES = [
    *product(RESULTS_WITH_REFERENCE_SQL, ["sample", "odd", "empty"]),
    *product(RESULTS_WITH_JOINS, ["as if large"]),
]


@pytest.fixture(scope="module")
def folders(tables_dir, odd_dir, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    for table_name in LANDED_TABLE_SCHEMAS:
        write_landing_file(empty_dir, table_name, [])
    return {
        "sample": tables_dir,
        "odd": odd_dir,
        "as if large": odd_dir,
        "empty": str(empty_dir),
    }


@pytest.fixture(scope="module")
def computing(request, spark, folders):
    """Yield futures for the selected queries, run concurrently as none uses all cores alone."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    no_broadcast_session.conf.set(BROADCAST_BYTES_CONFIG_KEY, "0")

    def run_query(name, tables):
        session = no_broadcast_session if tables == "as if large" else spark
        return RESULTS[name](session, folders[tables]).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd", "empty"])
@pytest.mark.parametrize(
    "name", [name for name in RESULTS if name not in RESULTS_WITH_REFERENCE_SQL]
)
def test_result_without_reference_sql_is_empty_iff_input_is_empty(
    computing, name, tables
):
    assert bool(computing[name, tables].result().num_rows) == (tables != "empty")
