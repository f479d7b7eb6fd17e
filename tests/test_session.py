from unittest.mock import Mock

import pytest

from isotherm.session import RUNTIME_SETTINGS, get_parallelism, apply_runtime_defaults
from isotherm.sources.landed import read_table
from tests.support import get_executed_plan


@pytest.mark.parametrize(
    "master, tasks",
    [("local[2]", 2), ("local-cluster[2,1,1024]", 4000), ("yarn", 4000)],
)
def test_parallelism_assumes_fully_scaled_cluster(master, tasks):
    session = Mock(
        **{"sparkContext.master": master, "sparkContext.defaultParallelism": 2}
    )
    session.conf.get.return_value = "4000"
    assert get_parallelism(session) == tasks


def test_runtime_defaults_preserve_user_overrides(spark):
    session = spark.newSession()
    overrides = {"spark.sql.files.openCostInBytes": "1234"}
    session.conf.set(*next(iter(overrides.items())))
    apply_runtime_defaults(session)
    assert {
        key: session.conf.get(key) for key in RUNTIME_SETTINGS
    } == RUNTIME_SETTINGS | overrides


def test_read_table_preserves_config_and_adds_no_shuffle(spark, odd_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    assert "Exchange" not in get_executed_plan(
        read_table(session, odd_dir, "service_logs")
    )
    assert session.conf.getAll == original_conf
