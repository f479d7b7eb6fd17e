from pathlib import Path
from unittest.mock import Mock

import pytest

from isotherm.sources.scratch import (
    SHARED_DIR_SETTING,
    ScratchDir,
    materialize,
    get_shared_dir,
)


def test_intermediate_results_are_written_to_configured_shared_dir(spark):
    shared_dir = Path(spark.conf.get(SHARED_DIR_SETTING))
    checkpoints_before = set(shared_dir.glob("*/rdd-*"))
    df = materialize(spark.range(3))
    assert set(shared_dir.glob("*/rdd-*")) - checkpoints_before and df.count() == 3
    assert Path(ScratchDir(spark, "test").root).parent == shared_dir


def test_shared_dir_setting_is_required_on_a_cluster():
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match=SHARED_DIR_SETTING):
        get_shared_dir(session)


def test_discard_rejects_paths_outside_scratch_dir(spark, tmp_path):
    scratch = ScratchDir(spark, "test")
    for path in [
        str(tmp_path),
        scratch.path("../other"),
        scratch.root + "-sibling/part",
    ]:
        with pytest.raises(ValueError):
            scratch.discard(path)
    assert tmp_path.exists()


def test_conclude_deletes_staged_data_and_keeps_result(spark):
    scratch = ScratchDir(spark, "test")
    result = scratch.conclude(scratch.stage("numbers", spark.range(5)).filter("id > 2"))
    assert [path.name for path in Path(scratch.root).iterdir()] == ["result"]
    assert sorted(row.id for row in result.collect()) == [3, 4]
