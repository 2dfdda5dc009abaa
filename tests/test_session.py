"""Tests for scratch folder locations and error handling in concurrent steps."""

import time
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from loamlake.session import (
    SHARED_FOLDER_SETTING,
    scratch_folder,
    shared_folder,
    run_concurrently,
)


def mock_session(master: str, settings: dict[str, str]) -> SimpleNamespace:
    spark_context = Mock(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf=settings, sparkContext=spark_context, _jvm=Mock(), _jsc=Mock()
    )


def test_scratch_folder_uses_configured_shared_folder():
    cluster_session = mock_session("yarn", {SHARED_FOLDER_SETTING: "hdfs:///scratch/"})
    assert scratch_folder(cluster_session, "store").startswith("hdfs:///scratch/store-")


def test_scratch_path_is_unused_and_only_scratch_root_is_deleted_on_exit(spark):
    path = spark._jvm.org.apache.hadoop.fs.Path(scratch_folder(spark, "store"))
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    scratch_root = path.getParent()
    assert fs.exists(scratch_root) and not fs.exists(path)
    assert fs.cancelDeleteOnExit(scratch_root) and not fs.cancelDeleteOnExit(
        scratch_root.getParent()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        shared_folder(mock_session(master, {}))


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed
