"""Shared fixtures for the Spark session and test data."""

import os
from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from loamlake.operators.hot_groups import SLICE_ROWS_SETTING
from loamlake.session import build_session
from loamlake.sources.store import Store
from tests.building import session_settings

# Each example runs several Spark jobs, so use few examples and cover many cases in each.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "loamlake tests",
        {
            # Retry a failed task once, to mirror task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Much of the code runs only once in tests, so the JVM's optimising JIT compiler is not worth its overhead.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            # The default manager spawns a process for each file rename on a local disk.
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
            "spark.ui.showConsoleProgress": "false",
            # Prevent Spark from evicting a stage while `measured_work` is reading its metrics.
            "spark.ui.retainedStages": "1000000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _snapshot_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the snapshots sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_snapshot() -> str:
    return _snapshot_path("sf0.001")


@pytest.fixture(scope="session")
def medium_snapshot() -> str:
    return _snapshot_path("sf0.01")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store.at(spark, str(tmp_path / "store"))


@pytest.fixture
def tiny_slices(spark) -> Iterator[None]:
    """Lower the slice size so that a group of a few dozen rows is treated as skewed."""
    with session_settings(spark, {SLICE_ROWS_SETTING: "4"}):
        yield


@pytest.fixture(params=["ordinary groups", "hot groups"])
def both_group_sizes(request) -> str:
    """Run a test on both the default code path and the distributed path for skewed groups."""
    if request.param == "hot groups":
        request.getfixturevalue("tiny_slices")
    return request.param
