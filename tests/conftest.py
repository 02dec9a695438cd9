import os

import pytest

from barograph.operators.slices import SLICE_ROWS_SETTING
from barograph.session import build_session
from barograph.sources import filesystem
from barograph.sources.topics import LandedTopic, Subscription
from tests.awkward import write_edge_case_tables
from tests.builders import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "barograph-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The optimising JIT compiler costs more than it saves on hundreds of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "3",
            # A time zone with a half-hour offset exposes dates or hours not computed in UTC.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_tables():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_slices(spark):
    """Use a small slice size to simulate how a high-volume city's series are split at scale."""
    with settings(spark, {SLICE_ROWS_SETTING: "8"}):
        yield


@pytest.fixture
def topic(tmp_path):
    return LandedTopic(f"{tmp_path}/topic")


@pytest.fixture
def subscription(tmp_path):
    return Subscription(f"{tmp_path}/progress")


@pytest.fixture
def start_new_run(monkeypatch):
    """Return a function that simulates a process restart by resetting the created-folder set."""
    return lambda: monkeypatch.setattr(filesystem, "_made_in_this_run", set())
