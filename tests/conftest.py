import os

import pytest

from forecourt.session import CHECKPOINT_SETTING, build_session
from forecourt.sources.store import FileStore
from tests.support import session_settings
from tests.unruly_tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "8g",
            # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Santiago",
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the folder containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def unruly(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("unruly"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def at_scale(spark):
    """Disable automatic broadcast joins to get the query plans used for large tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["sample", "unruly"])
def folder(request):
    """Provide the sample tables with default settings, and the edge-case tables with auto-broadcast disabled."""
    if request.param == "unruly":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path):
    return FileStore(spark, str(tmp_path / "store"))
