import os
from pathlib import Path

import pytest

from motionfeed.session import local_session
from motionfeed.streaming.control import (
    AVAILABLE_NOW,
    StreamSettings,
    active_streams,
    stop_streams,
)
from tests.builders import write_tables
from tests.odd_rows import edge_case_tables


@pytest.fixture(scope="session")
def spark():
    """Provide a Spark session in a daylight saving time zone, to catch results that depend on the zone."""
    conf = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
    }
    session = local_session(4, conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def no_stream_left_running(spark):
    yield
    leaked_streams = active_streams(spark)
    stop_streams(spark)
    assert not leaked_streams


@pytest.fixture
def settings(tmp_path):
    """Return settings for a stream that processes all available data and then stops."""
    return StreamSettings(str(tmp_path / "checkpoint"), trigger=AVAILABLE_NOW)


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(odd, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)
