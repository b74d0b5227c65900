import os
import tempfile

import pytest

from tidewater.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", 8, app="tidewater-tests")
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(data_root):
    """The sf0.01 table folder: big enough to carry every dirty case, small enough to be quick."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def small_tables(data_root):
    return os.path.join(data_root, "sf0.001")
