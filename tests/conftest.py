import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pedalstat.session import build_session

    ckpt = tempfile.mkdtemp(prefix="pedalstat-test-ckpt-")
    session = build_session("local[*]", app_name="pedalstat-tests", shuffle_partitions=8,
                            driver_memory="8g", extra_conf={"spark.checkpoint.dir": ckpt})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    candidate = os.path.join(data_root(), "odd")
    if os.path.isdir(candidate):
        return candidate
    if os.path.isdir(path):
        return path
    pytest.skip("no odd-rows tables next to the test data")
