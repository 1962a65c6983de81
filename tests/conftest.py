import os

import pytest

from eventflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "eventflow-tests", {"spark.sql.shuffle.partitions": "4"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid(data_root):
    return os.path.join(data_root, "sf0.01")
