import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_root(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    from souk.session import build_session

    scratch = tempfile.mkdtemp(prefix="souk-tests-")
    s = build_session("local[4]", 4, "souk-tests", {
        "spark.checkpoint.dir": scratch + "/checkpoints",
        "spark.driver.memory": "4g",
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="souk-run-")
