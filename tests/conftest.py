import os
import tempfile

import pytest

from upshot.session import build_session


@pytest.fixture(scope="session")
def spark():
    ck = tempfile.mkdtemp(prefix="upshot-test-ck-")
    s = build_session("upshot-tests", master="local[*]", shuffle_partitions=8,
                      extra_conf={"spark.checkpoint.dir": ck, "spark.driver.memory": "8g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="upshot-test-")
