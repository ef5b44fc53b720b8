import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from dockline.session import build_session
    scratch = tmp_path_factory.mktemp("spark")
    session = build_session("dockline-tests", master="local[*]", shuffle_partitions=8,
                            **{"spark.checkpoint.dir": str(scratch / "checkpoints"),
                               "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_query(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def sf_both(data_root, request):
    """A regular folder and the odd copy with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, request.param)
