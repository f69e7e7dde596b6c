import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from quietude.session import build_session

    session = build_session("local[4]", 4, app="quietude-tests",
                            extra={"spark.ui.showConsoleProgress": "false",
                                   "spark.sql.adaptive.coalescePartitions.minPartitionNum": "1"})
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quietude-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid():
    return os.path.join(data_root(), "sf0.01")
