import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from spoolkeeper.session import build_session

    s = build_session("local[8]", "spoolkeeper-tests")
    root = tempfile.mkdtemp(prefix="spoolkeeper-tests-")
    s.conf.set("spoolkeeper.work.root", root)
    s.sparkContext.setCheckpointDir(root + "/checkpoints")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="spoolkeeper-case-")
