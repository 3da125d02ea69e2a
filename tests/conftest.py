import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

os.environ.setdefault("TZ", "UTC")


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding the sf* table folders")
    return root


@pytest.fixture(scope="session")
def spark():
    from tagjoy.session import build_session
    conf = {"spark.sql.shuffle.partitions": "4"}
    session = build_session("local[4]", "tagjoy-tests", conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.stop()
        session = build_session("local[4]", "tagjoy-tests", conf | {"spark.checkpoint.dir": tempfile.mkdtemp(prefix="tagjoy-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A fresh local folder for one test's files."""
    return tempfile.mkdtemp(prefix="tagjoy-test-")
