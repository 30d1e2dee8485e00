import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from shopgrain.session import build_session, ship_package

    session = build_session("shopgrain-tests", master="local[8]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    # Results must not depend on adaptive execution; the suite can run with it switched off.
    if os.environ.get("SHOPGRAIN_TEST_AQE", "on") == "off":
        session.conf.set("spark.sql.adaptive.enabled", "false")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="shopgrain-test-ckpt-")
        session.sparkContext.setCheckpointDir(folder)
    ship_package(session)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_dir):
    return os.path.join(data_dir, "sf0.01")
