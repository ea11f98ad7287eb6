"""Shared fixtures: a local Spark session and the test tables folder.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01, sf0.1 (and odd).
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from ledgerflow.session import build_session
    scratch = tempfile.mkdtemp(prefix="ledgerflow-tests-")
    session = build_session(
        "ledgerflow-tests", master="local[8]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": f"{scratch}/checkpoints",
              "spark.sql.warehouse.dir": f"{scratch}/warehouse", "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    """Folders of the scale factors used by the tests."""
    root = data_root()
    return {name: os.path.join(root, name) for name in ("sf0.001", "sf0.01", "sf0.1", "odd")}
