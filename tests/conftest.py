"""Shared fixtures: one local Spark session and the export folders under TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

from flowmetry.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[8]", app_name="flowmetry-tests", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "8g"})
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        # Tests run on one machine, so a local folder stands in for the shared one.
        session.stop()
        session = build_session(master="local[8]", app_name="flowmetry-tests", shuffle_partitions=8,
                                extra_conf={"spark.driver.memory": "8g",
                                            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="flowmetry-test-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"
