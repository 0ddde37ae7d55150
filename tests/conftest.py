"""Shared fixtures: one local Spark session with a private shared folder, and the data folders."""

from __future__ import annotations

import os
import sys

import pytest

from sportmeter.session import build_session

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    shared = tmp_path_factory.mktemp("shared")
    session = build_session(
        app="sportmeter-tests", master="local[4]", shuffle_partitions=4,
        extra={"spark.checkpoint.dir": str(shared), "spark.sql.ansi.enabled": "true"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
