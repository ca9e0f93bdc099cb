"""Shared fixtures: one local Spark session per test run and the test-data folders."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from peerlytics.session import local_session


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables under ``$TEST_DATA_DIR``."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding the test tables (sf0.001, sf0.01, sf0.1, odd)")
    folder = Path(root) / scale
    if not folder.exists():
        pytest.skip(f"no test tables at {folder}")
    return str(folder)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, checkpoint=tempfile.mkdtemp(prefix="peerlytics-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch() -> str:
    """A new empty folder for one test's output."""
    return tempfile.mkdtemp(prefix="peerlytics-out-")
