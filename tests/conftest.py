"""Shared fixtures: one local Spark session and the folders of test tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from orderlens.session import local_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return folder


@pytest.fixture(scope="session")
def sf001(data_dir: str) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir: str) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir: str) -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys, when present."""
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    return folder


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="orderlens-test-")


@pytest.fixture(scope="session")
def spark(scratch: str):
    session = local_session("orderlens-tests", cores="4", scratch=scratch)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
