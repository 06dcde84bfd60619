"""Shared fixtures: one local Spark session for the test run and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from vitrine.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("vitrine-tests", shuffle_partitions=8)
    folder = tempfile.mkdtemp(prefix="vitrine-tests-")
    session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder that holds sf0.001, sf0.01, sf0.1 and odd (from ``TEST_DATA_DIR``)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return os.path.join(data_dir, "odd")
