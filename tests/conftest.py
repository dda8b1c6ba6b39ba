"""Shared fixtures: one local SparkSession and the test-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from vigil.session import build_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="vigil-tests-")
    session = build_session("local[4]", shuffle_partitions=8, checkpoint_dir=work)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_medium() -> str:
    return os.path.join(data_root(), "sf0.01")
