"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from harborlake.session import build_session


def data_dir(scale: str) -> str:
    """Folder of one sample size (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="harborlake-test-")
    session = build_session(master="local[8]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": checkpoint,
                                   "spark.driver.memory": "4g"})
    yield session
    session.stop()
