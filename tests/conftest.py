"""Shared fixtures: one local Spark session and the folder of test tables.

Tests read the tables from the folder named by the environment variable TEST_DATA_DIR, which holds sf0.001,
sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from eventlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="eventlens-tests-")
    s = build_session(master="local[4]", app_name="eventlens-tests", shuffle_partitions=8,
                      checkpoint_dir=os.path.join(scratch, "checkpoints"),
                      extra={"spark.driver.memory": "4g", "spark.sql.adaptive.enabled": "false"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="eventlens-run-")


@pytest.fixture()
def tiny_chunks(spark):
    """Cut orders into many chunks, so that small inputs cross many chunk edges."""
    spark.conf.set("eventlens.order.chunks", "50")
    yield 50
    spark.conf.unset("eventlens.order.chunks")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """Small tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")
