"""Shared fixtures: one local session and the folder of test snapshots.

``TEST_DATA_DIR`` must name the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]")
               .appName("wardline-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wardline-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="wardline-test-")
