"""Shared fixtures: one local Spark session, and the folders of landed test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from parbook.session import configure

DATA_DIR = os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    """A folder of landed tables under TEST_DATA_DIR, e.g. 'sf0.001' or 'odd'."""
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("parbook-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="parbook-test-checkpoints-"))
    configure(session)
    return session


@pytest.fixture()
def workdir() -> str:
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="parbook-test-")
