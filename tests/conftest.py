"""Shared fixtures."""

from __future__ import annotations

import os

import pytest

from tests.odd_data import make_edge_case_tables
from tests.support import LARGE_SCALE_CONF, write_data_dir, settings
from tierhouse.session import get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local SparkSession in a time zone with DST. Results must not depend on the time zone."""
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            "spark.sql.maxMetadataStringLength": "2000",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(scratch_dir / "checkpoints"))
    return session


@pytest.fixture
def as_if_huge(spark):
    """Force the query plans used for very large, skewed tables."""
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    """A data directory with realistic sample data."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """A data directory with enough rows to evaluate models and estimates."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """A small data directory of edge cases: nulls, ties, duplicates, hot keys, malformed text."""
    return write_data_dir(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A data directory with empty tables."""
    return write_data_dir(tmp_path_factory.mktemp("empty"))
