"""Shared fixtures for the Spark session and input directories."""

from __future__ import annotations

import os

import pytest

from tabletrace.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST to catch results that depend on the time zone."""
    session = build_session(
        "Table Trace Tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(spark, tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test twice: with the default config and with `as_if_large`."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def as_if_large(spark):
    """Disable partition coalescing and auto-broadcast joins to simulate large inputs."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield
