"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import odd_data
from tests.samples import write_inputs
from watchmill.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster(spark: SparkSession) -> SparkSession:
    """Return a session that mimics large-input plans: no auto-broadcast or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture(scope="session")
def given_folder() -> str:
    """Return the path to the smallest provided dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_folder() -> str:
    """Return the path to a provided dataset large enough to test estimates and models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def folder(request: pytest.FixtureRequest) -> str:
    """Return the data directory named by an indirect parameter: given, larger, odd or empty."""
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables of dirty and edge-case data and return their directory."""
    return odd_data.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write all input tables with no rows and return their directory."""
    return write_inputs(tmp_path_factory.mktemp("empty"))
