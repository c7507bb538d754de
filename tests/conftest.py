"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from pagekin.session import create_session
from tests.awkward_wiki import write_edge_case_wiki


@pytest.fixture(scope="session")
def spark():
    local_conf = {
        # Retry a failed task once, to mimic task retries on a cluster.
        "spark.master": "local[*, 2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
    }
    return create_session("pagekin tests", local_conf)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a synthetic wiki of about 600 pages."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path to a 10x larger sample, used to evaluate model quality."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Write a small edge-case wiki with duplicates, ties, nulls and hot keys, and return its path."""
    return write_edge_case_wiki(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case wikis."""
    return request.getfixturevalue(request.param)
