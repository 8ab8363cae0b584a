"""Shared SparkSession and dataset fixtures."""

import os
from pathlib import Path

import pytest

from flapboard.session import build_session
from tests.odd_network import generate_edge_case_network
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark():
    """A SparkSession in a time zone far from the network's; results must not depend on the zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """The root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples) -> Path:
    """The smallest sample dataset."""
    return samples / "sf0.001"


@pytest.fixture(scope="session")
def larger_sample(samples) -> Path:
    """A sample dataset large enough to measure model accuracy."""
    return samples / "sf0.01"


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> Path:
    """A small edge-case dataset: ties, nulls, duplicates, boundary values and unmatched keys."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_network(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    """A dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))
