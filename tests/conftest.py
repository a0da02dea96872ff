"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from staycourse.operators.neighbours.tree import BLOCK_BYTES_CONF
from staycourse.operators.sizing import BROADCAST_BYTES_CONF
from staycourse.session import build_session, conf_defaults
from tests import colleges


def _get_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.maxMetadataStringLength": "500",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return colleges.write(tmp_path_factory.mktemp("awkward"), colleges.awkward())


@pytest.fixture(scope="session")
def large_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an edge-case college dataset large enough for model training and approximate search."""
    return colleges.write(
        tmp_path_factory.mktemp("large"), colleges.awkward(colleges.LARGE)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return colleges.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Force jobs onto the code paths used when no table is small enough to broadcast."""
    settings = {
        BROADCAST_BYTES_CONF: "-1",
        BLOCK_BYTES_CONF: "100000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with conf_defaults(spark, settings):
        yield
