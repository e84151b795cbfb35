"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from flowsieve.session import temporary_settings, tune_for_wide_rows
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Day and hour boundaries must follow UTC, so test in a time zone where both differ.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    builder = SparkSession.builder.master("local[*]").config(map=settings)
    return tune_for_wide_rows(builder.getOrCreate())


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of the provided sample tables, with 6,000 labelled flows."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory of small edge-case tables with invalid values, heavy duplication and ties."""
    return made_up.write_tables(
        made_up.make_edge_case_tables(), tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory of empty tables."""
    tables = {
        name: table.slice(0, 0)
        for name, table in made_up.make_edge_case_tables().items()
    }
    return made_up.write_tables(tables, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    """Parametrise a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def any_dir(request) -> str:
    """Parametrise a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles use all partitions, as large ones do."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
