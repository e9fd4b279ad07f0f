"""Spark session and data set fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from feedmirror.session import build_session
from feedmirror.sources.tables import SCHEMAS
from tests.support.awkward import generate_edge_case_rows
from tests.support.datasets import DataSet, write_tables

# Every job is tested against each data set. "awkward" (edge cases) and "empty" are generated here, and a
# suffix as in "awkward-7" sets the seed; any other name is a subdirectory of TEST_DATA_DIR.
DATA_SETS = os.environ.get("TEST_DATA_SETS", "awkward,sf0.001").split(",")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("feedmirror-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_data_set(name: str, tmp_path_factory: pytest.TempPathFactory) -> DataSet:
    kind, _, seed = name.partition("-")
    if kind == "empty":
        return write_tables(tmp_path_factory.mktemp(name))
    if kind == "awkward":
        return write_tables(
            tmp_path_factory.mktemp(name),
            **{
                table: generate_edge_case_rows(table, int(seed or 1))
                for table in SCHEMAS
            },
        )
    return DataSet(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session", params=DATA_SETS)
def data(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    tmp_path_factory: pytest.TempPathFactory,
) -> DataSet:
    return _get_data_set(request.param, tmp_path_factory)


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> DataSet:
    return _get_data_set("awkward", tmp_path_factory)
