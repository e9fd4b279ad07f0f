"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from feedmirror.llm.jobs import TOKENIZER_FILENAME
from tests.llm.corpus import make_edge_case_rows, with_clashing_columns
from tests.support.datasets import DataSet


@pytest.fixture(scope="session")
def corpus() -> DataSet:
    return DataSet(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_CORPUS", "sf0.01")
    )


@pytest.fixture(scope="session")
def odd(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> DataFrame:
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    df = spark.createDataFrame(
        make_edge_case_rows(), "doc_id bigint, text string, lang string, source string"
    )
    with_clashing_columns(df).coalesce(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def empty(odd: DataFrame) -> DataFrame:
    return odd.limit(0)


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_file: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file)
