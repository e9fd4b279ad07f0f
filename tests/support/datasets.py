"""Parquet test datasets, readable as Python rows or DuckDB views."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from feedmirror.sources.tables import SCHEMAS
from tests.support.compare import assert_rows
from tests.support.feed_model import FeedModel


class DataSet:
    """A folder of Parquet input tables."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder
        self.path = str(folder)

    def rows(self, table: str) -> list[dict]:
        """Return all rows of a table."""
        return pq.read_table(self.folder / f"{table}.parquet").to_pylist()

    def by_id(self, table: str, key_column: str) -> dict[int, dict]:
        """Return a table's rows indexed by ``key_column``, which must be unique."""
        return {row[key_column]: row for row in self.rows(table)}

    @cached_property
    def feeds(self) -> FeedModel:
        """The pure-Python reference model of the response pages and service metadata."""
        return FeedModel(self.rows("response_pages"), self.rows("service_metadata"))

    @cached_property
    def _database(self) -> duckdb.DuckDBPyConnection:
        connection = duckdb.connect()
        for path in self.folder.glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection

    def sql(self, query: str) -> duckdb.DuckDBPyRelation:
        """Run DuckDB SQL over the tables."""
        return self._database.sql(query)

    def assert_equals_sql(self, df: DataFrame, query: str) -> None:
        """Assert that the DataFrame's columns, types and rows match the SQL query result."""
        expected = self.sql(query)
        schema = from_arrow_schema(
            expected.limit(0).to_arrow_table().schema, prefer_timestamp_ntz=True
        )
        assert df.dtypes == [
            (field.name, field.dataType.simpleString()) for field in schema
        ]
        assert_rows(df, expected.fetchall())


def write_table(path: Path, table: str, rows: Sequence[Mapping]) -> None:
    """Write rows to Parquet using the table's declared schema. Missing columns are set to null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> DataSet:
    """Write a dataset, creating empty tables for any that are not provided."""
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, ()))
    return DataSet(folder)
