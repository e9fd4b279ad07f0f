"""File-based sources: JSON Lines logs, task documents, landed Parquet files and storage listings.

Each reader takes a folder on any Spark-accessible storage and reads it recursively.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial, reduce
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from feedmirror.functions.columns import named
from feedmirror.functions.names import METADATA_FIELD
from feedmirror.functions.times import to_utc_ntz
from feedmirror.storage import stage
from feedmirror.storage.files import StoragePath

# Match the run ID in a file name (e.g. run_17.jsonl or tasks_17_<guid>.json) and in a log record.
_FILENAME_RUN_ID_PATTERN = r"\A\D*_(\d+)[_.]"
_RECORD_RUN_ID_PATTERN = r'"AuditID": ?"(-?\d+)"'

# Spark treats every path as a glob, so these characters must be escaped in literal file names.
_GLOB_CHARACTER = r"[\\*?\[\]{}]"

_ROW_GROUP_SCHEMA = pa.schema(
    {
        "layout": pa.binary(),
        "julian": pa.bool_(),
        "uri": pa.string(),
        "row_group": pa.int32(),
    }
)
_ROWS_PER_BATCH = 4096


def _files(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", True)


def _extract_run_id(column_name: str, pattern: str) -> Column:
    return F.regexp_extract(column_name, pattern, 1).try_cast("bigint")


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``raw_line`` with its ``audit_id`` (null if unknown) and a ``position`` that sorts in write order.

    The run ID comes from the file name, falling back to the ``AuditID`` field of each line.
    """
    position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row"),
    )
    audit_id = F.coalesce(
        _extract_run_id("_metadata.file_name", _FILENAME_RUN_ID_PATTERN),
        _extract_run_id("value", _RECORD_RUN_ID_PATTERN),
    )
    lines = _files(spark).text(folder)
    return lines.select(
        audit_id.alias("audit_id"),
        position.alias("position"),
        F.col("value").alias("raw_line"),
    )


def read_task_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``*.json`` files as ``task_files`` rows. ``audit_id`` is null if the file name has no run ID."""
    documents = _files(spark).text(folder, wholetext=True, pathGlobFilter="*.json")
    return documents.select(
        _extract_run_id("_metadata.file_name", _FILENAME_RUN_ID_PATTERN).alias(
            "audit_id"
        ),
        to_utc_ntz("_metadata.file_modification_time").alias("saved_at"),
        F.regexp_replace("value", "^\N{BYTE ORDER MARK}", "").alias("body"),
    )


def read_parquet_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read all ``*.parquet`` files into one DataFrame of string columns, with each row's ``source_file``.

    Files written by other tools may differ in both columns and types, and Spark cannot scan conflicting
    types together. Tasks therefore read all footers first, then read each schema's row groups in parallel.
    Nested values are serialized as JSON, and ``__metadata`` is dropped.
    """
    files = _files(spark).format("binaryFile").load(folder, pathGlobFilter="*.parquet")
    row_groups = stage(
        _list_row_groups(files.select(F.col("_metadata.file_path").alias("uri")))
    )
    layouts = (
        row_groups.groupBy("layout", "julian")
        .agg(F.min("uri").alias("sample"))
        .orderBy("sample")
        .collect()
    )
    if not layouts:
        raise FileNotFoundError(f"there is no Parquet file in {folder}")

    def scan_layout(schema_hash: bytes, is_julian: bool, sample_uri: str) -> DataFrame:
        matching_groups = row_groups.where(
            (F.col("layout") == F.lit(schema_hash)) & (F.col("julian") == is_julian)
        )
        if not is_julian:
            return _rows_of(
                matching_groups.where(F.isnotnull("row_group")),
                spark.read.parquet(_escape_glob_path(sample_uri)).schema,
            )
        # Only Spark's native reader rebases dates from the legacy hybrid Julian calendar, and it needs file paths.
        paths = (
            _escape_glob_path(uri)
            for (uri,) in matching_groups.select("uri").distinct().toLocalIterator()
        )
        return spark.read.parquet(*paths).select(
            F.col("_metadata.file_path").alias("source_file"), "*"
        )

    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (_cast_columns_to_string(scan_layout(*row)) for row in layouts),
    )


def _list_row_groups(uris: DataFrame) -> DataFrame:
    """List each file's row groups with its schema hash (``layout``) and legacy calendar flag (``julian``).

    A file with no row groups produces a single row with a null ``row_group``.
    """

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            fs, path = FileSystem.from_uri(uri)
            with pq.ParquetFile(path, filesystem=fs) as file:
                schema, metadata, num_row_groups = (
                    file.schema_arrow,
                    file.metadata.metadata or {},
                    file.num_row_groups,
                )
                physical_types = " ".join(
                    column.physical_type for column in file.schema
                ).encode()
            schema_hash = hashlib.sha256(
                schema.remove_metadata().serialize().to_pybytes() + physical_types
            ).digest()
            is_legacy_spark = metadata.get(b"org.apache.spark.version", b"3.1") < b"3.1"
            is_julian = is_legacy_spark or any(
                key.startswith(b"org.apache.spark.legacy") for key in metadata
            )
            file_info = {"layout": schema_hash, "julian": is_julian, "uri": uri}
            yield pa.RecordBatch.from_pylist(
                [
                    {**file_info, "row_group": index}
                    for index in range(num_row_groups) or [None]
                ],
                _ROW_GROUP_SCHEMA,
            )

    return uris.mapInArrow(read_footers, from_arrow_schema(_ROW_GROUP_SCHEMA))


def _rows_of(row_groups: DataFrame, file_schema: StructType) -> DataFrame:
    """Read row groups that share ``file_schema``, adding a ``source_file`` column."""
    output_schema = StructType([StructField("source_file", StringType()), *file_schema])
    arrow_schema = to_arrow_schema(output_schema)

    def read_row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in (group for batch in batches for group in batch.to_pylist()):
            fs, path = FileSystem.from_uri(group["uri"])
            with pq.ParquetFile(
                path, filesystem=fs, coerce_int96_timestamp_unit="us"
            ) as file:
                for record_batch in file.iter_batches(
                    _ROWS_PER_BATCH, [group["row_group"]], use_threads=False
                ):
                    yield record_batch.add_column(
                        0, "source_file", pa.repeat(group["uri"], len(record_batch))
                    ).cast(arrow_schema)

    num_partitions = row_groups.sparkSession.sparkContext.defaultParallelism
    return (
        row_groups.select("uri", "row_group")
        .repartition(num_partitions)
        .mapInArrow(read_row_groups, output_schema)
    )


def _escape_glob_path(uri: str) -> str:
    return re.sub(_GLOB_CHARACTER, r"\\\g<0>", unquote(uri))


def _cast_columns_to_string(df: DataFrame) -> DataFrame:
    def cast_to_string(field: StructField) -> Column:
        is_nested = isinstance(field.dataType, ArrayType | MapType | StructType)
        return (
            F.to_json(named(field.name))
            if is_nested
            else named(field.name).cast("string")
        ).alias(field.name)

    data_fields = [
        field for field in df.schema if not re.fullmatch(METADATA_FIELD, field.name)
    ]
    return df.select(*map(cast_to_string, data_fields))


def list_blobs(spark: SparkSession, root: str) -> DataFrame:
    """List the files under ``root`` as ``stored_blobs`` rows, without opening them.

    Like any Spark file source, this skips empty files and names that start with ``_`` or a dot.
    """
    prefix = StoragePath(spark, root).as_prefix()
    files = _files(spark).format("binaryFile").load(root)
    return files.select(
        F.substr("path", F.lit(len(prefix) + 1)).alias("blob_path"),
        F.col("length").alias("size_bytes"),
        to_utc_ntz("modificationTime").alias("modified_at"),
    )
