"""Write each entity's replica to its own typed Parquet table in a single job.

A Spark write supports only one schema, and there may be thousands. Each task therefore writes its entities
with Arrow, and the files are listed in a catalogue that is committed afterwards. The storage must also be
accessible to Arrow: a shared file system, S3, GCS, Azure or HDFS.
"""

from __future__ import annotations

import sys
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from feedmirror.functions.edm import VALUE_COLUMNS, VALUE_TYPES, column_type
from feedmirror.operators.entity_replicas import get_typed_value_columns
from feedmirror.operators.keyed import without_keys_in
from feedmirror.sources.responses import AUDIT_FIELD
from feedmirror.storage import UnitTable

_SLOT_OF_TYPE = dict(
    zip(
        ["string", *(value_type.column_type for value_type in VALUE_TYPES)],
        VALUE_COLUMNS,
        strict=True,
    )
)
_COLUMN_METADATA_FIELDS = {
    "entity_id": pa.int64(),
    "ordinal": pa.int32(),
    "column_name": pa.string(),
    "column_type": pa.string(),
}
_VALUE_COUNTS_SCHEMA = pa.schema(
    _COLUMN_METADATA_FIELDS
    | {
        "row_count": pa.int64(),
        "null_count": pa.int64(),
        "distinct_values": pa.int64(),
        "value": pa.string(),
    }
)


def write_typed_tables(
    replicas: UnitTable, definitions: DataFrame, folder: str
) -> DataFrame:
    """Write the tables under ``folder`` and return the ``entity_id`` and ``file`` of each output file.

    Store the result, because every action on it repeats the write.

    Each table has its defined ``columns`` under their exact names, followed by the audit id. Very large tables
    are written by multiple tasks, and empty tables get a zero-row file. ``replicas`` is clustered by entity and
    joining on the entity keeps its rows contiguous, so no repartition is needed before writing.
    """
    types = F.transform("columns", lambda name: column_type(F.col("edm_types")[name]))
    schemas = definitions.select("entity_id", "columns", types.alias("types"))
    values = F.transform(
        "columns", lambda name: F.struct(*get_typed_value_columns(name))
    )
    replica_rows = replicas.read(joined_to=schemas).select(
        *schemas.columns, "audit_id", values.alias("values")
    )
    empty_tables = without_keys_in(
        schemas, replicas.contents().where("row_count > 0"), ["entity_id"]
    )
    all_rows = replica_rows.unionByName(empty_tables, allowMissingColumns=True)
    return all_rows.mapInArrow(
        partial(_write_tables, folder), "entity_id bigint, file string"
    )


def read_typed_table(catalogue: DataFrame, entity_id: int) -> DataFrame:
    """Read an entity's published table."""
    files = [
        file
        for (file,) in catalogue.where(F.col("entity_id") == entity_id)
        .select("file")
        .collect()
    ]
    if not files:
        raise ValueError(f"entity {entity_id} has no published table")
    return catalogue.sparkSession.read.parquet(*files)


def profile_typed_tables(catalogue: DataFrame) -> DataFrame:
    """Profile all tables, returning each column's ordinal, stored type and exact row, null and distinct counts.

    Tables that fit in one batch are counted within the task. Only the values of larger tables are shuffled.
    """
    files = catalogue.withColumn(
        "is_only_file", F.count("*").over(Window.partitionBy("entity_id")) == 1
    )
    # Each row represents a whole file to read, so row size must not determine the parallelism.
    files = files.repartition(catalogue.sparkSession.sparkContext.defaultParallelism)
    return (
        files.mapInArrow(_profile_table_files, from_arrow_schema(_VALUE_COUNTS_SCHEMA))
        .groupBy(*_COLUMN_METADATA_FIELDS)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("null_count").alias("null_count"),
            (F.sum("distinct_values") + F.count_distinct("value")).alias(
                "distinct_values"
            ),
        )
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe="/:@="))


def _write_tables(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one file per contiguous group of an entity's rows.

    Each file is written to a temporary path and renamed once complete. A retried task overwrites its own files.
    """
    partition_id = TaskContext.get().partitionId()
    file_counts = Counter()
    for entity_id, parts in groupby(
        _split_batches_by_entity(batches), lambda part: part["entity_id"][0].as_py()
    ):
        file_counts[entity_id] += 1
        table_uri = f"{folder}/entity_{entity_id}"
        file_name = f"part-{partition_id:05d}-{file_counts[entity_id]}.parquet"
        fs, path = _resolve_filesystem(table_uri)
        temp_path = f"{path}/.{uuid.uuid4().hex}"
        typed_batches = map(_to_typed_batch, parts)
        fs.create_dir(path)
        first_batch = next(typed_batches)
        with pq.ParquetWriter(
            temp_path, first_batch.schema, filesystem=fs, compression="snappy"
        ) as writer:
            writer.write_batch(first_batch)
            for batch in typed_batches:
                writer.write_batch(batch)
        fs.move(temp_path, f"{path}/{file_name}")
        yield pa.record_batch(
            {"entity_id": [entity_id], "file": [f"{table_uri}/{file_name}"]}
        )


def _split_batches_by_entity(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        end_offsets = pc.run_end_encode(batch["entity_id"]).run_ends.to_pylist()
        yield from (batch[start:end] for start, end in pairwise([0, *end_offsets]))


def _to_typed_batch(part: pa.RecordBatch) -> pa.RecordBatch:
    names = part["columns"][0].as_py()
    types = part["types"][0].as_py()
    rows = part.filter(part["values"].is_valid())
    columns = [
        pc.list_element(rows["values"], index).field(_SLOT_OF_TYPE[dtype])
        for index, dtype in enumerate(types)
    ]
    return pa.record_batch([*columns, rows["audit_id"]], [*names, AUDIT_FIELD])


def _profile_table_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        fs, path = _resolve_filesystem(entry["file"])
        with pq.ParquetFile(path, filesystem=fs) as reader:
            empty_batch = pa.RecordBatch.from_pylist([], reader.schema_arrow)
            for rows in (
                reader.iter_batches(use_threads=False)
                if reader.metadata.num_rows
                else [empty_batch]
            ):
                is_full_table = (
                    entry["is_only_file"] and rows.num_rows == reader.metadata.num_rows
                )
                indices = range(rows.num_columns)
                yield pa.concat_batches(
                    [
                        _profile_column(entry["entity_id"], rows, index, is_full_table)
                        for index in indices
                    ]
                )


def _profile_column(
    entity_id: int, batch: pa.RecordBatch, index: int, is_full_table: bool
) -> pa.RecordBatch:
    """Return a row of counts for one column.

    If ``batch`` is not the full table, its distinct values are appended as extra rows to be counted downstream.
    """
    field = batch.schema.field(index)
    column = batch.column(index)
    # Adding zero turns -0.0 into 0.0.
    values = pc.unique(
        pc.add(column, 0.0) if pa.types.is_floating(field.type) else column
    ).drop_null()
    dtype = from_arrow_type(field.type, prefer_timestamp_ntz=True).simpleString()
    metadata = {
        "entity_id": entity_id,
        "ordinal": index + 1,
        "column_name": field.name,
        "column_type": dtype,
    }
    counts = {
        "row_count": batch.num_rows,
        "null_count": column.null_count,
        "distinct_values": len(values),
    }
    if is_full_table:
        return pa.RecordBatch.from_pylist([metadata | counts], _VALUE_COUNTS_SCHEMA)
    counts_batch = pa.RecordBatch.from_pylist(
        [metadata | counts | {"distinct_values": 0}], _VALUE_COUNTS_SCHEMA
    )
    values_batch = pa.record_batch(
        {name: pa.repeat(counts_batch[name][0], len(values)) for name in metadata}
        | {name: pa.repeat(0, len(values)) for name in counts}
        | {"value": values.cast(pa.string())}
    )
    return pa.concat_batches([counts_batch, values_batch])


cloudpickle.register_pickle_by_value(sys.modules[__name__])
