"""Shared streaming helpers: table replay, available-now runs and exactly-once micro-batch processing."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from feedmirror.operators.keyed import first_per_key, with_keys_in
from feedmirror.sources.tables import SCHEMAS, table_path
from feedmirror.storage import SnapshotTable, Workspace
from feedmirror.storage.files import StoragePath

DEFAULT_BATCHES = 3
MAX_BATCH_BYTES = 256 << 30

# Approximate minimum file size when splitting a working copy.
_BYTES_PER_TASK = 100_000

_BATCH = "_batch"
_STATE_STORE_CONFIG = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def stream_table(
    workspace: Workspace, data_dir: str, name: str, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Read an input table as a file stream with its declared schema, in about ``num_batches`` batches or more.

    A directory is streamed in place, and files added to it later are picked up. A single file is split
    once into a working copy in the workspace; ``ValueError`` is raised if the source changes after that.
    """
    spark = workspace.spark
    path = table_path(data_dir, name)
    if not (source := StoragePath(spark, path)).is_folder():
        working_copy = workspace.table(f"working_copies/{name}")
        fingerprint = [source.size(), source.modified_at()]
        if not working_copy.exists():
            df = spark.read.schema(SCHEMAS[name]).parquet(path)
            tasks = min(
                spark.sparkContext.defaultParallelism,
                math.ceil(source.size() / num_batches / _BYTES_PER_TASK),
            )
            working_copy.publish(
                df,
                rows_per_file=math.ceil(df.count() / num_batches / tasks),
                source=fingerprint,
            )
        if working_copy.progress.get("source") != fingerprint:
            raise ValueError(
                f"{path} has changed since the stream began; a table that grows must be a folder"
            )
        (path,) = working_copy.folders
    # A batch stops before the file that would exceed its byte limit, so add headroom to the target size.
    target_bytes = math.ceil(
        StoragePath(spark, path).size() / max(num_batches - 0.5, 1)
    )
    batch_bytes = min(target_bytes or MAX_BATCH_BYTES, MAX_BATCH_BYTES)
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available input, then stop the stream."""
    writer.trigger(availableNow=True).start().awaitTermination()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams first started in this block, unless a provider is already set."""
    configured_provider = spark.conf.get(_STATE_STORE_CONFIG, None)
    spark.conf.set(_STATE_STORE_CONFIG, configured_provider or _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if not configured_provider:
            spark.conf.unset(_STATE_STORE_CONFIG)


def for_each_batch(
    stream_df: DataFrame,
    workspace: Workspace,
    name: str,
    handler: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Pass each micro-batch and its ID to ``handler``, storing the stream's checkpoint in the workspace."""
    return stream_df.writeStream.option(
        "checkpointLocation", workspace.path(f"progress/{name}")
    ).foreachBatch(handler)


def is_batch_pending(table: SnapshotTable, batch_id: int) -> bool:
    """Return whether a batch has yet to be applied. Spark can replay the last batch after a restart."""
    return table.progress.get("last_batch", -1) < batch_id


def maintain_summary(
    facts_df: DataFrame,
    workspace: Workspace,
    facts_table: str,
    summary_table: str,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Append each batch of ``facts_df`` exactly once, and append recomputed summaries of the affected groups.

    Use this when a late fact can supersede an earlier one, which a streaming aggregation cannot retract.
    The grouping ``keys`` must start with ``audit_id``. Periodic compaction range-partitions the facts on it,
    so Parquet statistics let readers skip all stored runs outside the batch's range.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history = workspace.table(facts_table)
        summaries = workspace.table(summary_table)
        if is_batch_pending(history, batch_id):
            history.append(
                batch_df.sortWithinPartitions(*keys),
                lambda df: df.orderBy(*keys),
                last_batch=batch_id,
            )
        if is_batch_pending(summaries, batch_id):
            new_df = history.read_last_write()
            in_range_df = history.read().filter(
                F.col("audit_id").between(*new_df.select(_span("audit_id")).first())
            )
            summary_df = aggregate(with_keys_in(in_range_df, new_df, keys)).withColumn(
                _BATCH, F.lit(batch_id).cast("bigint")
            )
            summaries.append(
                summary_df,
                lambda df: _get_latest_summaries(df, keys),
                last_batch=batch_id,
                group=list(keys),
            )

    return for_each_batch(facts_df, workspace, summary_table, process_batch)


def read_current_summary(
    workspace: Workspace, summary_table: str, schema: str
) -> DataFrame:
    """Return the latest summary per group with the columns of the DDL ``schema``; empty before the first batch."""
    table = workspace.table(summary_table)
    if not table.exists():
        return workspace.spark.createDataFrame([], schema)
    return _get_latest_summaries(table.read(), table.progress["group"]).select(
        *StructType.fromDDL(schema).names
    )


def _span(name: str) -> list[Column]:
    return [F.min(name), F.max(name)]


def _get_latest_summaries(summaries_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return first_per_key(summaries_df, keys, [F.desc(_BATCH)])
