"""Scratch space in the cluster's shared checkpoint directory, and lineage truncation that survives executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedmirror.functions.columns import named
from feedmirror.storage.files import StoragePath, source_bytes

_SMALL_BYTES_PER_CORE = 32 << 20
_AQE_COALESCE_CONFIGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)

_scratch_folders: WeakKeyDictionary[SparkContext, dict[str, str]] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    context = spark.sparkContext
    if (
        configured_dir := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch directory, which is deleted when the application exits."""
    checkpoint_dir = get_checkpoint_dir(spark)
    scratch_dirs = _scratch_folders.setdefault(spark.sparkContext, {})
    if checkpoint_dir not in scratch_dirs:
        scratch_dirs[checkpoint_dir] = StoragePath(
            spark, checkpoint_dir
        ).new_temporary_folder("feedmirror")
    return f"{scratch_dirs[checkpoint_dir]}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` to a reliable checkpoint. This is the cheap way to reuse a DataFrame."""
    spark = rows.sparkSession
    current_dir = spark.sparkContext.getCheckpointDir() or ""
    if not f"{current_dir}/".startswith(
        StoragePath(spark, get_checkpoint_dir(spark)).as_prefix()
    ):
        spark.sparkContext.setCheckpointDir(scratch_path(spark, "checkpoints"))
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` to a scratch Parquet table and return that table.

    This costs more than a checkpoint, but gives the optimizer accurate size statistics. Later joins broadcast
    the rows only if they really are small, and size estimates do not compound across loop iterations.
    """
    path = scratch_path(rows.sparkSession, "staged")
    rows.write.parquet(path)
    return read_back(rows, path)


def stage_counting(rows: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Stage ``rows`` and count those that match ``condition`` in the same pass."""
    observation = Observation()
    staged_df = stage(rows.observe(observation, F.count_if(condition).alias("rows")))
    return staged_df, observation.get["rows"]


def stage_unordered(rows: DataFrame) -> DataFrame:
    """Stage ``rows``, using ``in_few_files`` to avoid small files. Row order may change."""
    return stage(in_few_files(rows))


def in_few_files(rows: DataFrame) -> DataFrame:
    """Repartition rows from small source tables to one partition per core, unless AQE coalesces partitions.

    Otherwise every shuffle partition writes a tiny file. Each file costs writer buffers and a commit, and on
    a local disk several executor subprocesses. Rows from a large table are never shuffled.
    """
    conf = rows.sparkSession.conf
    cores = rows.sparkSession.sparkContext.defaultParallelism
    aqe_coalesce_enabled = all(
        conf.get(key).lower() == "true" for key in _AQE_COALESCE_CONFIGS
    )
    if aqe_coalesce_enabled or int(conf.get("spark.sql.shuffle.partitions")) <= cores:
        return rows
    return (
        rows.repartition(cores)
        if source_bytes(rows) <= cores * _SMALL_BYTES_PER_CORE
        else rows
    )


def read_back(rows: DataFrame, path: str) -> DataFrame:
    """Read the Parquet data written from ``rows``, restoring the position and type of partition columns."""
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return (
        stored_df
        if stored_df.columns == rows.columns
        else stored_df.select(*map(named, rows.columns))
    )
