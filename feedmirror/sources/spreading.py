"""Repartition small inputs to balance parsing across cores.

Spark splits files into tasks by compressed size, which is a poor estimate of JSON or XML parsing cost: a
file too small to split can take minutes to parse. With many tasks per core, this skew averages out.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame

from feedmirror.storage.files import StoragePath, count_input_files

# Below the first threshold Spark leaves most cores idle; below the second it creates one task per core.
SMALL_INPUT_BYTES_PER_CORE = 2 << 20
FULL_PARTITION_BYTES_PER_CORE = 128 << 20

_MIN_BYTES_PER_TASK = 200_000
_MAX_FILES_PER_CORE = 4


def repartition_for_parsing(
    df: DataFrame,
    keys: Sequence[str],
    max_bytes_per_core: int = SMALL_INPUT_BYTES_PER_CORE,
) -> DataFrame:
    """Repartition ``df`` by ``keys`` across cores if its input files are small. Large tables are never shuffled."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if df.isStreaming or count_input_files(df) > num_cores * _MAX_FILES_PER_CORE:
        return df
    size_bytes = sum(
        StoragePath(spark, unquote(file_uri)).size() for file_uri in df.inputFiles()
    )
    num_partitions = min(num_cores, math.ceil(size_bytes / _MIN_BYTES_PER_TASK))
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > 1 and size_bytes <= num_cores * max_bytes_per_core
        else df
    )
