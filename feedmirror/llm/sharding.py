"""Two-pass uniform shuffle of a corpus into shards.

The first pass uses a seeded hash to partition rows into buckets that fit in memory. The second loads each
bucket, applies a Fisher-Yates shuffle and writes it. The concatenated buckets form a uniform permutation
of the corpus, which is split into shards whose row counts differ by at most one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmirror.functions.columns import named
from feedmirror.llm.documents import (
    DOCUMENT,
    exclude_conflicting_names,
    pack_columns,
    get_shuffle_partitions,
    unpack_columns,
)
from feedmirror.llm.runs import lengths_to_bounds
from feedmirror.storage import stage
from feedmirror.storage.scratch import read_back

# All bucket offsets are broadcast to every task. This limit caps the broadcast at 128 MB.
_MAX_BUCKETS = 1 << 24


def write_shuffled_shards(
    documents: DataFrame,
    output_dir: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """Shuffle the rows, write them to ``output_dir/shard=N`` and read them back. The path must not exist yet.

    Adds ``shard`` and ``slot`` (the zero-based position within the shard), overwriting input columns with those
    names and keeping all others. Rows are shuffled once. Each task needs about three times ``bucket_bytes`` of
    memory. The output is deterministic for the same rows, seed and sizes, regardless of input partitioning.

    Nulls and texts of any length are preserved, and each duplicate row gets its own slot. If the duplicates of
    one row would overflow a bucket, shuffle keys are salted with the input position, so the output then
    depends on input order and partitioning. With fewer rows than shards, or none, the trailing shards are empty.
    """
    if shards < 1 or bucket_bytes < 1 or seed < 0:
        raise ValueError(
            "shards and bucket_bytes must be positive, and seed must not be negative"
        )
    keyed_df = _with_shuffle_keys(documents, seed)
    shuffle_keys_df = stage(keyed_df.drop(DOCUMENT))
    key_sizes_df = shuffle_keys_df.groupBy("ticket").agg(
        F.sum("bytes").alias("bytes"), F.max("bytes").alias("once")
    )
    total_bytes, max_duplicate_bytes = key_sizes_df.agg(
        F.sum("bytes"), F.max(F.col("bytes") - F.col("once"))
    ).first()
    if (max_duplicate_bytes or 0) > bucket_bytes:
        keyed_df = shuffle_keys_df = stage(
            keyed_df.withColumn(
                "ticket", F.xxhash64("ticket", F.monotonically_increasing_id())
            )
        )

    num_buckets = max(shards, math.ceil((total_bytes or 0) / bucket_bytes))
    if num_buckets > _MAX_BUCKETS:
        raise ValueError(f"{num_buckets} buckets are too many; raise bucket_bytes")
    bucket_id = F.pmod("ticket", F.lit(num_buckets)).cast("int").alias("bucket")
    bucket_offsets = documents.sparkSession.sparkContext.broadcast(
        _compute_bucket_offsets(shuffle_keys_df.select(bucket_id), num_buckets)
    )

    def shuffle(bucket_table: pa.Table) -> pa.Table:
        return _shuffle_bucket(bucket_table, bucket_offsets.value, shards, seed)

    bucketed_df = keyed_df.select(DOCUMENT, "ticket", bucket_id)
    bucketed_df = bucketed_df.repartitionById(
        min(num_buckets, get_shuffle_partitions(documents)), "bucket"
    )
    schema = (
        bucketed_df.select(DOCUMENT).schema.add("shard", "integer").add("slot", "long")
    )
    shuffled_df = bucketed_df.groupBy("bucket").applyInArrow(shuffle, schema)
    sharded_df = unpack_columns(shuffled_df, "shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sharded_df.write.partitionBy("shard").parquet(output_dir)
    return read_back(sharded_df, output_dir)


def _with_shuffle_keys(documents: DataFrame, seed: int) -> DataFrame:
    """Pack each row with its size and shuffle key (``ticket``), a seeded hash of all columns that is stable on retry."""
    metadata_json = F.to_json(
        F.struct(*map(named, exclude_conflicting_names(documents.columns, ["text"])))
    )
    text = F.col("text").cast("string")
    return documents.select(
        pack_columns(documents),
        F.xxhash64(F.lit(seed), metadata_json, F.isnull(text), text).alias("ticket"),
        (
            F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")
            + F.octet_length(metadata_json)
        ).alias("bytes"),
    )


def _compute_bucket_offsets(df: DataFrame, num_buckets: int) -> np.ndarray:
    bucket_counts = df.groupBy("bucket").count().toArrow()
    sizes = np.zeros(num_buckets, np.int64)
    sizes[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    return lengths_to_bounds(sizes)


def _shuffle_bucket(
    bucket_table: pa.Table, bucket_offsets: np.ndarray, shards: int, seed: int
) -> pa.Table:
    bucket_id = bucket_table["bucket"][0].as_py()
    # Input order is nondeterministic, so sort by shuffle key first. Generator.shuffle is a Fisher-Yates shuffle.
    permutation = pc.sort_indices(bucket_table["ticket"]).to_numpy().copy()
    np.random.default_rng([seed, bucket_id]).shuffle(permutation)

    rows_per_shard, remainder = divmod(bucket_offsets[-1], shards)
    shard_offsets = lengths_to_bounds(rows_per_shard + (np.arange(shards) < remainder))
    positions = bucket_offsets[bucket_id] + np.arange(len(permutation))
    shard_ids = np.searchsorted(shard_offsets, positions, side="right") - 1
    return pa.table(
        {
            DOCUMENT: bucket_table[DOCUMENT].take(permutation),
            "shard": shard_ids.astype(np.int32),
            "slot": positions - shard_offsets[shard_ids],
        }
    )
