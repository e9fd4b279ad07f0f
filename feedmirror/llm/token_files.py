"""Read and write a corpus as a single Simple-8b encoded stream of token ids.

A token directory holds two Parquet tables. Parquet is only a container for the encoded bytes, so that Spark's
commit protocol makes writes safe against task retries on any storage.

``segments``
    Each file is one *part* of the stream, and each row holds a few hundred thousand ids from whole documents:
    ``words`` (little-endian Simple-8b words), ``block_offsets`` (the word offset of each block of 1,024 ids,
    plus the end offset), ``doc_ids``, ``doc_lengths``, and ``part_offset`` (the row's token offset in its part).
``parts``
    Maps each ``part`` to ``part_start``, its token offset in the stream. It is written last, so incomplete
    output cannot be read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmirror.llm import simple8b
from feedmirror.llm.batches import map_batches, slice_batches
from feedmirror.llm.documents import normalise_text
from feedmirror.llm.runs import RaggedArray, lengths_to_bounds
from feedmirror.llm.tokenizing import TextEncoder

_SEGMENT_SCHEMA = """
    part int, part_offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>,
    block_offsets array<bigint>, words binary
"""
_PART_SCHEMA = "part int, part_start bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

_TEXT_BYTES_PER_SLICE = 1 << 20
_TEXT_BYTES_PER_GROUP = 12 << 20
_ID_BYTES_PER_SEGMENT = 2 << 20

# Encoded words do not compress further. Rows are large, so use small row groups to limit reader memory.
_SEGMENT_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}


def write_token_files(
    documents: DataFrame,
    token_dir: str,
    tokenizer_file: str,
    end_id: int,
    order_by: Sequence[Column | str] = ("doc_id",),
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the stream sorted ascending by ``order_by``.

    ``token_dir`` must not already contain a stream. ``tokenizer_file`` is read on the driver and broadcast.
    Texts are shuffled once, to range-partition them by ``order_by``; the larger token ids are never shuffled.

    Null or empty text yields only the end id. Nulls sort first, and ties are broken by id and text. Duplicate
    rows are all written, across several tasks if there are many. Other columns are ignored. Empty input
    produces an empty stream.
    """
    spark = documents.sparkSession
    tokenizer = spark.sparkContext.broadcast(
        {"json": Path(tokenizer_file).read_text(encoding="utf-8")}
    )
    keyed_df = documents.select(
        F.struct(*order_by).alias("order"),
        F.col("doc_id").cast("bigint"),
        normalise_text(),
    )
    # The input partition id lets a range boundary fall between duplicate rows, and is stable across retries.
    keyed_df = keyed_df.withColumn("split", F.spark_partition_id())
    sort_keys = ["order", "doc_id", F.xxhash64("text"), "split"]
    sorted_df = (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("order", "split")
    )
    segments_df = map_batches(
        sorted_df, partial(_encode_partition, tokenizer, end_id), _SEGMENT_SCHEMA
    )
    segments_df.write.options(**_SEGMENT_OPTIONS).parquet(f"{token_dir}/segments")

    # The unpartitioned window only sees one row per write task, regardless of corpus size.
    part_sizes_df = (
        _read_segments(spark, token_dir)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    part_start = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    part_sizes_df.select("part", part_start.alias("part_start")).write.parquet(
        f"{token_dir}/parts"
    )


def read_token_files(spark: SparkSession, token_dir: str) -> DataFrame:
    """Decode a token directory into one row per document, without a shuffle.

    The columns are ``doc_id``, ``start`` (the token offset in the stream), ``n_tokens`` and ``ids``, which
    holds little-endian unsigned 32-bit integers readable with ``numpy.frombuffer``.
    """
    parts_df = spark.read.schema(_PART_SCHEMA).parquet(f"{token_dir}/parts")
    return map_batches(
        _read_segments(spark, token_dir).join(F.broadcast(parts_df), "part"),
        _decode_segments,
        _DOCUMENT_SCHEMA,
    )


def decode_id_range(
    words: np.ndarray, block_offsets: Sequence[int], start: int, end: int
) -> np.ndarray:
    """Return a segment's token ids at positions ``[start, end)``, decoding only the blocks that contain them."""
    start_block = start // simple8b.BLOCK_VALUES
    end_block = -(-end // simple8b.BLOCK_VALUES)
    base_offset = start_block * simple8b.BLOCK_VALUES
    ids = simple8b.decode(words[block_offsets[start_block] : block_offsets[end_block]])
    return ids[start - base_offset : end - base_offset].astype("<u4")


def _read_segments(spark: SparkSession, token_dir: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{token_dir}/segments")


def _get_worker_encoder(worker_cache: dict) -> TextEncoder:
    """Return the encoder cached in this worker's broadcast copy. Tasks share it because each new one leaks memory."""
    if "encoder" not in worker_cache:
        worker_cache["encoder"] = TextEncoder(worker_cache["json"])
    return worker_cache["encoder"]


def _encode_partition(
    tokenizer: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = _get_worker_encoder(tokenizer.value)
    partition_id = TaskContext.get().partitionId()
    part_offset = 0
    tokenized_batches = (
        batch
        for group in _group_slices(batches)
        for batch in _with_token_ids(group, encoder, end_id)
    )
    for segment in slice_batches(tokenized_batches, "ids", _ID_BYTES_PER_SEGMENT):
        ids = RaggedArray.from_binary(segment["ids"], "<u4")
        blocks = simple8b.encode(ids.values)
        yield pa.record_batch(
            {
                "part": pa.array([partition_id], pa.int32()),
                "part_offset": [part_offset],
                "n_tokens": [len(ids.values)],
                "doc_ids": pa.ListArray.from_arrays([0, len(ids)], segment["doc_id"]),
                "doc_lengths": [ids.lengths],
                "block_offsets": [blocks.bounds],
                "words": [blocks.values.tobytes()],
            }
        )
        part_offset += len(ids.values)


def _group_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Group batch slices for encoding, so that words shared within a group are tokenized only once."""
    group, group_bytes = [], 0
    for batch in slice_batches(batches, "text", _TEXT_BYTES_PER_SLICE):
        group.append(batch)
        group_bytes += batch.nbytes
        if group_bytes >= _TEXT_BYTES_PER_GROUP:
            yield group
            group, group_bytes = [], 0
    if group:
        yield group


def _with_token_ids(
    group: list[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    for documents, ids in zip(
        group, encoder.encode_slices([batch["text"] for batch in group]), strict=True
    ):
        terminated_ids = RaggedArray(
            np.insert(ids.values, ids.bounds[1:], end_id),
            lengths_to_bounds(ids.lengths + 1),
        )
        yield pa.record_batch(
            {"doc_id": documents["doc_id"], "ids": terminated_ids.to_binary()}
        )


def _decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segment in batch.to_struct_array():
            bounds = lengths_to_bounds(segment["doc_lengths"].values.to_numpy())
            words = np.frombuffer(segment["words"].as_buffer(), "<u8")
            ids = RaggedArray(
                decode_id_range(
                    words, segment["block_offsets"].values.to_numpy(), 0, bounds[-1]
                ),
                bounds,
            )
            yield pa.record_batch(
                {
                    "doc_id": segment["doc_ids"].values,
                    "start": segment["part_start"].as_py()
                    + segment["part_offset"].as_py()
                    + bounds[:-1],
                    "n_tokens": ids.lengths,
                    "ids": ids.to_binary(),
                }
            )
