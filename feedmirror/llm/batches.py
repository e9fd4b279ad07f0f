"""Apply NumPy functions to a DataFrame's text column in Arrow batches of bounded size."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmirror.functions.columns import named
from feedmirror.llm.documents import exclude_conflicting_names, normalise_text

SLICE_BYTES = 2 << 20
BATCH_BYTES = 4 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with small batches, releasing unused worker memory after each task.

    Each batch is held in both JVM off-heap memory and Python, and Spark allows up to 64 MB by default. The limit
    is a session-level config, so this sets ``BATCH_BYTES_CONFIG_KEY`` if it is unset. Results are unaffected.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str | int, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices in which ``column`` holds at most ``max_bytes`` plus one value."""
    for batch in batches:
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        split_indices = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
        yield from (
            batch[start:end]
            for start, end in pairwise([0, *split_indices, len(batch)])
            if start < end
        )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.StringArray], Sequence[pa.Array | np.ndarray]],
    added_ddl: str,
    column: str = "text",
    keep_text: bool = False,
) -> DataFrame:
    """Apply ``func`` to each slice of a text column to compute the columns declared in ``added_ddl``.

    The text column is dropped unless ``keep_text`` is set. Added columns replace input columns of the same
    name. There is no shuffle.
    """
    added_schema = StructType.fromDDL(added_ddl)
    retained = exclude_conflicting_names(
        df.columns, added_schema.names if keep_text else [*added_schema.names, column]
    )
    passthrough_columns = {name: named(name) for name in retained}
    if keep_text:
        # Avoid serialising the text twice: pass the original through only if it is null or invalid UTF-8.
        passthrough_columns[column] = F.when(
            ~F.is_valid_utf8(column).eqNullSafe(True), F.array(column)
        )
    input_df = df.select(normalise_text(column), *passthrough_columns.values())
    input_df = input_df.toDF(
        *(f"_input_{index}" for index in range(len(input_df.columns)))
    )
    start_index = 0 if keep_text else 1
    output_schema = StructType([*input_df.schema[start_index:], *added_schema])
    output_names = output_schema.names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 0):
            yield pa.record_batch(
                [*batch.columns[start_index:], *func(batch[0])], output_names
            )

    text, *passthrough_outputs = map(F.col, input_df.columns)
    restored = dict(zip(passthrough_columns, passthrough_outputs, strict=True))
    if keep_text:
        restored[column] = F.coalesce(restored[column], F.array(text))[0]
    result_df = map_batches(input_df, process_partition, output_schema)
    return result_df.select(
        *(value.alias(name) for name, value in restored.items()),
        *map(named, added_schema.names),
    )


def _release_memory() -> None:
    """Return freed memory to the OS. Arrow has its own pool; NumPy and tokenizers use the libc allocator."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
