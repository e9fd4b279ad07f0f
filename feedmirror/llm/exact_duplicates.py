"""Sort-based exact deduplication, using only built-in Spark functions.

1. Sampled boundaries split the normalised texts into range partitions of similar size.
2. Each range is sorted, spilling to disk if needed, so that equal texts are adjacent.
3. A row whose full text differs from the previous row's starts a new run of duplicates.
4. A large duplicate group spans several ranges. Only runs at a boundary can continue in another range, so
   one full text from each of those runs is compared again to merge them.

Hashes are used only for partitioning, never to decide whether two texts are equal.
"""

from __future__ import annotations

import string
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmirror.functions.columns import with_column_evaluated_once
from feedmirror.llm.documents import get_shuffle_partitions, normalise_text
from feedmirror.storage import stage

_SAMPLED_ROWS_PER_RANGE = 64

# Sort keys are fixed-width, so range boundaries stay small regardless of text length. The prefix and hash
# depend only on the text. The salt lets a boundary split a group of duplicates.
_LEADING_BYTES = 24
_HASH_BYTES = 8
_SALT_BYTES = 8
_TEXT_BYTES = _LEADING_BYTES + _HASH_BYTES
_KEY_BYTES = _TEXT_BYTES + _SALT_BYTES


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def find_exact_duplicates(
    documents: DataFrame,
    normalised: Column | None = None,
    keep: Literal["smallest", "largest"] = "smallest",
) -> DataFrame:
    """Group documents by ``normalised`` text, which defaults to the text with ASCII letters lowercased.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's smallest or largest id), ``group_size``,
    ``kept`` and ``text_sha256`` (of the normalised text). The texts are shuffled once.

    Null texts are treated as empty, and long texts are compared in full. Exactly one row per group is kept,
    even among identical rows. A null id is kept only if the group has no non-null id. Other columns are
    ignored. Empty input returns no rows.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    text = (
        ascii_lower(normalise_text())
        if normalised is None
        else F.coalesce(normalised, F.lit(""))
    )
    content = text.cast("binary").alias("content")
    keep_order = F.asc_nulls_last if keep == "smallest" else F.desc_nulls_last

    boundaries = _sample_range_boundaries(
        documents, content, get_shuffle_partitions(documents)
    )
    ranged_df = _assign_range(documents.select("doc_id", content), boundaries)
    runs = stage(
        _group_duplicates_in_ranges(
            ranged_df.repartitionById(len(boundaries) + 1, "range"),
            keep_order("doc_id"),
        )
    )

    # Each window partition contains at most one row per range.
    content_window = Window.partitionBy("border_content")
    merged_runs = runs.filter(F.isnotnull("border_content")).select(
        "range",
        "run",
        (F.min if keep == "smallest" else F.max)("doc_id")
        .over(content_window)
        .alias("keep_id"),
        F.sum("group_size").over(content_window).alias("group_size"),
        (
            F.row_number().over(content_window.orderBy(keep_order("doc_id"), "range"))
            == 1
        ).alias("run_kept"),
    )
    output_cols = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    boundary_df = (
        runs.filter("at_border")
        .drop("keep_id", "group_size")
        .join(stage(merged_runs), ["range", "run"])
    )
    boundary_df = boundary_df.withColumn("kept", F.col("kept") & F.col("run_kept"))
    return (
        runs.filter(~F.col("at_border"))
        .select(output_cols)
        .union(boundary_df.select(output_cols))
    )


def _sort_key(content: Column) -> Column:
    def long_to_bytes(value: Column) -> Column:
        return F.unhex(F.lpad(F.hex(value), 16, "0"))

    prefix = F.rpad(
        F.substring(content, 1, _LEADING_BYTES), _LEADING_BYTES, F.lit(b"\0")
    )
    # The input partition id can separate even identical rows and, unlike a random salt, is stable across retries.
    salt = F.xxhash64("doc_id", F.spark_partition_id())
    return F.concat(prefix, long_to_bytes(F.xxhash64(content)), long_to_bytes(salt))


def _sample_range_boundaries(
    documents: DataFrame, content: Column, num_ranges: int
) -> list[bytes]:
    """Return fewer than ``num_ranges`` ascending boundary keys. They affect partition balance, never the result."""
    fraction = min(
        1.0, num_ranges * _SAMPLED_ROWS_PER_RANGE / max(documents.count(), 1)
    )
    sample = (
        documents.sample(fraction, seed=0)
        .select(_sort_key(content))
        .limit(2 * num_ranges * _SAMPLED_ROWS_PER_RANGE)
    )
    keys = sorted(bytes(key) for (key,) in sample.collect())
    return sorted(
        {keys[len(keys) * i // num_ranges] for i in range(1, num_ranges) if keys}
    )


def _assign_range(df: DataFrame, boundaries: list[bytes]) -> DataFrame:
    """Assign each row to a range by binary search over ``boundaries``.

    Adds ``range`` (the number of boundaries at or below the row's sort key) and ``at_border`` (whether an
    adjacent boundary may have the same text).
    """
    packed_boundaries = F.lit(b"".join(boundaries))

    def get_boundary(index: Column, width: int = _KEY_BYTES) -> Column:
        return F.when(
            index.between(1, len(boundaries)),
            F.substr(packed_boundaries, (index - 1) * _KEY_BYTES + 1, F.lit(width)),
        )

    search_steps = F.lit(
        [1 << power for power in range(len(boundaries).bit_length(), -1, -1)]
    )
    range_id = F.aggregate(
        search_steps,
        F.lit(0),
        lambda low, step: F.when(
            get_boundary(low + step) <= F.col("key"), low + step
        ).otherwise(low),
    )
    ranged_df = with_column_evaluated_once(
        df.withColumn("key", _sort_key(F.col("content"))), "range", range_id
    )
    adjacent_boundaries = [
        get_boundary(F.col("range") + offset, _TEXT_BYTES) for offset in (0, 1)
    ]
    is_at_boundary = (
        F.substring("key", 1, _TEXT_BYTES).isin(adjacent_boundaries).eqNullSafe(True)
    )
    return ranged_df.select(
        "doc_id", "content", "range", is_at_boundary.alias("at_border")
    )


def _group_duplicates_in_ranges(ranged_df: DataFrame, keep_order: Column) -> DataFrame:
    """Sort each range and pick the row to keep per run. Only the first row of a boundary run retains its text."""
    content_window = Window.partitionBy("range").orderBy("content", keep_order)
    flagged_df = ranged_df.withColumns(
        {
            "place": F.row_number().over(content_window),
            "kept": ~F.lag("content").over(content_window).eqNullSafe(F.col("content")),
        }
    )
    hashed_df = flagged_df.withColumns(
        {
            "text_sha256": F.sha2("content", 256),
            "border_content": F.when(
                F.col("kept") & F.col("at_border"), F.col("content")
            ),
        }
    ).drop("content")
    cumulative_window = (
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    run_window = Window.partitionBy("range", "run")
    return hashed_df.withColumn(
        "run", F.count_if("kept").over(cumulative_window)
    ).withColumns(
        {
            "keep_id": F.min_by("doc_id", "place").over(run_window),
            "group_size": F.count("*").over(run_window),
        }
    )
