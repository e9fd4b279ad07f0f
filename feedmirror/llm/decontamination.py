"""Detect benchmark contamination in documents, including items with altered numbers, names or units.

Items and documents are split into sliding windows of words (n-grams), both verbatim and as templates, and
joined on the window hash. Matches between an item and a document at the same offset form an *alignment*.
An alignment counts only if its slots are filled consistently: names and numbers in the item must map
one-to-one to those in the document. This distinguishes a re-parameterised question from a similar sentence.

A Bloom filter of the item windows discards nearly all document windows before the shuffle. Matching
therefore shuffles no text, and the benchmark can be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmirror.llm.batches import map_batches, slice_batches
from feedmirror.llm.bloom import BloomFilter
from feedmirror.llm.documents import (
    document_key,
    pack_columns,
    unpack_columns,
    normalise_text,
)
from feedmirror.llm.runs import RaggedArray
from feedmirror.llm.templates import WINDOW_SCHEMA, Templates
from feedmirror.storage import stage_unordered

_TEXT_BYTES_PER_SLICE = 4 << 20


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    An item matches if consistent windows of ``window_words`` words cover at least the fraction ``coverage`` of
    it, or if verbatim windows cover at least ``verbatim_words`` of its words. An alignment is consistent if at
    least the fraction ``consistency`` of its distinct slot mappings is one-to-one. Items shorter than
    ``window_words`` form a single window. Items with fewer than ``shortest_item`` words are skipped as too generic.

    Placeholders alone would match any table or title, so a template alignment needs at least one
    non-placeholder word. Template matches count only if the matched parts of the item contain at least
    ``fixed_words`` such words in total.
    """

    window_words: int = 8
    coverage: float = 0.7
    verbatim_words: int = 13
    consistency: float = 0.9
    shortest_item: int = 5
    fixed_words: int = 4

    def __post_init__(self) -> None:
        if not 1 <= self.shortest_item <= self.window_words:
            raise ValueError("shortest_item must be from 1 to window_words")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    evidence: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Search each document's full text for every item in ``benchmark``, which has ``item_id`` and ``text``.

    Returns one row per input row: ``doc_id``, ``contaminated``, ``n_items`` and, for the item with the highest
    coverage, ``item_id``, ``coverage`` and ``reparameterised`` (template matches cover more than verbatim ones).
    Ties are broken by the smallest item id. For clean documents the last three are null, 0 and false.

    Documents with null or empty text are clean, and such items match nothing. Duplicate items count once.
    Duplicate rows and null ids are treated like any other row. Other columns are ignored. If the benchmark is
    empty, all documents are clean. Empty input returns no rows.
    """
    best_match = F.min(
        F.struct((-F.col("coverage")).alias("rank"), "item.item_id", "reparameterised")
    )
    match_summary = (
        _find_leaked_items(documents, benchmark, evidence)
        .groupBy("key")
        .agg(
            F.count("*").alias("n_items"),
            F.max("coverage").alias("coverage"),
            best_match.alias("best"),
        )
    )
    return (
        documents.select(document_key())
        .join(stage_unordered(match_summary), "key", "left")
        .select(
            "key.doc_id",
            F.isnotnull("n_items").alias("contaminated"),
            "n_items",
            "best.item_id",
            "coverage",
            "best.reparameterised",
        )
        .fillna({"n_items": 0, "coverage": 0.0, "reparameterised": False})
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    evidence: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, leaving all columns unchanged."""
    contaminated_keys = stage_unordered(
        _find_leaked_items(documents, benchmark, evidence).select("key").distinct()
    )
    return unpack_columns(
        documents.select(pack_columns(documents), document_key()).join(
            contaminated_keys, "key", "left_anti"
        )
    )


def _find_leaked_items(
    documents: DataFrame, benchmark: DataFrame, evidence: ContaminationConfig
) -> DataFrame:
    """Return one row per document ``key`` and matched ``item``, with ``coverage`` and ``reparameterised``."""
    item_key = F.struct("item_id", F.xxhash64(normalise_text()).alias("version")).alias(
        "item"
    )
    items = benchmark.select(item_key, normalise_text()).distinct()
    schema = (
        f"{items.select('item').schema.toDDL()}, item_words bigint, {WINDOW_SCHEMA}"
    )
    item_windows = stage_unordered(
        map_batches(items, partial(_generate_item_windows, evidence), schema)
    )
    widths = [width for (width,) in item_windows.select("width").distinct().collect()]
    bloom_broadcast = documents.sparkSession.sparkContext.broadcast(
        BloomFilter.of(item_windows, "window").words
    )

    texts = documents.select(document_key(), normalise_text())
    schema = f"{texts.select('key').schema.toDDL()}, {WINDOW_SCHEMA}"
    doc_windows = stage_unordered(
        map_batches(
            texts, partial(_generate_document_windows, widths, bloom_broadcast), schema
        ).drop("fixed")
    )
    matches = _match_windows(
        doc_windows,
        item_windows.withColumnsRenamed({"place": "item_place", "slots": "item_slots"}),
    )

    slot_pair_hashes = F.zip_with(
        "item_slots",
        "slots",
        lambda item_slot, doc_slot: F.xxhash64(item_slot, doc_slot),
    )
    alignments = matches.groupBy("key", "item", "item_words", "verbatim", "offset").agg(
        _union_arrays(
            F.sequence("item_place", F.col("item_place") + F.col("width") - 1)
        ).alias("covered"),
        F.least(
            F.size(_union_arrays(F.col("item_slots"))),
            F.size(_union_arrays(F.col("slots"))),
        ).alias("one_to_one"),
        F.size(_union_arrays(slot_pair_hashes)).alias("fillings"),
        _union_arrays(F.col("fixed")).alias("fixed"),
    )
    has_enough_fixed_words = F.col("fixed_words") >= evidence.fixed_words
    coverage_df = (
        alignments.filter(
            F.col("one_to_one") >= evidence.consistency * F.col("fillings")
        )
        .groupBy("key", "item", "item_words")
        .agg(
            F.size(_union_arrays(F.col("covered"))).alias("words"),
            F.size(_union_arrays(F.when(F.col("verbatim"), F.col("covered")))).alias(
                "verbatim_words"
            ),
            F.size(_union_arrays(F.col("fixed"))).alias("fixed_words"),
        )
        .withColumn(
            "words",
            F.when(has_enough_fixed_words, F.col("words")).otherwise(
                F.col("verbatim_words")
            ),
        )
        .withColumn("coverage", F.col("words") / F.col("item_words"))
    )
    is_leaked = (F.col("coverage") >= evidence.coverage) | (
        F.col("verbatim_words") >= evidence.verbatim_words
    )
    return coverage_df.filter(is_leaked).withColumn(
        "reparameterised", F.col("words") > F.col("verbatim_words")
    )


def _match_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join matching document and item windows, adding the ``offset`` between their positions.

    A placeholder-only window can only extend an existing alignment, so it is looked up at its expected position
    in each one. This avoids a join explosion between numeric tables in the documents and those in the items.
    """
    join_keys = ["window", "width", "verbatim"]
    is_placeholder_only = F.size("slots") == F.col("width")
    anchor_matches = doc_windows.filter(~is_placeholder_only).join(
        item_windows, join_keys
    )
    anchor_matches = stage_unordered(
        anchor_matches.withColumn("offset", F.col("place") - F.col("item_place"))
    )
    alignments = (
        anchor_matches.filter(~F.col("verbatim"))
        .select("key", "item", "offset")
        .distinct()
    )
    candidates = alignments.join(
        item_windows.filter(F.size("item_slots") == F.col("width")), "item"
    )
    candidates = candidates.withColumn("place", F.col("item_place") + F.col("offset"))
    return anchor_matches.unionByName(
        candidates.join(
            doc_windows.filter(is_placeholder_only), ["key", "place", *join_keys]
        )
    )


def _union_arrays(arrays: Column) -> Column:
    """Collect the distinct elements of a group's arrays. The item bounds the number of distinct arrays per group."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _generate_item_windows(
    evidence: ContaminationConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        templates = Templates.of(batch["text"])
        word_counts = templates.words.lengths
        for width in range(evidence.shortest_item, evidence.window_words + 1):
            has_width = np.minimum(word_counts, evidence.window_words) == width
            for item_indices, columns in templates.windows(
                width, partial(_expand_text_mask, has_width)
            ):
                yield pa.record_batch(
                    {
                        "item": batch["item"].take(item_indices),
                        "item_words": word_counts[item_indices],
                        **columns,
                    }
                )


def _expand_text_mask(wanted: np.ndarray, hashes: RaggedArray) -> np.ndarray:
    return wanted[hashes.owners]


def _generate_document_windows(
    widths: list[int], sieve: Broadcast[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bloom_filter = BloomFilter(sieve.value)
    for batch in slice_batches(batches, "text", _TEXT_BYTES_PER_SLICE):
        templates = Templates.of(batch["text"])
        for width in widths:
            for doc_indices, columns in templates.windows(
                width, lambda hashes: bloom_filter.may_hold(hashes.values)
            ):
                yield pa.record_batch(
                    {"key": batch["key"].take(doc_indices), **columns}
                )
