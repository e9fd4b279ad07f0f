"""Near-duplicate clustering using Order MinHash for candidate generation and banded alignment for verification.

Each distinct text is one *node*, so exact duplicates add no comparisons. Nodes that share a sketch form a
*bucket*. A bucket may contain a third of the corpus, so it is never expanded into all pairs. Instead:

1. A few *pivots* per bucket, its most representative members, are compared with members of other clusters.
2. Verified matches merge their clusters, and the pivots are removed from the bucket.
3. Buckets that still span multiple clusters are usually caused by a shared passage, or by duplicates just below
   the threshold. Their members are rebucketed once, by the rarest k-mers that could produce a match.
4. Buckets that span multiple clusters return to step 1 with more pivots.

No step prunes a pair that could still merge two clusters, so no match within a bucket is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmirror.llm.alignment import is_within_edit_distance
from feedmirror.llm.batches import map_batches, map_texts, slice_batches
from feedmirror.llm.components import EDGE_SCHEMA, connected_components
from feedmirror.llm.documents import document_key, pack_columns, unpack_columns
from feedmirror.llm.order_minhash import (
    hash_labelled_kmers,
    sketches,
    hash_word_sequences,
)
from feedmirror.llm.runs import RaggedArray
from feedmirror.storage import in_few_files, stage_counting, stage_unordered

# For limits up to _MOST_PIVOTS, Spark selects each task's top pivots before the shuffle.
_FIRST_PIVOTS = 2
_PIVOT_GROWTH = 16
_MOST_PIVOTS = 1000
_WORD_BYTES_PER_SLICE = 1 << 20
_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity thresholds and sketch parameters for near-duplicate matching.

    Texts are compared as sequences of lowercased words. To match, their edit similarity (one minus the edit
    distance divided by the longer length) must be at least ``edit_similarity``, and their occurrence-labelled
    k-mers of ``kmer_words`` words must have a Jaccard similarity of at least ``kmer_similarity``.

    The Jaccard threshold bounds the false negative rate: if the shared k-mers are in the same order, a match is
    missed with probability at most ``(1 - kmer_similarity ** picks) ** sketches``, or 0.00006 by default.
    To match more heavily edited texts, lower both ``kmer_similarity`` and ``picks``.
    """

    kmer_words: int = 5
    edit_similarity: float = 0.8
    kmer_similarity: float = 0.8
    sketches: int = 32
    picks: int = 6

    def __post_init__(self) -> None:
        if not (0 < self.edit_similarity <= 1 and 0 < self.kmer_similarity <= 1):
            raise ValueError("similarities must be above 0 and at most 1")
        if min(self.kmer_words, self.sketches, self.picks) < 1:
            raise ValueError("kmer_words, sketches and picks must be positive")

    @property
    def least_shared(self) -> float:
        """The minimum k-mer overlap for a match, as a fraction of the two texts' combined k-mer count."""
        return self.kmer_similarity / (1 + self.kmer_similarity) - _EPSILON


def cluster_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents that match directly or transitively.

    Returns one row per input row: ``doc_id``, ``class_id`` (the smallest ID in the cluster), ``class_size`` and
    ``kept``, which is true for exactly one row per cluster, a row with that ID.

    Texts are compared in full. Null texts and texts without words form one cluster. Texts shorter than a k-mer
    match only if their words are identical. Repeated rows count as duplicates, and a null ID represents a cluster
    only if the cluster has no other ID. Other columns are ignored. Empty input returns no rows.
    """
    return _assign_clusters(documents, likeness).select(
        "key.doc_id", "class_id", "class_size", "kept"
    )


def remove_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row that ``cluster_near_duplicates`` keeps for each cluster, with all columns unchanged."""
    retained_keys = stage_unordered(
        _assign_clusters(documents, likeness).filter("kept").select("key")
    )
    rows = _deduplicate_by_key(
        documents.select(pack_columns(documents), document_key())
    )
    return unpack_columns(rows.join(retained_keys, "key", "left_semi"))


def _assign_clusters(documents: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: pa.StringArray) -> list[pa.Array]:
        kmers = hash_labelled_kmers(hash_word_sequences(texts), likeness.kmer_words)
        return [
            pa.array(kmers.lengths),
            sketches(kmers, likeness.sketches, likeness.picks).to_lists(),
        ]

    texts = documents.select(document_key(), "text")
    rows = map_texts(texts, sketch_batch, "size bigint, buckets array<bigint>")
    rows = stage_unordered(rows.withColumn("row", F.monotonically_increasing_id()))
    sketch_aggs = (F.first(name).alias(name) for name in ("size", "buckets"))
    sort_key = F.struct(F.isnull("key.doc_id").alias("last"), "key", "row")
    nodes = stage_unordered(
        rows.groupBy("key.digest")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"), *sketch_aggs)
        .withColumn("node", F.col("first.row"))
    )

    members = _get_bucket_members(nodes)
    candidates = nodes.join(members, "node", "left_semi").select("first.key", "node")
    candidate_texts = (
        _deduplicate_by_key(texts).join(candidates, "key").select("node", "text")
    )
    sequences = map_texts(
        candidate_texts,
        lambda batch: [hash_word_sequences(batch).to_binary()],
        "words binary",
    )
    sequences = stage_unordered(sequences)

    clustered = stage_unordered(
        _with_roots(nodes.drop("buckets"), _find_roots(members, sequences, likeness))
    )
    clusters = clustered.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("class_size")
    )
    clusters_by_digest = clustered.select("digest", "root").join(
        stage_unordered(clusters), "root"
    )
    return rows.join(clusters_by_digest, F.col("key.digest") == F.col("digest")).select(
        "key",
        F.col("leader.key.doc_id").alias("class_id"),
        "class_size",
        (F.col("row") == F.col("leader.row")).alias("kept"),
    )


def _deduplicate_by_key(rows: DataFrame) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key.doc_id"))
    return (
        rows.withColumn("repeat", row_number)
        .filter(F.col("repeat") == 1)
        .drop("repeat")
    )


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        rows.drop("root")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node``, ``size`` (k-mer count) and ``votes`` for members of non-singleton buckets.

    ``votes`` is the total member count of a node's buckets. It is highest for the text the others were copied from.
    """
    exploded = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    bucket_sizes = stage_unordered(
        exploded.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    votes = F.sum("count").over(Window.partitionBy("node"))
    return stage_unordered(
        exploded.join(bucket_sizes, "bucket").select(
            "bucket", "node", "size", votes.alias("votes")
        )
    )


def _find_roots(
    members: DataFrame, sequences: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the cluster ``root`` of each ``node`` that is connected to a node with a smaller ID.

    A member's ``reach`` is the size of the largest text it could still match.
    """
    roots = members.sparkSession.range(0).select(
        F.col("id").alias("node"), F.col("id").alias("root")
    )
    max_match_size = F.col("size") / likeness.least_shared - F.col("size")
    members = members.withColumns(
        {"root": F.col("node"), "reach": max_match_size, "in_majority": F.lit(False)}
    )
    pivot_limit = _FIRST_PIVOTS
    while members is not None:
        # The largest cluster needs no pivots: the bucket is resolved once every other member has been a pivot.
        rank = F.row_number().over(
            Window.partitionBy("bucket").orderBy(F.desc("votes"), "node")
        )
        pivots = (
            members.filter("NOT in_majority")
            .withColumn("turn", rank)
            .filter(F.col("turn") <= pivot_limit)
        )
        pivots = stage_unordered(
            pivots.select("bucket", "node", "root", "size", "reach")
        )
        pairs = members.join(
            pivots.toDF("bucket", "pivot", "pivot_root", "pivot_size", "pivot_reach"),
            "bucket",
        )
        pairs = pairs.filter(
            "root != pivot_root AND size <= pivot_reach AND pivot_size <= reach"
        )
        edges, n_edges = _stage_and_count(_verified(pairs, sequences, likeness))
        if n_edges:
            components = connected_components(edges)
            remapped = roots.join(components.toDF("root", "new_root"), "root", "left")
            roots = stage_unordered(
                components.union(
                    remapped.select("node", F.coalesce("new_root", "root"))
                )
            )
        members = _find_unresolved_buckets(
            _with_roots(members.join(pivots, ["bucket", "node"], "left_anti"), roots)
        )
        if members is not None and pivot_limit == _FIRST_PIVOTS:
            members = _find_unresolved_buckets(
                _rebucket_by_rare_kmers(members, sequences, likeness)
            )
        pivot_limit = min(pivot_limit * _PIVOT_GROWTH, _MOST_PIVOTS)
    return roots


def _stage_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    return stage_counting(in_few_files(rows), F.lit(True))


def _find_unresolved_buckets(members: DataFrame) -> DataFrame | None:
    """Return the members of buckets that span multiple clusters, or None if there are no such buckets."""
    members = stage_unordered(
        members.select("bucket", "node", "root", "size", "reach", "votes")
    )
    majority = F.max(F.struct("count", "root"))["root"].alias("majority")
    stats = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(F.count("*").alias("classes"), majority)
    )
    unresolved, n_unresolved = _stage_and_count(
        stats.filter(F.col("classes") > 1).drop("classes")
    )
    if not n_unresolved:
        return None
    in_majority = F.col("root") == F.col("majority")
    return stage_unordered(
        members.join(unresolved, "bucket").withColumn("in_majority", in_majority)
    )


def _rebucket_by_rare_kmers(
    members: DataFrame, sequences: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Rebucket members by each k-mer that could be the rarest one they share with a text in another cluster.

    This is prefix filtering: the overlap of two texts is bounded by the number of k-mers in either that are at
    least as frequent as their rarest shared k-mer. That gives a node a maximum match size (``reach``) per k-mer,
    and only for its few rarest k-mers is this large enough to admit a text containing them.
    """
    nodes = stage_unordered(members.select("node", "root", "votes", "size").distinct())
    node_sequences = nodes.select("node", "root", "size").join(sequences, "node")
    schema = f"{EDGE_SCHEMA}, size bigint, bucket bigint"
    kmers = stage_unordered(
        map_batches(node_sequences, partial(_generate_kmers, likeness), schema)
    )
    kmer_stats = kmers.groupBy("bucket").agg(
        F.count("*").alias("holders"),
        F.min("size").alias("smallest"),
        (F.min("root") < F.max("root")).alias("crosses"),
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "bucket")
    max_match_size = F.row_number().over(
        frequency_window
    ) / likeness.least_shared - F.col("size")
    shared = kmers.join(
        stage_unordered(kmer_stats.filter("crosses")), "bucket"
    ).withColumn("reach", max_match_size)
    can_match = F.col("reach") >= F.greatest(
        "smallest", F.col("size") * likeness.kmer_similarity
    )
    return (
        shared.filter(can_match).select("bucket", "node", "reach").join(nodes, "node")
    )


def _generate_kmers(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in slice_batches(batches, "words", _WORD_BYTES_PER_SLICE):
        kmers = hash_labelled_kmers(
            RaggedArray.from_binary(chunk["words"], "<u4"), likeness.kmer_words
        )
        exploded = chunk.drop_columns("words").take(kmers.owners)
        yield exploded.append_column("bucket", pa.array(kmers.values.view(np.int64)))


def _verified(
    pairs: DataFrame, sequences: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return an edge between the roots of each matching ``node`` and ``pivot``, verifying each pair only once."""
    endpoints = F.struct("node", "root"), F.struct(
        F.col("pivot").alias("node"), F.col("pivot_root").alias("root")
    )
    pairs = pairs.select(
        F.greatest(*endpoints).alias("one"), F.least(*endpoints).alias("other")
    )
    pairs = (
        pairs.select("one.*", "other.*")
        .toDF("node", "root", "other", "other_root")
        .distinct()
    )
    sequence_pairs = pairs.join(sequences, "node").join(
        sequences.toDF("other", "other_words"), "other"
    )
    return map_batches(
        sequence_pairs.drop("node", "other"),
        partial(_verify_candidate_pairs, likeness),
        EDGE_SCHEMA,
    )


def _verify_candidate_pairs(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def is_match(
        words: np.ndarray,
        other_words: np.ndarray,
        kmers: np.ndarray,
        other_kmers: np.ndarray,
    ) -> bool:
        overlap = len(np.intersect1d(kmers, other_kmers, assume_unique=True))
        if overlap < likeness.least_shared * (len(kmers) + len(other_kmers)):
            return False
        max_edits = int(
            (1 - likeness.edit_similarity + _EPSILON)
            * max(len(words), len(other_words))
        )
        return is_within_edit_distance(words, other_words, max_edits)

    for chunk in slice_batches(batches, "words", _WORD_BYTES_PER_SLICE):
        word_arrays = [
            RaggedArray.from_binary(chunk[name], "<u4")
            for name in ("words", "other_words")
        ]
        kmer_arrays = [
            hash_labelled_kmers(words, likeness.kmer_words) for words in word_arrays
        ]
        matches = chunk.filter(list(map(is_match, *word_arrays, *kmer_arrays)))
        yield pa.record_batch({"node": matches["root"], "root": matches["other_root"]})
