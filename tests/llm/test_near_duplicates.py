"""Tests for near-duplicate detection and its building blocks, checked against brute-force implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st

from feedmirror.llm import jobs, near_duplicates
from feedmirror.llm.alignment import is_within_edit_distance
from feedmirror.llm.components import EDGE_SCHEMA, connected_components
from feedmirror.llm.near_duplicates import (
    SimilarityConfig,
    cluster_near_duplicates,
    remove_near_duplicates,
)
from feedmirror.llm.order_minhash import (
    hash_labelled_kmers,
    sketches,
    hash_word_sequences,
)
from tests.llm.corpus import generate_text, table, words
from tests.support.compare import assert_rows
from tests.support.frames import settings

SEQUENCES = st.lists(st.integers(0, 3), max_size=70)


def _edit_distance(left: list, right: list) -> int:
    offsets = np.arange(len(right) + 1)
    right_array = np.array(right)
    row = offsets
    for item in left:
        row = np.concatenate(
            [[row[0] + 1], np.minimum(row[1:] + 1, row[:-1] + (right_array != item))]
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


def _kmers(sequence: list[str]) -> set:
    counts = Counter(
        tuple(sequence[i : i + 5]) for i in range(max(len(sequence) - 4, 1))
    )
    return {
        hash((kmer, occurrence))
        for kmer, count in counts.items()
        for occurrence in range(count)
    }


def _find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def _cluster_by_brute_force(texts: dict[int, str | None]) -> list[tuple]:
    sequences = {doc_id: (text or "").lower().split() for doc_id, text in texts.items()}
    kmers = {doc_id: _kmers(sequence) for doc_id, sequence in sequences.items()}

    def is_near_duplicate(left: int, right: int) -> bool:
        min_size, max_size = sorted((len(kmers[left]), len(kmers[right])))
        if 5 * min_size < 4 * max_size or 9 * len(kmers[left] & kmers[right]) < 4 * (
            min_size + max_size
        ):
            return False
        return 5 * _edit_distance(sequences[left], sequences[right]) <= max(
            len(sequences[left]), len(sequences[right])
        )

    roots = _find_connected_components(
        texts, (pair for pair in combinations(texts, 2) if is_near_duplicate(*pair))
    )
    cluster_sizes = Counter(roots.values())
    return [
        (doc_id, root, cluster_sizes[root], doc_id == root)
        for doc_id, root in roots.items()
    ]


def _apply_random_edits(rng: random.Random, text: str, edit_count: int) -> str:
    sequence = text.split()
    for _ in range(edit_count):
        index = rng.randrange(len(sequence))
        sequence[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return " ".join(sequence)


@given(SEQUENCES, SEQUENCES, SEQUENCES)
@search(deadline=None, database=None, max_examples=300)
def test_banded_alignment_matches_full_edit_distance(start, middle, end):
    for left, right in ((start, end), (start + middle, middle + end)):
        distance = _edit_distance(left, right)
        arrays = (np.array(left, "<u4"), np.array(right, "<u4"))
        assert is_within_edit_distance(*arrays, distance)
        assert not is_within_edit_distance(*arrays, distance - 1)


def test_sketches_are_sensitive_to_order_and_repetition():
    rng = random.Random(3)
    parts = [generate_text(rng, 100) for _ in range(6)]
    text = " ".join(parts)
    texts = [
        text,
        _apply_random_edits(rng, text, 3),
        " ".join(reversed(parts)),
        " ".join([text] * 4),
    ]
    original, *variants = sketches(
        hash_labelled_kmers(hash_word_sequences(pa.array(texts)), 5), count=200, picks=6
    )
    edited, reordered, repeated = (np.mean(original == variant) for variant in variants)
    assert edited > 0.6 and reordered < 0.02 and repeated < 0.02


def test_sketch_is_independent_of_other_texts_in_batch():
    texts = [
        "a a a a a a a a",
        "",
        "one two",
        generate_text(random.Random(4), 50),
        "a a a a a a a a",
    ]

    def compute_sketches(batch: list[str]) -> list[list[int]]:
        return [
            row.tolist()
            for row in sketches(
                hash_labelled_kmers(hash_word_sequences(pa.array(batch)), 5), 8, 6
            )
        ]

    assert compute_sketches(texts) == [compute_sketches([text])[0] for text in texts]


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(10**12), 900)
    edges = [
        *zip(nodes[:300], nodes[1:301], strict=True),
        *((nodes[301], leaf) for leaf in nodes[302:600]),
    ]
    edges += [tuple(rng.sample(nodes[600:], 2)) for _ in range(150)]
    rng.shuffle(edges)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        roots = connected_components(spark.createDataFrame(edges, EDGE_SCHEMA))
    assert_rows(
        roots,
        [
            (node, root)
            for node, root in _find_connected_components(nodes, edges).items()
            if node != root
        ],
    )


def test_stored_corpus_clusters_match_brute_force(spark, corpus):
    texts = {row["doc_id"]: row["text"] for row in corpus.rows("documents")}
    assert_rows(
        jobs.near_duplicates(spark, corpus.path), _cluster_by_brute_force(texts)
    )


@pytest.mark.parametrize(
    "likeness", [SimilarityConfig(), SimilarityConfig(sketches=8, picks=1)]
)
def test_skewed_buckets_do_not_miss_near_duplicates(spark, likeness):
    rng = random.Random(6)
    original = generate_text(rng, 150)
    passage = generate_text(rng, 120)
    chain = [generate_text(rng, 150)]
    for _ in range(40):
        chain.append(_apply_random_edits(rng, chain[-1], 2))
    shared_prefix_texts = [
        f"{passage} {generate_text(rng, rng.randint(12, 40))}" for _ in range(150)
    ]
    halves = [generate_text(rng, 100), generate_text(rng, 100)]
    texts = [
        *chain,
        *shared_prefix_texts,
        *(f"{text} more" for text in shared_prefix_texts[:30]),
        *[original] * 20,
    ]
    texts += [_apply_random_edits(rng, original, rng.randint(1, 7)) for _ in range(200)]
    texts += [" ".join(halves), " ".join(reversed(halves))]
    rng.shuffle(texts)
    assert_rows(
        cluster_near_duplicates(table(spark, texts), likeness),
        _cluster_by_brute_force(dict(enumerate(texts))),
    )


def test_comparisons_per_text_are_bounded_for_large_groups(spark, monkeypatch):
    rng = random.Random(7)
    comparison_counts = []
    verify_pairs = near_duplicates._verified
    original = generate_text(rng, 200)
    passage = generate_text(rng, 150)
    texts = [_apply_random_edits(rng, original, rng.randint(1, 6)) for _ in range(1500)]
    texts += [f"{passage} {generate_text(rng, 30)}" for _ in range(1500)]

    def count_and_verify_pairs(pairs, *args):
        comparison_counts.append(pairs.select("node", "pivot").distinct().count())
        return verify_pairs(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify_pairs)
    assert (
        cluster_near_duplicates(table(spark, texts))
        .filter("doc_id >= 1500 AND NOT kept")
        .count()
        == 0
    )
    assert sum(comparison_counts) < 40 * len(texts)


def test_handles_edge_case_rows_and_empty_input(odd, empty):
    singletons = [(doc_id, doc_id, 1, True) for doc_id in (4, None, -5, 2**62, 7)]
    blank_cluster = [
        (1, 1, 4, True),
        (2, 1, 4, False),
        (3, 1, 4, False),
        (None, 1, 4, False),
    ]
    assert_rows(
        cluster_near_duplicates(odd),
        [*singletons, *blank_cluster, (4, 4, 2, True), (4, 4, 2, False)],
    )
    assert cluster_near_duplicates(empty).count() == 0


def test_deduplication_keeps_one_unchanged_row_per_cluster(odd):
    deduplicated = remove_near_duplicates(odd)
    assert deduplicated.dtypes == odd.dtypes
    assert_rows(
        deduplicated, odd.filter("doc_id = 1 OR length(text) > 9").distinct().collect()
    )
