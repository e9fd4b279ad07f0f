"""Tests for curriculum mixing, checked against iteratively redistributed targets and integrated schedules."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from feedmirror.llm import jobs, jobs_sql
from feedmirror.llm.curriculum import Curriculum, mix, plan_mix
from tests.support.compare import assert_rows
from tests.support.frames import settings

SCHEDULES_SCHEMA = "source string, schedule array<double>"


def _compute_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        remaining_budget, uncapped = (
            1.5 * sum(sizes.values()) - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        shares = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def _assert_meets_targets(plan):
    rows = plan.collect()
    for source, target in _compute_targets(
        {row.source: row.source_size for row in rows}
    ).items():
        group = [row for row in rows if row.source == source]
        assert all(
            row.target == pytest.approx(target)
            and row.taken in (0, row.size, 2 * row.size)
            for row in group
        )
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(row.size for row in group) / 2 + 1e-6
        )


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(11)
    rows = [
        (i, "w " * rng.randint(1, 9), rng.choice(["a", "a", "b", "B", "é", "😀", None]))
        for i in range(4000)
    ]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string")


def test_stored_corpus_mix_meets_source_targets(spark, corpus):
    plan = jobs.source_mix(spark, corpus.path)
    corpus.assert_equals_sql(
        plan.select("doc_id", "size", "source_size"), jobs_sql.SOURCE_SIZES
    )
    _assert_meets_targets(plan)


def test_plan_is_independent_of_partitioning(spark, documents):
    plan = plan_mix(documents, jobs.CURRICULUM)
    _assert_meets_targets(plan)
    expected = plan.collect()
    first_positions = [row.positions[0] for row in expected if row.positions]
    assert first_positions == sorted(first_positions)
    with settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert_rows(plan_mix(documents.repartition(3), jobs.CURRICULUM), expected)


def test_block_too_large_for_one_task_produces_same_mix(spark, documents, monkeypatch):
    duplicates = spark.range(0, 2000, numPartitions=8).selectExpr(
        "7L AS doc_id", "'w w' AS text", "'a' AS source"
    )
    skewed_df = documents.union(duplicates)
    expected = [
        operator(skewed_df, jobs.CURRICULUM).collect() for operator in (plan_mix, mix)
    ]
    monkeypatch.setattr("feedmirror.llm.curriculum._MOST_BLOCK_BYTES", 100_000)
    monkeypatch.delattr("feedmirror.llm.curriculum._summed")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for operator, expected_rows in zip((plan_mix, mix), expected, strict=True):
            assert_rows(operator(skewed_df, jobs.CURRICULUM), expected_rows)


def test_cumulative_word_counts_follow_schedules(spark, documents):
    schedules = {
        "a": [3.0, 0.0, 0.0, 1.0],
        "b": [0.0, 2.0],
        None: [1.0],
        "unknown": [5.0],
    }
    curriculum = Curriculum(
        spark.createDataFrame(list(schedules.items()), SCHEDULES_SCHEMA),
        budget=1.0,
        max_epochs=9,
    )
    sampled = mix(documents, curriculum).collect()
    assert [row.position for row in sampled] == sorted(row.position for row in sampled)
    assert {row.source for row in sampled} == {"a", "b", None}

    steps = (np.arange(10_000) + 0.5) / 10_000
    del schedules["unknown"]
    weights = {
        source: np.interp(steps, np.linspace(0, 1, len(knots)), knots)
        for source, knots in schedules.items()
    }
    words_per_weight = sum(len(row.text) // 2 for row in documents.collect()) / sum(
        map(np.sum, weights.values())
    )
    for source, source_weights in weights.items():
        for cutoff in (0.1, 0.3, 0.5, 0.7, 0.9, 1.0):
            word_count = sum(
                len(row.text) // 2
                for row in sampled
                if row.source == source and row.position <= cutoff
            )
            assert word_count == pytest.approx(
                source_weights[steps <= cutoff].sum() * words_per_weight, abs=5
            )


def test_oversized_budget_is_capped_at_max_epochs(documents):
    plan = plan_mix(documents, Curriculum([[1], [9]], budget=10, max_epochs=3))
    assert plan.filter("taken != 3 * size").count() == 0


@pytest.mark.parametrize("schedule", [[], [-1.0, 3.0], [float("nan")], [1.0, None]])
def test_rejects_invalid_schedules(spark, documents, schedule):
    with pytest.raises(ValueError, match="a schedule needs"):
        plan_mix(
            documents,
            Curriculum(spark.createDataFrame([("a", schedule)], SCHEDULES_SCHEMA)),
        )


def test_handles_edge_case_rows_and_empty_input(odd, empty):
    plan = plan_mix(odd, jobs.CURRICULUM)
    assert plan.count() == odd.count()
    _assert_meets_targets(plan)
    mixed = mix(odd, jobs.CURRICULUM, position_column=None)
    assert mixed.dtypes == odd.dtypes
    assert set(mixed.collect()) <= set(odd.collect())
    planned_counts = Counter(
        row.doc_id for row in plan.collect() for _ in row.positions
    )
    assert Counter(row.doc_id for row in mixed.collect()) == planned_counts
    assert plan_mix(empty, jobs.CURRICULUM).count() == 0
    assert mix(odd.filter("text IS NULL"), jobs.CURRICULUM).count() == 0
