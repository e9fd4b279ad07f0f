"""Test merge semantics, invariants, and consistency across join strategies."""

from __future__ import annotations

import random
from dataclasses import replace
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from feedmirror.operators import pairing
from feedmirror.operators.merge import (
    MergeRules,
    get_latest_changes,
    merge,
    merge_runs_in_order,
    merge_pending_runs,
)
from feedmirror.storage import SnapshotTable, checkpointed
from feedmirror.storage.files import StoragePath
from tests.support.compare import assert_rows
from tests.support.frames import get_final_plan, settings, collect_shuffle_metrics
from tests.support.merge_model import merge_stock

RULES = MergeRules(keys=["k"], order_by=["counter"], change_column="mode")
STOCK_RULES = MergeRules(keys=["material_no", "plant"], tie_breakers=["row_id"])
STORED_SCHEMA = "material_no string, plant string, row_id bigint, steward string"
LANDED_SCHEMA = "material_no string, plant string, row_id bigint, audit_id bigint, odq_changemode string, odq_entitycntr int"


@pytest.fixture
def replica(spark):
    rows = [
        (1, "a", 10),
        (1, "a2", 10),
        (2, "b", 10),
        (3, "c", 10),
        (None, "n", 10),
        (5, "e", 10),
    ]
    return spark.createDataFrame(rows, "k int, v string, local int")


@pytest.fixture
def changes(spark):
    rows = [
        *[(1, "A", "U", 999, 1), (1, "A9", None, 1000, 1)],
        *[(2, "B", "D", 1000, 2), (2, "B0", "U", 1000, 1)],
        *[(3, "C", "D", 999, 1), (3, "C2", "U", 1000, 1)],
        *[(None, "N1", None, 1000, 1), (None, "N2", None, 1000, 2)],
        (7, "G", "D", 1000, 1),
        *[(8, "H", None, 1000, None), (8, "H1", "U", 1000, 9)],
    ]
    return spark.createDataFrame(
        rows, "k int, v string, mode string, audit_id bigint, counter int"
    )


EXPECTED_MERGED_ROWS = [
    (1, "A9", 10),
    (1, "A9", 10),
    (3, "C2", 10),
    (5, "e", 10),
    (8, "H", None),
]
EXPECTED_MERGED_ROWS += [(None, "N2", None), (None, "n", 10)]


def test_merge_applies_upserts_and_deletes(replica, changes):
    assert_rows(merge(replica, changes, RULES), EXPECTED_MERGED_ROWS)


def test_empty_changes_leave_replica_unchanged(replica, changes):
    assert_rows(merge(replica, changes.limit(0), RULES), replica.collect())


def test_merge_is_idempotent_except_for_null_keys(replica, changes):
    assert_rows(
        merge(merge(replica, changes, RULES), changes, RULES),
        [*EXPECTED_MERGED_ROWS, (None, "N2", None)],
    )


def test_get_latest_changes_is_idempotent(changes):
    latest_changes = get_latest_changes(changes, RULES)
    assert_rows(get_latest_changes(latest_changes, RULES), latest_changes.collect())


def test_join_keys_match_by_value_across_types(replica, changes):
    string_key_changes = changes.withColumn("k", F.concat(F.lit(" 00"), "k"))
    assert_rows(
        merge(
            replica, string_key_changes, replace(RULES, edm_types={"k": "Edm.Int64"})
        ),
        EXPECTED_MERGED_ROWS,
    )


def test_supports_special_characters_in_column_names(replica, changes):
    renames = {"k": "Order No.", "v": "a.`b"}
    rules = replace(RULES, keys=["Order No."])
    assert_rows(
        merge(
            replica.withColumnsRenamed(renames),
            changes.withColumnsRenamed(renames),
            rules,
        ),
        EXPECTED_MERGED_ROWS,
    )


def test_keep_newer_by_compares_versions_per_stored_row(spark, changes):
    rows = [
        (1, "newer", 1001, 0),
        (1, "same", 1000, 1),
        (2, "open", 1000, None),
        (2, "older", 1000, 1),
    ]
    stored = spark.createDataFrame(
        rows, "k int, v string, audit_id bigint, counter int"
    )
    merged = merge(
        stored, changes.filter("k < 3"), replace(RULES, keep_newer_by=RULES.version)
    )
    assert_rows(merged.select("k", "v"), [(1, "newer"), (1, "A9"), (2, "open")])


@pytest.mark.parametrize("column", ["k", "audit_id", "counter", "mode"])
def test_missing_required_column_raises(replica, changes, column):
    with pytest.raises(ValueError, match=f"landed changes: {column}"):
        merge(replica, changes.drop(column), RULES)


def test_rules_reject_empty_keys_and_string_order_by():
    with pytest.raises(ValueError, match="business key"):
        MergeRules(keys=[])
    with pytest.raises(TypeError):
        MergeRules(keys=["k"], order_by="counter DESC")


def _generate_skewed_stock(stored_count, landed_count):
    """Generate stored and landed rows where a third of each side shares one hot key and some keys contain a null."""
    rng = random.Random(stored_count + landed_count)

    def make_row(row_id):
        key = (
            ("hot", "P")
            if row_id % 3 == 0
            else (str(rng.randrange(25)), rng.choice(["P", "P", None]))
        )
        return {"material_no": key[0], "plant": key[1], "row_id": row_id}

    def make_cdc_metadata():
        choices = {
            "audit_id": range(5),
            "odq_changemode": "DUU",
            "odq_entitycntr": [1, 2, None],
        }
        return {name: rng.choice(values) for name, values in choices.items()}

    stored = [make_row(-i) | {"steward": f"s{i}"} for i in range(stored_count)]
    return stored, [make_row(i) | make_cdc_metadata() for i in range(landed_count)]


def _to_stored_tuples(rows):
    return list(map(itemgetter("material_no", "plant", "row_id", "steward"), rows))


def _merge_runs_sequentially(stored, landed):
    for _, run_rows in groupby(
        sorted(landed, key=itemgetter("audit_id")), itemgetter("audit_id")
    ):
        stored, _ = merge_stock(stored, list(run_rows))
    return _to_stored_tuples(stored)


@pytest.fixture
def low_thresholds(monkeypatch):
    monkeypatch.setattr(pairing, "LARGE_TABLE_ROWS", 100)
    monkeypatch.setattr(pairing, "HOT_KEY_ROWS", 20)


@pytest.mark.parametrize(
    ("landed_rows", "goes_around"), [(40, True), (41, True), (400, False)]
)
def test_large_replica_join_strategies_match_reference(
    spark, low_thresholds, landed_rows, goes_around
):
    stored, landed = _generate_skewed_stock(2400, landed_rows)
    tables = spark.createDataFrame(stored, STORED_SCHEMA), spark.createDataFrame(
        landed, LANDED_SCHEMA
    )
    merged = merge(*tables, STOCK_RULES)
    plan = get_final_plan(merged)
    assert "_salt" in plan and ("LeftAnti" in plan) == goes_around
    assert_rows(merged, _to_stored_tuples(merge_stock(stored, landed)[0]))
    assert_rows(
        merge_runs_in_order(*tables, STOCK_RULES),
        _merge_runs_sequentially(stored, landed),
    )


@pytest.mark.parametrize("key", [1, None])
def test_duplicate_stored_rows_are_spread_across_partitions(
    spark, low_thresholds, changes, key
):
    duplicates = spark.range(6400, numPartitions=32).select(
        F.lit(key).cast("int").alias("k"), F.lit("x").alias("v")
    )
    duplicates = checkpointed(duplicates)
    many_changes = changes.withColumn(
        "counter", F.explode(F.sequence(F.lit(1), F.lit(100)))
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_ids = merge(duplicates, many_changes, RULES).select(
            F.spark_partition_id().alias("task")
        )
        assert (
            max(
                row_count
                for _, row_count in partition_ids.groupBy("task").count().collect()
            )
            < 6400 / 3
        )


def test_ordered_merge_shuffles_values_once_per_key_per_task(spark, replica):
    columns = (
        "int(id % 10) AS k",
        "string(id) AS v",
        "if(id % 7 = 0, 'D', 'U') AS mode",
        "id div 100 AS audit_id",
    )
    changes = spark.range(600, numPartitions=2).selectExpr(
        *columns, "int(id) AS counter"
    )
    shuffle_metrics = collect_shuffle_metrics(
        merge_runs_in_order(replica, changes, RULES)
    )
    assert (
        sum(
            shuffle.rows_written
            for shuffle in shuffle_metrics
            if "v:string,mode:string" in shuffle.schema
        )
        == 10 * 2
    )
    assert max(shuffle.rows_written for shuffle in shuffle_metrics) <= 10 * 6
    assert (
        max(
            shuffle.rows_written
            for shuffle in collect_shuffle_metrics(
                merge_runs_in_order(replica, changes, RULES, 5)
            )
        )
        <= 10 * 5
    )


@pytest.mark.parametrize(
    ("modes", "expected"),
    [("DU", [(1, "1", None)]), ("UU", [(1, "1", 10)] * 800), ("DUD", []), ("UD", [])],
)
def test_ordered_merge_salts_hot_key(spark, low_thresholds, changes, modes, expected):
    duplicates = spark.range(800, numPartitions=8).selectExpr(
        "1 AS k", "'x' AS v", "10 AS local"
    )
    landed = spark.createDataFrame(
        [(1, str(run_id), mode, run_id, 1) for run_id, mode in enumerate(modes)] * 50,
        changes.schema,
    )
    merged = merge_runs_in_order(checkpointed(duplicates), landed, RULES)
    assert_rows(merged, expected)
    assert "_salt" in get_final_plan(merged)


@pytest.mark.parametrize("names", [{}, {"k": "Order No.", "v": "a.`b"}])
def test_ordered_merge_handles_edge_case_rows(spark, replica, changes, names):
    rows = [
        *[
            (1, "x", "D", 1, 1),
            (1, "x", "U", 2, 1),
            (1, "x", "D", 3, 1),
            *[(1, "back", None, 4, 1)] * 2,
        ],
        *[(2, "outranked", "D", 1, 9), (2, "x", "U", 1, None), (2, None, "d", 2, 1)],
        *[(3, "x", "D", 1, 1), (3, "x", "U", 2, 1), (3, "x", "D", 3, 1)],
        *[
            (None, "x", "U", 1, 1),
            (None, "N1", "U", 1, 2),
            (None, "x", "D", 2, 1),
            (None, "N3", "", 3, 1),
        ],
        *[(5, "no run", "U", None, 1), (7, "x", "D", 1, 1), (7, "", "U", 2, 1)],
    ]
    expected = [(1, "back", None), (2, None, 10), (5, "e", 10), (7, "", None)]
    expected += [(None, "n", 10), (None, "N1", None), (None, "N3", None)]
    stored = replica.withColumnsRenamed(names)
    landed = spark.createDataFrame(rows, changes.schema)
    landed = landed.withColumnsRenamed(names)
    rules = replace(RULES, keys=[names.get("k", "k")])
    assert_rows(merge_runs_in_order(stored, landed, rules), expected)
    assert_rows(merge_runs_in_order(stored, landed.limit(0), rules), replica.collect())


@pytest.mark.parametrize(
    ("runs_per_commit", "stop_after", "commits"), [(1, 2, 5), (2, 3, 3), (8, 0, 1)]
)
def test_resumed_merge_matches_uninterrupted_merge(
    spark, tmp_path, runs_per_commit, stop_after, commits
):
    stored, landed = _generate_skewed_stock(30, 150)
    inputs = (
        spark.createDataFrame(landed, LANDED_SCHEMA),
        STOCK_RULES,
        spark.createDataFrame(stored, STORED_SCHEMA),
        runs_per_commit,
    )
    for max_runs in (stop_after, None, None):
        result = merge_pending_runs(
            SnapshotTable(spark, str(tmp_path)), *inputs, max_runs
        )
    assert_rows(result, _merge_runs_sequentially(stored, landed))
    assert SnapshotTable(spark, str(tmp_path)).version == commits


def test_failure_between_write_and_commit_does_not_apply_runs_twice(
    spark, tmp_path, monkeypatch
):
    stored, landed = _generate_skewed_stock(30, 150)
    inputs = (
        spark.createDataFrame(landed, LANDED_SCHEMA),
        STOCK_RULES,
        spark.createDataFrame(stored, STORED_SCHEMA),
    )

    def fail_commit(*_):
        raise OSError("stopped")

    merge_pending_runs(SnapshotTable(spark, str(tmp_path)), *inputs, max_runs=1)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(StoragePath, "create_once", fail_commit)
        merge_pending_runs(SnapshotTable(spark, str(tmp_path)), *inputs)
    assert [
        run_id
        for run_id, _ in SnapshotTable(spark, str(tmp_path)).progress["merged_runs"]
    ] == [0]
    assert_rows(
        merge_pending_runs(SnapshotTable(spark, str(tmp_path)), *inputs),
        _merge_runs_sequentially(stored, landed),
    )


def test_late_arriving_run_is_merged(spark, tmp_path):
    stored, landed = _generate_skewed_stock(30, 150)
    on_time_rows, late_rows = (
        [row for row in landed if (row["audit_id"] == 2) == is_late]
        for is_late in (False, True)
    )
    for available_rows in (on_time_rows, landed):
        inputs = (
            spark.createDataFrame(available_rows, LANDED_SCHEMA),
            STOCK_RULES,
            spark.createDataFrame(stored, STORED_SCHEMA),
        )
        result = merge_pending_runs(SnapshotTable(spark, str(tmp_path)), *inputs)
    on_time_snapshot = [
        dict(zip(result.columns, row, strict=True))
        for row in _merge_runs_sequentially(stored, on_time_rows)
    ]
    assert_rows(result, _merge_runs_sequentially(on_time_snapshot, late_rows))
    assert [
        run_id
        for run_id, _ in SnapshotTable(spark, str(tmp_path)).progress["merged_runs"]
    ] == [0, 1, 3, 4, 2]


def test_merged_runs_reject_late_rows_and_tolerate_archived_rows(spark, tmp_path):
    stored, landed = _generate_skewed_stock(30, 150)

    def merge_runs(available_rows):
        inputs = (
            spark.createDataFrame(available_rows, LANDED_SCHEMA),
            STOCK_RULES,
            spark.createDataFrame(stored, STORED_SCHEMA),
        )
        merge_pending_runs(SnapshotTable(spark, str(tmp_path)), *inputs)

    merge_runs(landed[:-1])
    merge_runs(landed[:50])
    with pytest.raises(
        ValueError, match=rf"runs \[{landed[-1]['audit_id']}\] have gained rows"
    ):
        merge_runs(landed)
    assert SnapshotTable(spark, str(tmp_path)).version == 1
