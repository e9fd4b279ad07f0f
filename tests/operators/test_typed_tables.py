"""Tests for writing and profiling per-entity typed tables, covering shuffle behaviour and exact counts."""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedmirror.operators.entity_replicas import EntityReplicas
from feedmirror.operators.typed_tables import (
    profile_typed_tables,
    read_typed_table,
    write_typed_tables,
)
from feedmirror.plans.job_tables import JobTables
from feedmirror.plans.replicas import publish_tables
from feedmirror.storage import SnapshotTable, stage
from tests.support.compare import assert_rows
from tests.support.frames import settings, collect_shuffle_metrics

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
DEFINITIONS_SCHEMA = "entity_id bigint, columns array<string>, edm_types map<string, string>, keys array<string>"
ROWS_SCHEMA = "row_id bigint, entity_id bigint, audit_id bigint, fields array<struct<field_name: string, field_value: string>>"
COUNTS = ("entity_id", "row_count", "null_count", "distinct_values")


@pytest.fixture
def tables(spark, tmp_path):
    return JobTables(spark, str(tmp_path / "given"), str(tmp_path / "stored"))


def _make_replicas(tables, entity_ids, values):
    """Create replicas with a single integer column ``n`` from ``(entity_id, raw_value)`` pairs."""
    definitions = [
        (entity_id, ["n"], {"n": "Edm.Int32"}, []) for entity_id in entity_ids
    ]
    rows = [
        (1, entity_id, 7, raw_value and [("n", raw_value)])
        for entity_id, raw_value in values
    ]
    replicas = EntityReplicas(tables, "replicas")
    replicas.adopt(
        tables.spark.createDataFrame(definitions, DEFINITIONS_SCHEMA),
        tables.spark.createDataFrame(rows, ROWS_SCHEMA),
    )
    return replicas


def _make_catalogue(spark, directory, files):
    for index, (_, values) in enumerate(files):
        pq.write_table(
            pa.table({"v": pa.array(values, None if values else pa.string())}),
            directory / f"{index}.parquet",
        )
    entries = [
        (entity_id, f"{directory.as_uri()}/{index}.parquet")
        for index, (entity_id, _) in enumerate(files)
    ]
    return spark.createDataFrame(entries, "entity_id bigint, file string")


@pytest.mark.parametrize(("changed", "expected"), [({}, 0), (NO_BROADCAST, 1)])
def test_replica_rows_are_shuffled_only_for_definition_join(
    spark, tables, monkeypatch, changed, expected
):
    replicas = _make_replicas(tables, range(5), [(i % 5, str(i)) for i in range(500)])
    monkeypatch.setattr(SnapshotTable, "publish", lambda _, files_df: files_df)
    with settings(spark, changed):
        shuffles = collect_shuffle_metrics(publish_tables(tables, replicas))
    assert sum(shuffle.rows_written >= 500 for shuffle in shuffles) == expected


@pytest.mark.parametrize("changed", [{}, NO_BROADCAST])
def test_publishes_edge_case_rows_and_empty_replicas(spark, tables, changed):
    values = [
        (1, "7"),
        (1, "7"),
        (1, "007"),
        (1, None),
        (1, "x"),
        (None, "1"),
        (9, "1"),
    ]
    replicas = _make_replicas(tables, [1, 2], values)
    with settings(spark, changed):
        catalogue_df = publish_tables(tables, replicas)
    assert_rows(read_typed_table(catalogue_df, 1), [(7, 7)] * 3 + [(None, 7)] * 2)
    assert_rows(
        profile_typed_tables(catalogue_df).filter("ordinal = 1").select(*COUNTS),
        [(1, 5, 2, 1), (2, 0, 0, 0)],
    )


def test_replaced_rows_are_not_published(tables):
    replicas = _make_replicas(tables, [1, 2], [(1, "1"), (2, "2"), (2, "3")])
    replicas.table.land(
        replicas.of_entity(2).filter("fields.n = '3'"),
        replicas.definitions().filter("entity_id = 2"),
    )
    catalogue_df = publish_tables(tables, replicas)
    assert_rows(read_typed_table(catalogue_df, 1), [(1, 7)])
    assert_rows(read_typed_table(catalogue_df, 2), [(3, 7)])


def test_no_rows_are_lost_when_one_task_reads_an_entity_from_multiple_files(
    spark, tables
):
    replicas = _make_replicas(tables, [0, 1], [(i % 2, str(i)) for i in range(60)])
    replicas.table.land(
        replicas.table.read().drop("source_file").repartition(3), replicas.definitions()
    )
    with settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        try:
            catalogue_df = publish_tables(tables, replicas)
        finally:
            spark.conf.unset("spark.sql.files.minPartitionNum")
    assert (
        catalogue_df.filter("entity_id = 0 AND file LIKE '%/part-00000%'")
        .distinct()
        .count()
        == 3
    )
    assert_rows(read_typed_table(catalogue_df, 0), [(i, 7) for i in range(0, 60, 2)])


def test_skewed_entity_is_written_by_multiple_tasks(spark, tables):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    replicas = _make_replicas(
        tables, [1, 2], [(2, "1"), *((1, str(i % 1000)) for i in range(4000))]
    )
    replicas.table.land(
        replicas.table.read().drop("source_file").repartition(4), replicas.definitions()
    )
    with settings(spark, NO_BROADCAST | small_partition_conf):
        catalogue_df = stage(
            write_typed_tables(
                replicas.table, replicas.definitions(), tables.path("tables")
            )
        )
    assert catalogue_df.filter("entity_id = 1").count() > 1
    counts_df = profile_typed_tables(catalogue_df).filter("ordinal = 1").select(*COUNTS)
    assert_rows(counts_df, [(1, 4000, 0, 1000), (2, 1, 0, 1)])


def test_profiling_small_table_does_not_shuffle_values(spark, tmp_path):
    profile_df = profile_typed_tables(
        _make_catalogue(spark, tmp_path, [(1, list(range(1000)))])
    )
    assert (
        max(shuffle.rows_written for shuffle in collect_shuffle_metrics(profile_df))
        == 1
    )
    assert_rows(profile_df.select(*COUNTS), [(1, 1000, 0, 1000)])


def test_counts_are_exact_across_files_and_batches(spark, tmp_path):
    doubles = [0.0, -0.0, math.nan, math.nan, None]
    strings = ["", "a", "A", "a", None]
    files = [
        (1, doubles),
        (2, doubles),
        (2, doubles),
        (3, strings),
        (4, strings),
        (4, ["a", "b"]),
        (4, []),
        (5, []),
    ]
    files.append((6, [i % 100 for i in range(70_000)]))
    expected = [
        (1, 5, 1, 2),
        (2, 10, 2, 2),
        (3, 5, 1, 3),
        (4, 7, 1, 4),
        (5, 0, 0, 0),
        (6, 70_000, 0, 100),
    ]
    assert_rows(
        profile_typed_tables(_make_catalogue(spark, tmp_path, files)).select(*COUNTS),
        expected,
    )
