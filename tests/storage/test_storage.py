"""Tests for atomic table commits, landing directories and scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from feedmirror.session import run_concurrently
from feedmirror.storage import (
    ConcurrentUpdateError,
    SnapshotTable,
    Workspace,
    checkpointed,
    stage,
)
from feedmirror.storage.scratch import get_checkpoint_dir
from tests.support.compare import assert_rows
from tests.support.frames import settings


def test_table_opens_at_latest_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        SnapshotTable(spark, str(tmp_path)).read()
    first_snapshot_df = SnapshotTable(spark, str(tmp_path)).publish(
        spark.range(1, numPartitions=1), origin="test"
    )
    for version in range(2, 7):
        SnapshotTable(spark, str(tmp_path)).publish(
            spark.range(version, numPartitions=1), last_run=version
        )
        assert SnapshotTable(spark, str(tmp_path)).progress == {
            "origin": "test",
            "last_run": version,
        }
    assert (
        first_snapshot_df.count(),
        SnapshotTable(spark, str(tmp_path)).read().count(),
    ) == (1, 6)


def test_append_returns_only_new_rows(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.append(spark.range(1))
    assert_rows(table.append(spark.range(5, 6)), [(5,)])
    assert_rows(table.read(), [(0,), (5,)])


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path)).publish(spark.range(1))
    failing_df = spark.range(4, numPartitions=1).selectExpr(
        "if(id < 3, id, raise_error('broken row')) AS id"
    )
    with pytest.raises(Exception, match="broken row"):
        SnapshotTable(spark, str(tmp_path)).publish(failing_df)
    assert_rows(SnapshotTable(spark, str(tmp_path)).read(), [(0,)])


def test_only_first_concurrent_writer_commits(spark, tmp_path):
    first_writer = SnapshotTable(spark, str(tmp_path))
    second_writer = SnapshotTable(spark, str(tmp_path))
    first_writer.publish(spark.range(1))
    with pytest.raises(ConcurrentUpdateError):
        second_writer.publish(spark.range(2))
    assert_rows(SnapshotTable(spark, str(tmp_path)).read(), [(0,)])


@pytest.mark.parametrize("folder_per_unit", [True, False])
def test_reloading_a_run_overwrites_only_that_run(spark, tmp_path, folder_per_unit):
    landing = Workspace(spark, str(tmp_path)).landing(
        "with space", ["audit_id"], folder_per_unit
    )
    evolved_df = spark.createDataFrame(
        [(2, "new", "x")], "audit_id bigint, v string, extra string"
    )
    assert_rows(landing.read(evolved_df.schema), [])
    landing.land(
        spark.createDataFrame(
            [(1, "a"), (1, "a"), (2, "old"), (3, "gone")], "audit_id bigint, v string"
        )
    )
    landing.land(evolved_df)
    landing.land(evolved_df.limit(0))
    landing.release(spark.createDataFrame([(3,)], "audit_id bigint"))
    landed_df = landing.read(evolved_df.schema)
    assert_rows(
        landed_df.drop("source_file"), [(1, "a", None), (1, "a", None), (2, "new", "x")]
    )
    assert all(
        row.source_file.endswith(".snappy.parquet") for row in landed_df.collect()
    )
    assert_rows(landing.contents().select("audit_id", "row_count"), [(1, 2), (2, 1)])


@pytest.mark.parametrize("cut", [checkpointed, stage])
def test_lineage_truncation_writes_to_checkpoint_dir(spark, cut):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("part-*"))
    materialized_df = cut(spark.range(3).select(F.current_timestamp()))
    assert set(checkpoint_dir.rglob("part-*")) - files_before
    assert (
        materialized_df.select("*").collect() == materialized_df.select("*").collect()
    )


@pytest.mark.parametrize("cut", [checkpointed, stage])
def test_checkpoint_dir_change_takes_effect(spark, tmp_path, cut):
    allow_core_conf_changes = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"
    }
    with settings(spark, allow_core_conf_changes), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        assert cut(spark.range(3)).count() == 3
    assert list(tmp_path.rglob("part-*"))


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_concurrent_steps_all_finish_before_an_error_is_raised(spark):
    results = []
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(2).count())
        )
    assert results == [2]
