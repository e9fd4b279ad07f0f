"""Tests for append compaction, schema drift and storage reclamation."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from feedmirror.plans import retention
from feedmirror.storage import ConcurrentUpdateError, Workspace, snapshots
from feedmirror.storage.retention import vacuum
from tests.support.compare import assert_rows


def test_compaction_merges_directories_and_preserves_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "FOLDERS_PER_FOLD", 3)
    table = Workspace(spark, str(tmp_path)).table("t")
    for i in range(10):
        assert_rows(table.append(spark.range(i, i + 1, numPartitions=1)), [(i,)])
    assert len(table.folders) == 2
    assert_rows(table.read(), [(i,) for i in range(10)])


def test_batches_with_schema_drift_are_read_as_one_table(spark, tmp_path):
    landing = Workspace(spark, str(tmp_path)).landing("landing", ["run"])
    landing.land(spark.sql("SELECT 1 AS run, 'a' AS old, 'b' AS stray"))
    landing.land(spark.sql("SELECT 'c' AS new, 2 AS run"))
    landed_df = landing.read(StructType.fromDDL("run int, old string, new string"))
    assert_rows(landed_df.drop("source_file"), [(1, "a", None), (2, None, "c")])


def test_reclaim_storage_retains_only_latest_run_and_archive(spark, data):
    run_row_counts = Counter(row["audit_id"] for row in data.rows("inspection_landing"))
    expected_latest = [
        (area, *latest_run)
        for area in ("landing", "replica")
        for latest_run in sorted(run_row_counts.items())[-1:]
    ]
    assert_rows(
        retention.reclaim_storage(spark, data.path),
        [*expected_latest, *(("archive", *run) for run in run_row_counts.items())],
    )


def test_vacuum_defaults_to_dry_run_and_removes_only_own_finished_writes(
    spark, tmp_path
):
    previous_table = Workspace(spark, str(tmp_path)).table("t")
    previous_table.publish(spark.range(1))
    workspace = Workspace(spark, str(tmp_path))
    table = workspace.table("t")
    stale_table = workspace.table("t")
    table.publish(spark.range(2))
    table.publish(spark.range(3))
    with pytest.raises(ConcurrentUpdateError):
        stale_table.publish(spark.range(4))

    with workspace.new_folders.writing(f"{table.path}/data/") as dir_name:
        spark.range(5).write.parquet(in_progress_dir := f"{table.path}/data/{dir_name}")
        candidates = vacuum(workspace).collect()
        assert len(candidates) == 4 and all(
            row.size_bytes and Path(row.folder).exists() for row in candidates
        )
        assert [row.folder for row in candidates if row.may_be_in_progress] == [
            in_progress_dir
        ]
        assert vacuum(workspace, remove=True).filter("removed").count() == 2
        assert vacuum(workspace, remove=True).filter("removed").count() == 0
    assert set(map(str, (tmp_path / "t/data").iterdir())) == {
        *previous_table.folders,
        *table.folders,
        in_progress_dir,
    }
    assert_rows(
        retention.unused_storage(spark, "", str(tmp_path)).select(
            "folder", "may_be_in_progress"
        ),
        [(*previous_table.folders, False), (in_progress_dir, True)],
    )
