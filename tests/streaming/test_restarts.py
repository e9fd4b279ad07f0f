"""Tests for stream restarts, late and duplicate rows, and micro-batch replay."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedmirror.plans import streams, streams_sql
from feedmirror.storage import Workspace, snapshots
from feedmirror.streaming.batches import run_available_now
from feedmirror.streaming.inbox import Inbox
from tests.support.compare import assert_rows
from tests.support.datasets import write_table


def _remove_last_commit(checkpoint_root: Path) -> None:
    """Delete the latest commit log entry to simulate a crash between applying a batch and committing it."""
    last_commit = max(
        checkpoint_root.glob("*/commits/[0-9]*"), key=lambda file: int(file.name)
    )
    for file in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
        file.unlink()


def _run_with_restart(spark, job, table, dataset, tmp_path):
    rows = dataset.rows(table)
    random.Random(1).shuffle(rows)
    for static_table in {"stock_replica", "control_rows"}:
        write_table(
            tmp_path / f"in/{static_table}.parquet",
            static_table,
            dataset.rows(static_table),
        )
    write_table(tmp_path / f"in/{table}.parquet/first.parquet", table, rows[::2])
    job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    _remove_last_commit(tmp_path / "out/progress")
    write_table(tmp_path / f"in/{table}.parquet/late.parquet", table, rows[1::2])
    write_table(tmp_path / f"in/{table}.parquet/empty.parquet", table, [])
    return job(spark, str(tmp_path / "in"), str(tmp_path / "out"))


@pytest.mark.parametrize(
    ("job", "table", "query"),
    [
        (streams.stream_merge_apply, "stock_landing", streams_sql.STREAM_MERGE_APPLY),
        (
            streams.stream_outcome_writeback,
            "task_outcomes",
            streams_sql.STREAM_OUTCOME_WRITEBACK,
        ),
        (streams.stream_run_status, "run_log_lines", streams_sql.STREAM_RUN_STATUS),
    ],
    ids=["replica", "outcomes", "run status"],
)
def test_restarted_stream_matches_batch_query(
    spark, awkward, tmp_path, job, table, query
):
    awkward.assert_equals_sql(
        _run_with_restart(spark, job, table, awkward, tmp_path), query
    )


def test_pages_are_ingested_exactly_once_after_restart(spark, awkward, tmp_path):
    states_df = _run_with_restart(
        spark, streams.stream_land_pages, "response_pages", awkward, tmp_path
    )
    expected = [
        (*key, len(extract.records), extract.saved_token)
        for key, extract in awkward.feeds.extracts.items()
    ]
    assert_rows(states_df.drop("extract_state"), expected)
    landed_df = Workspace(spark, str(tmp_path / "out")).table("streamed_pages").read()
    assert landed_df.count() == len(awkward.feeds.responses)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streams.stream_land_pages, "response_pages"),
        (streams.stream_outcome_writeback, "task_outcomes"),
        (streams.stream_run_status, "run_log_lines"),
    ],
)
def test_stream_starts_with_empty_source_directory(spark, tmp_path, job, table):
    write_table(tmp_path / "control_rows.parquet", "control_rows", [{"entity_id": 1}])
    (tmp_path / f"{table}.parquet").mkdir()
    assert_rows(job(spark, str(tmp_path)), [])


@pytest.mark.parametrize(
    ("after_load", "left", "archived"),
    [("archive", 1, 2), ("delete", 1, 0), ("off", 3, 0)],
)
def test_inbox_cleans_up_source_files_after_batch(
    spark, tmp_path, after_load, left, archived
):
    input_df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", 2), ("c", 3)], "v string, audit_id bigint"
    ).coalesce(1)
    workspace = Workspace(spark, str(tmp_path))
    inbox = Inbox(workspace, input_df.schema)
    for predicate in ("audit_id < 3", "audit_id = 3"):
        inbox.deliver(input_df.filter(predicate))
        run_available_now(inbox.load_into("loaded", after_load, files_per_batch=1))
        _remove_last_commit(tmp_path / "progress")
    assert_rows(workspace.table("loaded").read(), input_df.collect())
    assert len(list(Path(inbox.path).rglob("*.parquet"))) == left
    assert len(list((tmp_path / "loaded_archive").rglob("*.parquet"))) == archived


def test_load_tolerates_cleanup_failure_and_is_idempotent(spark, awkward, tmp_path):
    (tmp_path / "loaded_inspections_archive").write_text(
        "a file where the archive folder should be"
    )
    for _ in range(2):
        loaded_df = streams.stream_archive_after_load(
            spark, awkward.path, str(tmp_path)
        )
        awkward.assert_equals_sql(loaded_df, streams_sql.STREAM_ARCHIVE_AFTER_LOAD)


def test_late_files_for_loaded_runs_are_ingested_exactly_once(spark, awkward, tmp_path):
    rows = awkward.rows("inspection_landing")
    for name, file_rows in (
        ("first", rows[::2]),
        ("late", rows[1::4]),
        ("late", rows[1::2]),
    ):
        write_table(
            tmp_path / f"in/inspection_landing.parquet/{name}.parquet",
            "inspection_landing",
            file_rows,
        )
        loaded_df = streams.stream_archive_after_load(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
    awkward.assert_equals_sql(loaded_df, streams_sql.STREAM_ARCHIVE_AFTER_LOAD)


def test_rejects_modified_single_file_source(spark, awkward, tmp_path):
    rows = awkward.rows("run_log_lines")
    job_args = (spark, str(tmp_path), str(tmp_path / "out"))
    write_table(tmp_path / "run_log_lines.parquet", "run_log_lines", rows[:9])
    streams.stream_run_status(*job_args, batches=1)
    write_table(tmp_path / "run_log_lines.parquet", "run_log_lines", rows)
    with pytest.raises(ValueError, match="has changed since the stream began"):
        streams.stream_run_status(*job_args)


def test_outcomes_update_control_table_and_are_deferred_until_entity_exists(
    spark, tmp_path
):
    job_args = (spark, str(tmp_path), str(tmp_path / "out"))
    workspace = Workspace(spark, str(tmp_path / "out"))
    entities = [
        {"entity_id": entity_id, "source_instance": "A"} for entity_id in (1, 2)
    ]
    success = {"audit_id": 7, "succeeded": True, "delta_url": "streamed"}
    outcomes = [row | success | {"outcome_id": row["entity_id"]} for row in entities]
    write_table(
        tmp_path / "task_outcomes.parquet/all.parquet", "task_outcomes", outcomes
    )
    write_table(tmp_path / "control_rows.parquet", "control_rows", entities[:1])
    assert_rows(streams.stream_outcome_writeback(*job_args), [(1, 7, 0, "streamed", 1)])

    control_table = workspace.table("control_rows")
    control_table.publish(control_table.read().replace("streamed", "of a later run"))
    write_table(tmp_path / "control_rows.parquet", "control_rows", entities)
    assert_rows(
        streams.stream_outcome_writeback(*job_args),
        [(1, 7, 0, "streamed", 1), (2, 7, 0, "streamed", 1)],
    )
    delta_urls_df = (
        workspace.table("control_rows").read().select("entity_id", "source_delta_url")
    )
    assert_rows(delta_urls_df, [(1, "of a later run"), (2, "streamed")])


@pytest.mark.parametrize(
    ("job", "table", "query"),
    [
        (streams.stream_merge_apply, "stock_landing", streams_sql.STREAM_MERGE_APPLY),
        (streams.stream_run_status, "run_log_lines", streams_sql.STREAM_RUN_STATUS),
    ],
    ids=["replica", "run status"],
)
def test_small_batch_writes_incrementally_and_compaction_preserves_results(
    spark, awkward, tmp_path, monkeypatch, job, table, query
):
    rows = awkward.rows(table)
    job_args = (spark, str(tmp_path / "in"), str(tmp_path / "out"))

    def count_stored_rows() -> int:
        return sum(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "out").rglob("*.parquet")
        )

    write_table(
        tmp_path / "in/stock_replica.parquet",
        "stock_replica",
        awkward.rows("stock_replica"),
    )
    for index in range(5):
        write_table(
            tmp_path / f"in/{table}.parquet/{index}.parquet",
            table,
            rows[1 + index :: 5],
        )
    monkeypatch.setattr(snapshots, "FOLDERS_PER_FOLD", 2)
    job(*job_args, batches=99)
    row_count_before = count_stored_rows()
    write_table(tmp_path / f"in/{table}.parquet/last.parquet", table, rows[:1])
    awkward.assert_equals_sql(job(*job_args), query)
    assert count_stored_rows() - row_count_before <= 2
