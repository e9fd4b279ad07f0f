"""Tests for the tables that jobs persist in their output directory, and for rerunning jobs against that state."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from feedmirror.operators.entity_replicas import EntityReplicas
from feedmirror.plans import (
    control,
    fetching,
    housekeeping,
    merging,
    profiling,
    replication,
    run_logs,
)
from feedmirror.sources.tables import read_table
from feedmirror.storage import Workspace
from tests.support.compare import assert_rows
from tests.support.datasets import write_table, write_tables
from tests.support.frames import get_final_plan
from tests.support.value_model import trim


@pytest.fixture
def place(spark, awkward, tmp_path):
    return spark, awkward.path, str(tmp_path / "out")


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "out"))


def test_claim_updates_only_claimed_rows_and_second_claim_is_empty(
    place, workspace, awkward
):
    claimed = {
        row.entity_id: row.asDict()
        for row in control.claim_tasks(*place).drop("run_position").collect()
    }
    assert claimed and control.claim_tasks(*place).isEmpty()
    expected = [
        tuple((row | claimed.get(row["entity_id"], {})).values())
        for row in awkward.rows("control_rows")
    ]
    assert_rows(workspace.table("control_rows").read(), expected)
    assert workspace.table("claimed_tasks").read().filter(
        "audit_id IS NOT NULL"
    ).count() == len(claimed)


def test_new_runs_continue_audit_id_sequence(place, workspace, awkward):
    instances = awkward.sql(
        """SELECT DISTINCT source_instance FROM control_rows
           WHERE status_id IN (1, 5) AND running_status = 0 AND source_instance IS NOT NULL ORDER BY 1"""
    ).fetchall()
    existing_runs = awkward.by_id("job_runs", "audit_id")
    new_runs = fetching.open_runs(*place)
    expected = [
        (audit_id, instance)
        for audit_id, (instance,) in enumerate(instances, max(existing_runs) + 1)
    ]
    assert_rows(new_runs.select("audit_id", "source_instance"), expected)
    assert new_runs.select("run_guid").distinct().count() == len(instances)
    assert workspace.table("job_runs").read().exceptAll(new_runs).count() == len(
        existing_runs
    )


def test_control_sync_is_idempotent(place, workspace):
    first_result = control.control_sync(*place).collect()
    assert_rows(control.control_sync(*place), first_result)
    totals = workspace.table("sync_totals").read().collect()
    assert totals and all(row.total == row.synced + row.failed for row in totals)


def test_rejected_unmatched_and_corrupt_rows_are_reported(place, workspace, awkward):
    tasks = control.control_to_tasks(*place)
    assert tasks.count() + workspace.table(
        "rejected_control_rows"
    ).read().count() == len(awkward.rows("control_rows"))

    control.outcome_writeback(*place)
    keys = {
        (row["entity_id"], trim(row["source_instance"]))
        for row in awkward.rows("control_rows")
    }
    unmatched = [
        o
        for o in awkward.rows("task_outcomes")
        if (o["entity_id"], trim(o["source_instance"])) not in keys
    ]
    assert_rows(
        workspace.table("unmatched_outcomes").read().select("outcome_id"),
        {(o["outcome_id"],) for o in unmatched},
    )

    corrupt = (
        run_logs.runlog_scan(*place)
        .filter("entry_id IS NULL")
        .select("audit_id", "line_no", "corrupt_line")
    )
    assert_rows(workspace.table("quarantined_log_lines").read(), corrupt.collect())


def test_version_guarded_merge_is_idempotent(place, workspace, awkward):
    first_result = merging.merge_version_guard(*place).collect()
    assert_rows(merging.merge_version_guard(*place), first_result)
    null_keys = awkward.sql(
        "SELECT row_id FROM stock_landing WHERE material_no IS NULL OR plant IS NULL"
    )
    assert_rows(
        workspace.table("null_key_changes").read().select("row_id"),
        null_keys.fetchall(),
    )


def test_merge_rejects_files_missing_change_mode_column(spark, awkward, tmp_path):
    landed = pq.read_table(awkward.folder / "stock_landing.parquet")
    pq.write_table(
        landed.drop_columns("odq_changemode"), tmp_path / "stock_landing.parquet"
    )
    with pytest.raises(ValueError, match="odq_changemode"):
        merging.merge_apply(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "column", ["plant", "odq_entitycntr", "odq_changemode", "audit_id"]
)
def test_merge_validates_required_columns_in_every_file(
    spark, awkward, tmp_path, column
):
    landed = pq.read_table(awkward.folder / "stock_landing.parquet")
    (tmp_path / "stock_landing.parquet").mkdir()
    for name, rows in {
        "a": landed,
        "b": landed,
        "c": landed.drop_columns(column),
    }.items():
        pq.write_table(rows, tmp_path / f"stock_landing.parquet/{name}.parquet")
    with pytest.raises(ValueError, match=rf"c\.parquet: {column}$"):
        merging.merge_apply(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_offset_feed_replication_is_idempotent(place):
    first_result = replication.replicate_offset_feed(*place).collect()
    assert any(row.line_no is None for row in first_result)
    assert_rows(replication.replicate_offset_feed(*place), first_result)


@pytest.mark.parametrize("sync", [control.control_sync, control.sync_all_settings])
def test_sync_preserves_schema_and_does_not_persist_report_columns(
    spark, place, workspace, tmp_path, sync
):
    assert sync(*place).filter("synced_from IS NOT NULL").count()
    assert (
        workspace.table("control_rows").read().dtypes
        == read_table(spark, place[1], "control_rows").dtypes
    )
    write_table(tmp_path / "task_files.parquet", "task_files", [])
    assert (
        not sync(spark, str(tmp_path), place[2])
        .filter("synced_from IS NOT NULL")
        .count()
    )


def test_distinct_key_counts_include_late_arriving_rows(spark, awkward, tmp_path):
    rows = awkward.rows("stock_landing")
    job_args = (spark, str(tmp_path), str(tmp_path / "out"))
    for name, batch in (
        ("first", rows[:99]),
        ("late", rows[99:150]),
        ("late", rows[99:]),
    ):
        write_table(
            tmp_path / f"stock_landing.parquet/{name}.parquet", "stock_landing", batch
        )
        profiling.distinct_keys_by_run_approx(*job_args)
    (tmp_path / "stock_landing.parquet/first.parquet").unlink()
    single_batch_counts = profiling.distinct_keys_by_run_approx(spark, awkward.path)
    assert_rows(
        profiling.distinct_keys_by_run_approx(*job_args), single_batch_counts.collect()
    )


def test_delta_feed_saves_tokens_and_reports_failed_extracts(place, workspace, awkward):
    replication.replicate_delta_feed(*place)
    expected_tokens, failed_keys = [], []
    for row in awkward.rows("control_rows"):
        extracts = (
            awkward.feeds.by_entity.get(row["entity_id"], [])
            if trim(row["source_entity"]) == "STOCK"
            else []
        )
        saved_tokens = [
            row["source_delta_url"],
            *(extract.saved_token for extract in extracts if extract.saved_token),
        ]
        expected_tokens.append((row["entity_id"], saved_tokens[-1]))
        failed_keys += [extract.key for extract in extracts if extract.failed]
    assert_rows(
        workspace.table("control_rows").read().select("entity_id", "source_delta_url"),
        expected_tokens,
    )
    assert_rows(
        workspace.table("stock_failed_extracts").read().select("audit_id", "entity_id"),
        failed_keys,
    )


def test_form_feed_preserves_rows_of_entities_without_new_data(
    place, awkward, tmp_path
):
    loaded = replication.replicate_form_feed(*place).collect()
    write_table(
        tmp_path / "control_rows.parquet", "control_rows", awkward.rows("control_rows")
    )
    entity_pages = [
        row
        for row in awkward.rows("response_pages")
        if row["entity_id"] == loaded[0].entity_id
    ]
    write_table(tmp_path / "response_pages.parquet", "response_pages", entity_pages)
    assert_rows(
        replication.replicate_form_feed(place[0], str(tmp_path), place[2]), loaded
    )


def test_single_entity_read_scans_one_file_with_filter_pushdown(place, workspace):
    fields = replication.replicate_all_entities(*place)
    entity_id, field_count = fields.groupBy("entity_id").count().first()
    df = EntityReplicas(workspace, "text_replicas").of_entity(entity_id)
    assert sum(len(row.fields) for row in df.collect()) == field_count
    assert len(
        df.inputFiles()
    ) == 1 and "PushedFilters: [IsNotNull(entity_id), EqualTo(" in get_final_plan(df)


def test_landing_rerun_does_not_duplicate_extracts(spark, place, workspace, awkward):
    replication.land_and_stamp(*place)
    landed = replication.land_and_stamp(*place)
    folder = workspace.landing("landing", ["audit_id", "entity_id"])
    assert folder.read().count() == landed.count()
    key = landed.select("audit_id", "entity_id").first()
    extract_df = folder.read(only=spark.createDataFrame([key]))
    assert_rows(
        extract_df.select("fields"),
        [(record.fields,) for record in awkward.feeds.extracts[key].records],
    )


def test_archiving_copies_files_before_deleting_sources(place, workspace, awkward):
    before = {
        row["blob_path"]: row["size_bytes"] for row in awkward.rows("stored_blobs")
    }
    moves = sorted(
        row
        for row in housekeeping.archive_landed_files(*place).collect()
        if row.outcome != "missing"
    )
    deleted_paths = {move.source_path for move in moves if move.source_deleted}
    after = {path: size for path, size in before.items() if path not in deleted_paths}
    after |= {move.archive_path: before[move.source_path] for move in moves}
    assert moves
    assert_rows(
        workspace.table("stored_blobs").read().select("blob_path", "size_bytes"),
        after.items(),
    )


def test_clearing_landing_folders_is_idempotent(place, workspace, awkward):
    prefixes = tuple(
        f"raw/{row.source_instance}/"
        for row in housekeeping.clear_landing_folders(*place).collect()
    )
    expected = [
        tuple(row.values())
        for row in awkward.rows("stored_blobs")
        if not row["blob_path"].startswith(prefixes)
    ]
    assert_rows(workspace.table("stored_blobs").read(), expected)
    assert (
        housekeeping.clear_landing_folders(*place).filter("deleted_count > 0").isEmpty()
    )


def test_log_shipping_rerun_overwrites_previous_output(spark, place, workspace):
    housekeeping.ship_run_logs(*place)
    plan = housekeeping.ship_run_logs(*place).collect()
    expected = [
        (row.audit_id, row.log_blob)
        for row in plan
        if row.log_blob
        for _ in range(row.line_count)
    ]
    expected += [(row.audit_id, row.task_blob) for row in plan if row.task_blob]
    schema = spark.createDataFrame([], "audit_id bigint, blob_name string").schema
    assert expected
    assert_rows(
        workspace.landing("shipped_logs", ["blob_name", "audit_id"])
        .read(schema)
        .drop("source_file"),
        expected,
    )


def test_runs_without_a_log_stay_open(place, workspace, awkward):
    closed = {
        row.audit_id: (row.status_id, row.error_ids)
        for row in run_logs.run_audit_close(*place).collect()
    }
    expected = [
        (audit_id, *closed.get(audit_id, (None, None)))
        for audit_id in awkward.by_id("job_runs", "audit_id")
    ]
    assert len(closed) < len(expected)
    assert_rows(
        workspace.table("run_audit").read().select("audit_id", "status_id", "notes"),
        expected,
    )


def test_distinct_key_counts_update_incrementally(spark, awkward, tmp_path):
    rows = awkward.rows("stock_landing")
    for is_recent in (False, True):
        input_dir = tmp_path / f"recent-{is_recent}"
        batch = [row for row in rows if (row["audit_id"] > 1000) == is_recent]
        write_table(input_dir / "stock_landing.parquet", "stock_landing", batch)
        totals = profiling.distinct_keys_by_run_approx(
            spark, str(input_dir), str(tmp_path / "out")
        )
    assert_rows(
        totals, profiling.distinct_keys_by_run_approx(spark, awkward.path).collect()
    )


def test_archiving_supports_custom_directory(spark, tmp_path):
    entity = {
        "entity_id": 1,
        "stage_container": "raw",
        "stage_directory": " /eu/ ",
        "parquet_filename": "e_{audit_id}",
    }
    entity |= {
        "archive_enabled": "1",
        "archive_connection": "c",
        "archive_container": "raw",
    }
    dataset = write_tables(
        tmp_path / "in",
        control_rows=[entity],
        job_runs=[{"audit_id": 7, "run_guid": "g"}],
        task_outcomes=[{"audit_id": 7, "entity_id": 1, "succeeded": True}],
        stored_blobs=[{"blob_path": "raw/eu/e_7", "size_bytes": 5}],
    )
    job_args = (spark, dataset.path, str(tmp_path / "out"))
    plan = housekeeping.archive_landed_files(
        *job_args, archive_directory="cold/{directory}"
    )
    assert_rows(
        plan.select("source_path", "archive_path", "outcome"),
        [("raw/eu/e_7", "raw/cold/eu/e_7", "copied")],
    )
    for directory, finding in (
        ("cold/{directory}", "intact"),
        ("elsewhere", "not_archived"),
    ):
        assert_rows(
            housekeeping.verify_archive_copies(*job_args, directory).select("finding"),
            [(finding,)],
        )
