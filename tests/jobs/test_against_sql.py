"""Verify that each job with a DuckDB SQL equivalent returns the same columns, types and rows as that query."""

from __future__ import annotations

import pytest

from feedmirror.plans import (
    control,
    control_sql,
    housekeeping,
    housekeeping_sql,
    merging,
    merging_sql,
    profiling,
    profiling_sql,
    run_logs,
    run_logs_sql,
    streams,
    streams_sql,
    views,
    views_sql,
)

SQL_EQUIVALENTS = {
    merging.merge_apply: merging_sql.MERGE_APPLY,
    merging.merge_version_guard: merging_sql.MERGE_VERSION_GUARD,
    merging.merge_custom_rules: merging_sql.MERGE_CUSTOM_RULES,
    merging.full_reload: merging_sql.FULL_RELOAD,
    merging.dedupe_latest: merging_sql.DEDUPE_LATEST,
    merging.merge_actions: merging_sql.MERGE_ACTIONS,
    merging.version_ties: merging_sql.VERSION_TIES,
    merging.change_history: merging_sql.CHANGE_HISTORY,
    merging.replica_reconcile: merging_sql.REPLICA_RECONCILE,
    merging.key_violations: merging_sql.KEY_VIOLATIONS,
    merging.snapshot_diff: merging_sql.SNAPSHOT_DIFF,
    views.typed_view: views_sql.TYPED_VIEW,
    views.cast_failures: views_sql.CAST_FAILURES,
    views.select_since: views_sql.SELECT_SINCE,
    views.table_query_spec: views_sql.TABLE_QUERY_SPEC,
    views.page_by_offset: views_sql.PAGE_BY_OFFSET,
    control.control_to_tasks: control_sql.CONTROL_TO_TASKS,
    control.control_validation: control_sql.CONTROL_VALIDATION,
    control.source_endpoints: control_sql.SOURCE_ENDPOINTS,
    control.destination_collisions: control_sql.DESTINATION_COLLISIONS,
    control.claim_tasks: control_sql.CLAIM_TASKS,
    control.outcome_writeback: control_sql.OUTCOME_WRITEBACK,
    control.batch_outcome_counts: control_sql.BATCH_OUTCOME_COUNTS,
    control.failure_streaks: control_sql.FAILURE_STREAKS,
    control.retry_failed_entities: control_sql.RETRY_FAILED_ENTITIES,
    run_logs.runlog_scan: run_logs_sql.RUNLOG_SCAN,
    run_logs.runlog_salvage: run_logs_sql.RUNLOG_SALVAGE,
    run_logs.run_audit_close: run_logs_sql.RUN_AUDIT_CLOSE,
    run_logs.log_sequence: run_logs_sql.LOG_SEQUENCE,
    run_logs.task_timings: run_logs_sql.TASK_TIMINGS,
    run_logs.error_digest: run_logs_sql.ERROR_DIGEST,
    run_logs.stale_claims: run_logs_sql.STALE_CLAIMS,
    run_logs.release_stale_claims: run_logs_sql.RELEASE_STALE_CLAIMS,
    housekeeping.verify_archive_copies: housekeeping_sql.VERIFY_ARCHIVE_COPIES,
    housekeeping.orphaned_blobs: housekeeping_sql.ORPHANED_BLOBS,
    housekeeping.landing_paths: housekeeping_sql.LANDING_PATHS,
    housekeeping.archive_landed_files: housekeeping_sql.ARCHIVE_LANDED_FILES,
    housekeeping.clear_landing_folders: housekeeping_sql.CLEAR_LANDING_FOLDERS,
    housekeeping.ship_run_logs: housekeeping_sql.SHIP_RUN_LOGS,
    profiling.profile_table: profiling_sql.PROFILE_TABLE,
    profiling.profile_landing: profiling_sql.PROFILE_LANDING,
    profiling.profile_replica: profiling_sql.PROFILE_REPLICA,
    profiling.numeric_summary: profiling_sql.NUMERIC_SUMMARY,
    streams.stream_merge_apply: streams_sql.STREAM_MERGE_APPLY,
    streams.stream_outcome_writeback: streams_sql.STREAM_OUTCOME_WRITEBACK,
    streams.stream_run_status: streams_sql.STREAM_RUN_STATUS,
    streams.stream_archive_after_load: streams_sql.STREAM_ARCHIVE_AFTER_LOAD,
}


@pytest.mark.parametrize("job", SQL_EQUIVALENTS)
def test_job_matches_sql_equivalent(spark, data, job):
    if (
        job is profiling.profile_table
        and not (data.folder / "lineitem.parquet").exists()
    ):
        pytest.skip("this data set has only the replication tables")
    data.assert_equals_sql(job(spark, data.path), SQL_EQUIVALENTS[job])
