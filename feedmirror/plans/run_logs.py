"""Jobs that process the JSON Lines run logs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmirror.operators import run_logs
from feedmirror.operators.control import task_order
from feedmirror.operators.extracts import Extracts
from feedmirror.operators.keyed import (
    lookup,
    update_matched,
    with_keys_in,
    without_keys_in,
)
from feedmirror.operators.tasks import to_log_lines, build_log_entries, get_fetch_times
from feedmirror.plans.job_tables import JobTables
from feedmirror.sources.run_logs import salvage_records
from feedmirror.storage import checkpointed


def append_run_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append entries to the shared log table for runs with responses but no log lines, and read them back."""
    tables = JobTables(spark, data_dir, output_dir)
    runs, responses, control, lines = tables.read_all(
        "job_runs", "response_pages", "control_rows", "run_log_lines"
    )
    unlogged_runs = without_keys_in(runs, lines, ["audit_id"])
    extracts = Extracts.counted(
        with_keys_in(responses, unlogged_runs, ["audit_id"])
    ).checkpointed()
    tasks = lookup(extracts.summary(), control.select(*task_order()), ["entity_id"])
    entries = build_log_entries(
        tasks, extracts, get_fetch_times(extracts.pages, "fetched_at", "fetched_at")
    )
    appended_lines = tables.table("run_log_lines").append(to_log_lines(entries, runs))
    return run_logs.parse_log_entries(
        appended_lines,
        "run_guid",
        "log_level",
        "message",
        "entity_id",
        "batch_rows",
        "total_rows",
    )


def runlog_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the run logs into a typed table, retaining corrupt lines and copying them to a quarantine table."""
    tables = JobTables(spark, data_dir, output_dir)
    log_records = tables.publish(
        "log_records", run_logs.scan_log_lines(tables.read("run_log_lines"))
    )
    corrupt_lines = log_records.filter(F.isnotnull("corrupt_line")).select(
        "audit_id", "line_no", "corrupt_line"
    )
    tables.publish("quarantined_log_lines", corrupt_lines)
    return log_records


def runlog_salvage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover intact log records from lines that also contain a truncated record."""
    return salvage_records(JobTables(spark, data_dir, output_dir).read("run_log_lines"))


def run_audit_close(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Close the audit row of each logged run with its status and error IDs."""
    tables = JobTables(spark, data_dir, output_dir)
    runs, lines = tables.read_all("job_runs", "run_log_lines")
    statuses = checkpointed(
        runs.select("audit_id", "job_name").join(
            run_logs.derive_audit_statuses_from_lines(lines), "audit_id"
        )
    )
    audit_table = tables.table("run_audit")
    audit_table.publish(
        run_logs.close_audit_rows(runs, audit_table.read_or(None), statuses)
    )
    return statuses


def log_sequence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Number each run's log entries in timestamp order, and detect missing records and clock jumps."""
    return run_logs.check_entry_sequence(
        JobTables(spark, data_dir, output_dir).read("run_log_lines")
    )


def task_timings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive each task's duration, data volume and outcome from the run logs."""
    return run_logs.compute_task_spans(
        JobTables(spark, data_dir, output_dir).read("run_log_lines")
    )


def error_digest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group errors across all runs by their normalised, truncated message."""
    return run_logs.summarise_errors(
        JobTables(spark, data_dir, output_dir).read("run_log_lines")
    )


def stale_claims(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find entities with unreleased claims, which later runs would skip, and report where their run stopped."""
    tables = JobTables(spark, data_dir, output_dir)
    return run_logs.find_open_claims(
        *tables.read_all("control_rows", "job_runs", "run_log_lines")
    )


def release_stale_claims(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    longest_run_hours: int = 12,
) -> DataFrame:
    """Release claims held by finished or timed-out runs so the next run can process those entities.

    Delta tokens are left unchanged, so any data the interrupted run did not commit is fetched again.
    """
    tables = JobTables(spark, data_dir, output_dir)
    control, runs, lines = tables.read_all("control_rows", "job_runs", "run_log_lines")
    claims = run_logs.find_open_claims(control, runs, lines)
    resolved_claims = checkpointed(
        run_logs.resolve_claim_statuses(
            claims, runs, timedelta(hours=longest_run_hours)
        )
    )
    statuses = resolved_claims.select("entity_id", "running_status")
    tables.publish("control_rows", update_matched(control, statuses, ["entity_id"]))
    return resolved_claims
