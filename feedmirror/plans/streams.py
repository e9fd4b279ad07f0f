"""Jobs that read an input table as a file stream, process all available data, and return the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmirror.operators.pieces import (
    SOURCE_FILE,
    find_unloaded_rows,
    with_source_file,
)
from feedmirror.plans.feeds import STOCK_RULES
from feedmirror.sources.tables import read_table
from feedmirror.storage import Workspace
from feedmirror.streaming import outcomes, pages, run_status
from feedmirror.streaming.batches import (
    DEFAULT_BATCHES,
    read_current_summary,
    run_available_now,
    state_on_disk,
    stream_table,
)
from feedmirror.streaming.inbox import Inbox
from feedmirror.streaming.replica import read_current_replica, maintain_replica


def stream_merge_apply(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally merge landed files into the stock replica, matching a batch merge even if runs arrive late."""
    workspace = Workspace(spark, output_dir)
    initial_replica = read_table(spark, data_dir, "stock_replica")
    changes = stream_table(workspace, data_dir, "stock_landing", batches)
    run_available_now(
        maintain_replica(
            changes, initial_replica, STOCK_RULES, workspace, "streamed_stock_replica"
        )
    )
    return read_current_replica(workspace, "streamed_stock_replica", STOCK_RULES)


def stream_land_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Decode and land responses as they arrive, and return each extract's state, record count and delta token."""
    workspace = Workspace(spark, output_dir)
    run_available_now(
        pages.land_pages(
            stream_table(workspace, data_dir, "response_pages", batches), workspace
        )
    )
    return read_current_summary(workspace, pages.STATES_TABLE, pages.STATE_SCHEMA)


def stream_outcome_writeback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Update control table statuses and delta tokens from task outcomes, tolerating late and duplicate events."""
    workspace = Workspace(spark, output_dir)
    control = read_table(spark, data_dir, "control_rows")
    outcome_stream = stream_table(workspace, data_dir, "task_outcomes", batches)
    with state_on_disk(spark):
        run_available_now(
            outcomes.maintain_control_table(outcome_stream, control, workspace)
        )
    return outcomes.read_reported_states(control, workspace)


def stream_run_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the run logs and return each run's status, error count and number of rows written."""
    workspace = Workspace(spark, output_dir)
    run_available_now(
        run_status.maintain_run_status(
            stream_table(workspace, data_dir, "run_log_lines", batches), workspace
        )
    )
    return read_current_summary(
        workspace, run_status.STATUS_TABLE, run_status.STATUS_SCHEMA
    )


def stream_archive_after_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    after_load: str = "archive",
) -> DataFrame:
    """Append a working copy of the landed inspection files to a table exactly once, cleaning up loaded files.

    The table tracks each row's source file, so a later job copies only the missing data, even for a
    partially loaded run. The backlog is loaded first; the stream then stops and restarts when the latest
    run arrives. ``after_load`` is the cleanup mode: ``archive``, ``delete`` or ``off``.
    """
    workspace = Workspace(spark, output_dir)
    table_name = "loaded_inspections"
    inspections = with_source_file(
        read_table(spark, data_dir, "inspection_landing"), "inspection_landing"
    )
    is_latest_run = F.col("audit_id") == inspections.agg(F.max("audit_id")).first()[0]
    if (target_table := workspace.table(table_name)).exists():
        inspections = find_unloaded_rows(inspections, target_table.read())
    inbox = Inbox(workspace, inspections.schema)
    for batch_df in (
        inspections.filter(~is_latest_run),
        inspections.filter(is_latest_run),
    ):
        inbox.deliver(batch_df)
        run_available_now(inbox.load_into(table_name, after_load))
    return workspace.table(table_name).read_or(inspections.limit(0)).drop(SOURCE_FILE)
