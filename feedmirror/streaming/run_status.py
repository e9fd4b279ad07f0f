"""Maintain the live status of each run from a stream of its log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from feedmirror.operators.run_logs import (
    STATUS_COLUMNS,
    deduplicate_entries,
    derive_live_statuses,
    parse_valid_lines,
)
from feedmirror.storage import Workspace
from feedmirror.streaming.batches import maintain_summary

LINES_TABLE = "streamed_log_lines"
STATUS_TABLE = "run_status"
STATUS_SCHEMA = """
    audit_id bigint, entry_count bigint, error_count bigint, rows_written bigint, last_logged_at timestamp_ntz,
    run_state string
"""


def _compute_run_statuses(whole: DataFrame) -> DataFrame:
    return derive_live_statuses(deduplicate_entries(whole))


def maintain_run_status(lines_df: DataFrame, workspace: Workspace) -> DataStreamWriter:
    """Maintain one status row per run. Lines may be late, duplicated or malformed; each is parsed only once."""
    valid_df = parse_valid_lines(lines_df, *STATUS_COLUMNS)
    return maintain_summary(
        valid_df,
        workspace,
        LINES_TABLE,
        STATUS_TABLE,
        ["audit_id"],
        _compute_run_statuses,
    )
