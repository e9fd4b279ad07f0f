"""Derive run statuses, task spans, error summaries and open claims from run logs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmirror.functions.columns import first_matching_label
from feedmirror.functions.text import is_blank, is_one_of, preview
from feedmirror.functions.times import microseconds_between, utc_now
from feedmirror.operators.control import CLAIMED, FAILED, IDLE, with_claiming_run
from feedmirror.operators.keyed import (
    first_per_key,
    lookup,
    update_matched,
    with_keys_in,
)
from feedmirror.operators.ordered import (
    RunningAggregate,
    with_running_aggregates,
    with_row_number,
)
from feedmirror.sources.run_logs import (
    BATCH_WRITTEN,
    JOB_FINISHED,
    TASK_FAILED,
    TASK_START,
    TASK_SUCCESS,
    parse_log_lines,
)
from feedmirror.storage import checkpointed, stage

# Audit table status_id values, and the notes value for a run without errors.
RUN_SUCCEEDED = 1
RUN_FAILED = 2
NO_ERRORS = "No errors"

# Log record columns required by ``derive_live_statuses`` and returned by ``scan_log_lines``, respectively.
STATUS_COLUMNS = ("log_level", "message", "logged_at", "batch_rows")
_SCANNED_COLUMNS = (
    "run_guid",
    "job_name",
    "log_level",
    "message",
    "logged_at",
    "entity_id",
)


def _is_error() -> Column:
    return is_one_of("log_level", "error")


def _message_equals(message: str) -> Column:
    return F.col("message").eqNullSafe(message)


def scan_log_lines(lines: DataFrame) -> DataFrame:
    """Parse and deduplicate non-blank log lines, keeping malformed ones in ``corrupt_line``."""
    parsed = parse_log_lines(lines.filter(~is_blank("raw_line")), _SCANNED_COLUMNS)
    corrupt_line = F.when(F.isnull("entry_id"), F.col("raw_line"))
    return parsed.withColumn("corrupt_line", corrupt_line).drop("raw_line").distinct()


def parse_valid_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Parse ``columns`` from log lines, dropping malformed lines. Also supports streaming DataFrames."""
    return (
        parse_log_lines(lines, columns).filter(F.isnotnull("entry_id")).drop("raw_line")
    )


def deduplicate_entries(parsed_lines: DataFrame) -> DataFrame:
    """Deduplicate log records by run and ``entry_id``, keeping the earliest line."""
    return first_per_key(parsed_lines, ["audit_id", "entry_id"], [F.asc("line_no")])


def parse_log_entries(lines: DataFrame, *columns: str) -> DataFrame:
    """Parse ``columns`` from each run's log entries: its valid lines, deduplicated by ``entry_id``."""
    return deduplicate_entries(parse_valid_lines(lines, *columns)).drop("line_no")


def derive_audit_statuses(entries: DataFrame) -> DataFrame:
    """Derive each run's final status and error ids. A run succeeded if it logged completion and no errors.

    A row with a null ``entry_id`` represents corrupt lines. It ensures the run gets a status but is not counted.
    """
    error_count = F.count_if(_is_error())
    finished = F.bool_or(_message_equals(JOB_FINISHED))
    # Collect only the error ids, which the audit row stores as a comma-separated string.
    error_ids = F.array_join(
        F.sort_array(F.collect_list(F.when(_is_error(), F.col("entry_id")))), ","
    )
    return entries.groupBy("audit_id").agg(
        F.count("entry_id").alias("entry_count"),
        error_count.alias("error_count"),
        F.when(error_count > 0, error_ids).otherwise(NO_ERRORS).alias("error_ids"),
        finished.alias("finished"),
        F.when(finished & (error_count == 0), RUN_SUCCEEDED)
        .otherwise(RUN_FAILED)
        .alias("status_id"),
    )


def derive_audit_statuses_from_lines(lines: DataFrame) -> DataFrame:
    """Derive the audit status of every run with at least one log line, valid or corrupt."""
    return derive_audit_statuses(
        deduplicate_entries(parse_log_lines(lines, ["log_level", "message"]))
    )


def close_audit_rows(
    runs: DataFrame, stored: DataFrame | None, statuses: DataFrame
) -> DataFrame:
    """Build the audit table: all ``runs`` with ``status_id`` and ``notes``, both null for open runs.

    ``statuses`` comes from ``derive_audit_statuses`` and takes precedence over the ``stored`` audit table.
    """
    join_keys = ["audit_id"]
    if stored is not None:
        runs = update_matched(
            runs, stored.select("audit_id", "status_id", "notes"), join_keys
        )
    return update_matched(
        runs,
        statuses.select("audit_id", "status_id", F.col("error_ids").alias("notes")),
        join_keys,
    )


def derive_live_statuses(entries: DataFrame) -> DataFrame:
    """Return each run's current entry, error and row counts, and its state: ``open``, ``ok`` or ``failed``."""
    error_count = F.count_if(_is_error())
    finished = F.bool_or(_message_equals(JOB_FINISHED))
    batch_rows = F.coalesce(
        F.when(_message_equals(BATCH_WRITTEN), F.col("batch_rows")), F.lit(0)
    )
    return entries.groupBy("audit_id").agg(
        F.count("*").alias("entry_count"),
        error_count.alias("error_count"),
        F.try_sum(batch_rows).alias("rows_written"),
        F.max("logged_at").alias("last_logged_at"),
        F.when(~finished, "open")
        .when(error_count == 0, "ok")
        .otherwise("failed")
        .alias("run_state"),
    )


def check_entry_sequence(lines: DataFrame) -> DataFrame:
    """Number each run's entries chronologically and report id gaps and out-of-order timestamps."""
    entries = parse_log_entries(lines, "logged_at")
    previous_entry = RunningAggregate(
        F.max, F.struct("entry_id", "logged_at"), inclusive=False
    )
    expected_id = F.coalesce("previous.entry_id", F.lit(0)) + 1
    compared = with_running_aggregates(
        entries, ["audit_id"], ["entry_id"], previous=previous_entry
    ).select(
        *entries.columns,
        F.try_subtract("entry_id", expected_id).alias("missing_before"),
        (F.col("logged_at") < F.col("previous.logged_at"))
        .eqNullSafe(True)
        .alias("clock_stepped_back"),
    )
    return with_row_number(
        compared,
        ["audit_id"],
        [F.asc_nulls_last("logged_at"), "entry_id"],
        "sequence_no",
    ).select(
        "audit_id", "entry_id", "sequence_no", "missing_before", "clock_stepped_back"
    )


def compute_task_spans(lines: DataFrame) -> DataFrame:
    """Compute the outcome, batch count, rows written and duration of each started task.

    Each entry is annotated with its task's start and the run's cumulative totals. A task's counts are the
    totals at its end minus those at its start, so a single aggregation is enough.
    """
    task_events = parse_log_entries(
        lines, "message", "logged_at", "entity_id", "batch_rows"
    ).filter(
        F.col("message").isin(TASK_START, BATCH_WRITTEN, TASK_SUCCESS, TASK_FAILED)
    )
    batch_rows = F.coalesce(
        F.when(_message_equals(BATCH_WRITTEN), F.col("batch_rows")), F.lit(0)
    )
    events_with_totals = with_running_aggregates(
        task_events,
        ["audit_id"],
        ["entry_id"],
        start=RunningAggregate(
            F.max,
            F.when(
                _message_equals(TASK_START),
                F.struct("entry_id", "entity_id", "logged_at"),
            ),
        ),
        batches=RunningAggregate(F.sum, _message_equals(BATCH_WRITTEN).cast("bigint")),
        volume=RunningAggregate(F.try_sum, batch_rows),
    )
    is_task_end = F.col("message").isin(TASK_SUCCESS, TASK_FAILED) & (
        F.col("entity_id") == F.col("start.entity_id")
    )

    def get_end_value(value: Column | str) -> Column:
        return F.min_by(value, F.when(is_task_end, F.col("entry_id")))

    def compute_increase(total: str) -> Column:
        return F.try_subtract(
            F.coalesce(get_end_value(total), F.max_by(total, "entry_id")),
            F.min_by(total, "entry_id"),
        )

    succeeded = get_end_value(_message_equals(TASK_SUCCESS))
    return (
        events_with_totals.filter(F.isnotnull("start"))
        .groupBy("audit_id", F.col("start.entry_id").alias("start_id"))
        .agg(
            F.max("start.entity_id").alias("entity_id"),
            F.when(succeeded, "succeeded")
            .when(~succeeded, "failed")
            .otherwise("unfinished")
            .alias("outcome"),
            compute_increase("batches").alias("batch_count"),
            compute_increase("volume").alias("rows_written"),
            microseconds_between(
                F.max("start.logged_at"), get_end_value("logged_at")
            ).alias("duration_us"),
        )
    )


def summarise_errors(lines: DataFrame) -> DataFrame:
    """Group error entries by message and by a one-line preview of their error text."""
    return (
        parse_log_entries(
            lines, "log_level", "message", "error", "entity_id", "logged_at"
        )
        .filter(_is_error())
        .groupBy("message", preview("error").alias("preview"))
        .agg(
            F.count("*").alias("error_count"),
            F.count_distinct("audit_id").alias("run_count"),
            F.count_distinct("entity_id").alias("entity_count"),
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
        )
    )


def find_open_claims(
    control: DataFrame, runs: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the claiming run, run state and task state for each entity that is still claimed.

    Only the logs of claiming runs are parsed.
    """
    claims = stage(with_claiming_run(control, runs).select("entity_id", "audit_id"))
    claiming_run_lines = with_keys_in(lines, claims, ["audit_id"])
    task_state = first_matching_label(
        {
            "interrupted": _message_equals(TASK_START),
            "succeeded": _message_equals(TASK_SUCCESS),
            "failed": _message_equals(TASK_FAILED),
        }
    )
    tasks = checkpointed(
        parse_log_entries(claiming_run_lines, "message", "entity_id")
        .groupBy("audit_id", "entity_id")
        .agg(
            F.max_by(
                task_state, F.when(task_state.isNotNull(), F.col("entry_id"))
            ).alias("task_state"),
            F.bool_or(_message_equals(JOB_FINISHED)).alias("finished"),
        )
    )
    finished = F.col("finished")
    run_state = first_matching_label(
        {
            "unknown": F.isnull("audit_id"),
            "no_log": finished.isNull(),
            "finished": finished,
            "stopped": ~finished,
        }
    )
    return (
        claims.join(tasks.drop("finished"), ["audit_id", "entity_id"], "left")
        .transform(
            lookup,
            tasks.groupBy("audit_id").agg(F.max(finished).alias("finished")),
            ["audit_id"],
            "left",
        )
        .select("entity_id", "audit_id", run_state.alias("run_state"), "task_state")
        .fillna({"task_state": "not_started"})
    )


def resolve_claim_statuses(
    claims: DataFrame, runs: DataFrame, run_timeout: timedelta
) -> DataFrame:
    """Add each entity's resolved ``running_status`` to the output of ``find_open_claims``.

    A claim is kept while its run may still be active: it has not finished and started less than
    ``run_timeout`` ago. Otherwise the entity is marked failed if its task logged a failure, or reset to idle.
    """
    run_age_us = microseconds_between(F.col("started_at"), utc_now())
    may_be_active = (run_age_us < run_timeout // timedelta(microseconds=1)) & (
        F.col("run_state") != "finished"
    )
    status = (
        F.when(may_be_active, CLAIMED)
        .when(F.col("task_state") == "failed", FAILED)
        .otherwise(IDLE)
    )
    claims_with_start = lookup(
        claims, runs.select("audit_id", "started_at"), ["audit_id"], "left"
    )
    return claims_with_start.select(*claims.columns, status.alias("running_status"))
