"""Order a run's tasks and build their fetch requests, audit columns, outcomes and log entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmirror.functions.columns import first_matching_label
from feedmirror.functions.text import null_if_empty
from feedmirror.functions.times import utc_now
from feedmirror.functions.urls import apply_selection_filter
from feedmirror.operators.control import FAILED, IDLE, flag
from feedmirror.operators.extracts import EXTRACT_KEY, Extracts
from feedmirror.operators.keyed import first_per_key, lookup
from feedmirror.operators.ordered import RunningAggregate, with_running_aggregates
from feedmirror.sources.run_logs import (
    BATCH_WRITTEN,
    JOB_FINISHED,
    JOB_STARTED,
    RECORD_MARKER,
    TASK_FAILED,
    TASK_START,
    TASK_SUCCESS,
)


def prepare_tasks(tasks: DataFrame) -> DataFrame:
    """Prepare parsed tasks for a run by adding ``run_position``, ``start_url`` and ``has_url``."""
    # A file's tasks come from a single row, so they fit in one window partition.
    run_window = Window.partitionBy("audit_id").orderBy(
        "pool_id", "order_id", "entity_id", "task_no"
    )
    start_url = F.coalesce(null_if_empty("url_delta"), null_if_empty("url_init"))
    run_columns = {
        "run_position": F.row_number().over(run_window),
        "start_url": start_url,
        "has_url": start_url.isNotNull(),
    }
    return tasks.withColumns(run_columns).withColumnRenamed("url_delta", "delta_url")


def build_fetch_requests(tasks: DataFrame) -> DataFrame:
    """Build fetch requests from the output of ``prepare_tasks``, deduplicated by run and entity."""
    unique_tasks = first_per_key(
        tasks.filter("has_url"), EXTRACT_KEY, [F.asc("run_position")]
    )
    url = apply_selection_filter(
        F.col("start_url"), F.col("selection_filter"), F.col("start_date")
    )
    return unique_tasks.withColumns(
        {"request_url": url, "initial_url": F.col("url_init")}
    )


def filter_task_responses(responses: DataFrame, tasks: DataFrame) -> DataFrame:
    """Keep the responses of tasks that have a URL, since only these need to be decoded."""
    return lookup(responses, tasks.filter("has_url"), EXTRACT_KEY, "left_semi")


def with_audit_columns(
    pages: DataFrame, control: DataFrame, runs: DataFrame
) -> DataFrame:
    """Add the audit id, entity id and extraction time columns, each null unless the entity's flag enables it.

    The extraction time is the run's start time, so landing a run is idempotent.
    """
    audit_columns = {
        "stamp_audit_id": ("add_audit_id", "audit_id"),
        "stamp_entity_id": ("add_entity_id", "entity_id"),
        "stamp_extracted_at": ("add_extracted_at_utc", "started_at"),
    }
    flags = control.select(
        "entity_id",
        *(flag(flag_name).alias(flag_name) for flag_name, _ in audit_columns.values()),
    )
    return (
        pages.transform(lookup, flags, ["entity_id"], "left")
        .transform(lookup, runs.select("audit_id", "started_at"), ["audit_id"], "left")
        .withColumns(
            {
                name: F.when(F.col(flag_name), F.col(source))
                for name, (flag_name, source) in audit_columns.items()
            }
        )
        .select(*pages.columns, *audit_columns)
    )


def with_outcomes(tasks: DataFrame, extracts: Extracts) -> DataFrame:
    """Add each task's ``running_status``, ``error``, ``rows_landed`` and fetch times, and advance ``delta_url``.

    ``tasks`` must have the extract key, ``has_url`` and ``delta_url``; ``extracts`` holds the responses from
    ``filter_task_responses``. A failed task does not affect other tasks and never advances its delta token.
    """
    start_error = first_matching_label(
        {
            "No source URL is configured": ~F.col("has_url"),
            "No response was fetched": F.isnull("ending"),
        }
    )
    error = F.coalesce(start_error, "error")
    outcome_columns = {
        "running_status": F.when(error.isNull(), IDLE).otherwise(FAILED),
        "error": error,
        "rows_landed": F.when(error.isNull(), F.col("rows_landed")).otherwise(0),
        "delta_url": F.coalesce(
            F.when(error.isNull(), F.col("saved_token")), "delta_url"
        ),
    }
    output_names = dict.fromkeys(
        [
            *tasks.columns,
            *outcome_columns,
            "records_read",
            "first_fetched_at",
            "last_fetched_at",
        ]
    )
    return (
        lookup(tasks, extracts.summary(), EXTRACT_KEY, "left")
        .withColumns(outcome_columns)
        .select(*output_names)
    )


def to_outcome_rows(outcomes: DataFrame, first_outcome_id: int) -> DataFrame:
    """Convert ``outcomes`` to the ``task_outcomes`` schema, dropping rows without an ``audit_id``."""
    return outcomes.filter(F.isnotnull("audit_id")).select(
        (F.monotonically_increasing_id() + first_outcome_id).alias("outcome_id"),
        *EXTRACT_KEY,
        F.coalesce("source_instance", F.lit("")).alias("source_instance"),
        F.isnull("error").alias("succeeded"),
        F.col("error").alias("error_message"),
        "delta_url",
        utc_now().alias("finished_at"),
    )


def build_log_entries(
    outcomes: DataFrame, extracts: Extracts, runs: DataFrame
) -> DataFrame:
    """Build the log entries for ``runs``: run start, each task's start, batches and end, then run end.

    Tasks are logged sequentially by ``pool_id``, ``order_id`` and ``entity_id``, although Spark processes them
    in parallel. Every non-empty page read is logged as a batch, even if its extract fails later. Timestamps
    are page fetch times; ``runs`` must also have ``first_fetched_at`` and ``last_fetched_at``.
    """
    task_keys = ["audit_id", "pool_id", "order_id", "entity_id"]

    def build_events(
        df: DataFrame,
        step: int,
        message: Column | str,
        time_column: str,
        *details: Column | str,
    ) -> DataFrame:
        log_columns = [
            F.lit(step).alias("step"),
            F.lit(message).alias("message"),
            F.col(time_column).alias("logged_at"),
        ]
        return df.select(
            *(name for name in task_keys if name in df.columns), *log_columns, *details
        )

    batches = lookup(
        extracts.pages.filter("is_read AND record_count > 0"),
        outcomes.select(*task_keys),
        EXTRACT_KEY,
    )
    events = build_events(runs, 0, JOB_STARTED, "first_fetched_at")
    for step_events in (
        build_events(outcomes, 1, TASK_START, "first_fetched_at"),
        build_events(
            batches,
            2,
            BATCH_WRITTEN,
            "fetched_at",
            "page_no",
            F.col("record_count").alias("batch_rows"),
        ),
        build_events(
            outcomes,
            3,
            _outcome_message(),
            "last_fetched_at",
            "error",
            (-F.col("records_read")).alias("batch_rows"),
        ),
        build_events(runs, 4, JOB_FINISHED, "last_fetched_at"),
    ):
        events = events.unionByName(step_events, allowMissingColumns=True)

    # Each task's end event subtracts its record count, so one running sum per run gives per-task totals.
    sort_keys = [F.col("step") == 4, *task_keys[1:], "step", "page_no"]
    aggregates = {
        "entry_id": RunningAggregate(F.sum, F.lit(1)),
        "total_rows": RunningAggregate(F.sum, F.col("batch_rows")),
    }
    is_batch = F.col("step") == 2
    return with_running_aggregates(
        events, ["audit_id"], sort_keys, **aggregates
    ).select(
        "audit_id",
        "entry_id",
        F.when(F.isnull("error"), "INFO").otherwise("ERROR").alias("log_level"),
        "message",
        F.coalesce("logged_at", utc_now()).alias("logged_at"),
        F.when(~is_batch, F.col("entity_id")).alias("entity_id"),
        "error",
        *(
            F.when(is_batch, F.col(name)).alias(name)
            for name in ("batch_rows", "total_rows")
        ),
    )


def _outcome_message() -> Column:
    return F.when(F.isnull("error"), TASK_SUCCESS).otherwise(TASK_FAILED)


def get_fetch_times(
    df: DataFrame,
    start_column: str = "first_fetched_at",
    end_column: str = "last_fetched_at",
) -> DataFrame:
    """Return each run's first and last fetch time, as expected by ``build_log_entries``."""
    return df.groupBy("audit_id").agg(
        F.min(start_column).alias("first_fetched_at"),
        F.max(end_column).alias("last_fetched_at"),
    )


def continue_log_numbering(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Offset each run's entry ids by the highest line number or entry id in its existing ``lines``."""
    logged_id = F.regexp_extract("raw_line", r'"Id": ?(\d{1,9})\b', 1).try_cast("int")
    offsets = lines.groupBy("audit_id").agg(
        F.max(F.greatest("line_no", logged_id)).alias("_last")
    )
    entry_id = F.col("entry_id") + F.coalesce("_last", F.lit(0))
    return (
        lookup(entries, offsets, ["audit_id"], "left")
        .withColumn("entry_id", entry_id)
        .drop("_last")
    )


def to_log_lines(entries: DataFrame, runs: DataFrame) -> DataFrame:
    """Serialise entries to the JSON lines that ``parse_log_lines`` reads."""
    record = F.struct(
        F.col("entry_id").alias("Id"),
        F.col("audit_id").cast("string").alias("AuditID"),
        F.col("run_guid").alias("Guid"),
        F.coalesce("job_name", F.lit("")).alias("JobName"),
        F.coalesce("job_scheduler", F.lit("")).alias("JobScheduler"),
        F.col("log_level").alias("level"),
        "message",
        F.col("logged_at").alias("timestamp"),
        F.struct("entity_id", "error", "batch_rows", "total_rows").alias("context"),
    )
    record_json = F.to_json(
        record,
        {
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
            "ignoreNullFields": True,
        },
    )
    line = F.overlay(record_json, F.lit(RECORD_MARKER), 1, len(RECORD_MARKER.rstrip()))
    return lookup(entries, runs, ["audit_id"], "left").select(
        "audit_id",
        F.col("entry_id").cast("int").alias("line_no"),
        line.alias("raw_line"),
    )
