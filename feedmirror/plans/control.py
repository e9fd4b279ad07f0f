"""Jobs that read, validate and update the control table and its alternative source, the JSON task files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmirror.functions.documents import JsonField
from feedmirror.operators import control, control_updates, outcomes, task_sync
from feedmirror.operators.keyed import update_matched
from feedmirror.plans.job_tables import JobTables
from feedmirror.sources.tables import read_table
from feedmirror.sources.task_files import (
    get_invalid_files,
    parse_task_files,
    target_schema,
    get_valid_tasks,
)
from feedmirror.storage import checkpointed


def refresh_control_rows(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Apply manual control table edits from ``data_dir``, preserving existing entities' status and delta token."""
    tables = JobTables(spark, data_dir, output_dir)
    run_states = tables.read("control_rows").select(
        "entity_id", *control_updates.RUN_STATE_COLUMNS
    )
    edited = read_table(spark, data_dir, "control_rows")
    return tables.publish(
        "control_rows", update_matched(edited, run_states, ["entity_id"])
    )


def control_to_tasks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert manually maintained control rows to clean, typed tasks with defaults, and report rejected rows."""
    tables = JobTables(spark, data_dir, output_dir)
    control_rows = tables.read("control_rows")
    tables.publish("rejected_control_rows", control.get_rejected_rows(control_rows))
    return control.build_tasks(control_rows)


def control_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List configuration errors in the control table that would fail a task before or after extraction."""
    return control.find_config_problems(
        JobTables(spark, data_dir, output_dir).read("control_rows")
    )


def request_urls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each entity's first request from its delta token or initial URL and its selection filter."""
    return control.build_first_requests(
        JobTables(spark, data_dir, output_dir).read("control_rows")
    )


def source_endpoints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive each entity's metadata URL and service root from its data URL."""
    return control.resolve_endpoints(
        JobTables(spark, data_dir, output_dir).read("control_rows")
    )


def destination_collisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find distinct target table names that collide after sanitisation."""
    return control.find_destination_collisions(
        JobTables(spark, data_dir, output_dir).read("control_rows")
    )


def claim_tasks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Claim each source instance's idle entities for its latest run, and return them in execution order."""
    tables = JobTables(spark, data_dir, output_dir)
    control_rows, runs = tables.read_all("control_rows", "job_runs")
    is_claimable = control.is_ready(
        control.ACTIVE, control.STATUS_ONBOARDING
    ) & F.isnotnull("run")
    candidates = control_updates.with_latest_run(control_rows, runs).withColumn(
        "taken", is_claimable
    )
    updated = checkpointed(control_updates.claim_entities(candidates, F.col("taken")))
    tables.publish("control_rows", updated.select(*control_rows.columns))

    claimed = updated.filter("taken").select("run.audit_id", *control_rows.columns)
    ordered = control_updates.with_run_position(
        claimed, ["source_instance", "status_id"]
    )
    saved = tables.table("claimed_tasks").append(ordered)
    return saved.select(
        "entity_id",
        "source_instance",
        "status_id",
        "running_status",
        "last_run_id",
        "updated_at",
        "run_position",
    )


def outcome_writeback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write task outcomes and delta tokens back to the control table, and report unmatched outcomes."""
    tables = JobTables(spark, data_dir, output_dir)
    control_rows, task_outcomes, runs = tables.read_all(
        "control_rows", "task_outcomes", "job_runs"
    )
    published, _ = tables.publish_all(
        control_rows=control_updates.apply_outcomes(control_rows, task_outcomes, runs),
        unmatched_outcomes=control_updates.unmatched_outcomes(
            control_rows, task_outcomes
        ),
    )
    return published.select(
        "entity_id",
        "running_status",
        "last_run_id",
        "last_error_message",
        "source_delta_url",
    )


def task_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the JSON task files into one flat table with all defaults applied, and report invalid files."""
    tables = JobTables(spark, data_dir, output_dir)
    parsed = checkpointed(parse_task_files(tables.read("task_files")))
    tables.publish("invalid_task_files", get_invalid_files(parsed))
    return get_valid_tasks(parsed)


def _sync_control_table(
    tables: JobTables, settings: dict[str, str], **optional_fields: JsonField
) -> DataFrame:
    control_rows, task_files = tables.read_all("control_rows", "task_files")
    tasks = checkpointed(
        task_sync.tasks_as_control_rows(task_files, settings, **optional_fields)
    )
    synced = checkpointed(
        task_sync.sync_tasks(control_rows, tasks, keep_if_null=optional_fields)
    )
    # A status that overflows the control table's column type becomes null, which also counts as not ready.
    conformed = synced.select(
        *(F.col(field.name).try_cast(field.dataType) for field in control_rows.schema)
    )
    tables.publish_all(
        control_rows=conformed, sync_totals=task_sync.sync_totals(control_rows, tasks)
    )
    return synced


def control_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the status and run settings of control rows from their latest task, and report the counts."""
    return _sync_control_table(
        JobTables(spark, data_dir, output_dir), task_sync.RUN_SETTINGS
    ).select(
        "entity_id",
        "status_id",
        "running_status",
        "pool_id",
        "order_id",
        "source_url_init",
        "source_delta_url",
        "key_columns",
        "selection_json",
        "archive_enabled",
        "synced_from",
    )


def sync_all_settings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_section: str = "warehouse",
) -> DataFrame:
    """Extend ``control_sync`` to source, landing, log and archive settings, making task files the source of truth.

    Target names come from ``destination`` in each task's ``target_section``. Omitted names keep their current value.
    """
    return _sync_control_table(
        JobTables(spark, data_dir, output_dir),
        task_sync.ALL_SETTINGS,
        **target_schema(target_section),
    )


def sync_selected_entities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the tasks each run would sync if restricted to the entities that failed in that run."""
    tables = JobTables(spark, data_dir, output_dir)
    control_rows, task_files, task_outcomes = tables.read_all(
        "control_rows", "task_files", "task_outcomes"
    )
    parsed = parse_task_files(task_files, ["entity_id", "source_instance"])
    return task_sync.count_synced_tasks(
        control_rows,
        parsed.filter(F.isnull("reason")),
        only=task_outcomes.filter("NOT succeeded"),
    )


def batch_outcome_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each run's tasks, successes and failures."""
    return outcomes.count_task_outcomes(
        *JobTables(spark, data_dir, output_dir).read_all("job_runs", "task_outcomes")
    )


def failure_streaks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each entity's consecutive failures and last successful replication."""
    return outcomes.compute_failure_streaks(
        JobTables(spark, data_dir, output_dir).read("task_outcomes")
    )


def retry_failed_entities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_streak: int = 3,
) -> DataFrame:
    """Reset failed entities for retry in the next run, unless they have reached ``max_streak`` consecutive failures."""
    tables = JobTables(spark, data_dir, output_dir)
    control_rows, task_outcomes = tables.read_all("control_rows", "task_outcomes")
    retry_decisions = checkpointed(
        control_updates.evaluate_retries(
            control_rows, outcomes.compute_failure_streaks(task_outcomes), max_streak
        )
    )
    tables.publish(
        "control_rows",
        update_matched(
            control_rows, retry_decisions.drop("current_streak"), ["entity_id"]
        ),
    )
    return retry_decisions
