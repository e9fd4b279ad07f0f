"""The scheduled replication run, from claiming entities to closing the audit."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmirror.operators import replica_rules
from feedmirror.operators.control import (
    ACTIVE,
    build_fetch_tasks,
    flag,
    has_no_url,
    is_ready,
    task_order,
)
from feedmirror.operators.control_updates import (
    claim_entities,
    with_latest_run,
    with_trimmed_instance,
)
from feedmirror.operators.entity_replicas import EntityReplicas
from feedmirror.operators.extracts import EXTRACT_KEY, Extracts, get_latest_runs
from feedmirror.operators.keyed import lookup, update_matched, with_keys_in
from feedmirror.operators.run_logs import derive_audit_statuses, close_audit_rows
from feedmirror.operators.tasks import (
    to_log_lines,
    to_outcome_rows,
    continue_log_numbering,
    build_log_entries,
    get_fetch_times,
    filter_task_responses,
    with_audit_columns,
    with_outcomes,
)
from feedmirror.plans.fetching import add_responses, add_runs
from feedmirror.plans.job_tables import JobTables
from feedmirror.plans.replicas import TYPED_REPLICAS, publish_tables
from feedmirror.session import run_concurrently
from feedmirror.sources.http import Fetcher
from feedmirror.sources.metadata import parse_declared_types
from feedmirror.sources.responses import explode_records
from feedmirror.storage import checkpointed, stage


def replication_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source_instance: str | None = None,
    fetcher: Fetcher | None = None,
    scheduler: str = "Manual",
    typed_tables: bool = False,
) -> DataFrame:
    """Replicate all ready entities, optionally for one source instance, and return each entity's outcome.

    With a ``fetcher``, the job opens new runs and calls the services. Otherwise, it replays each entity's
    latest stored extract. A task fails if it has no URL, no extract, or a failed extract; other tasks
    continue. Delta tokens advance only after landing, merging and archiving, so a crashed run can be retried
    once ``release_stale_claims`` has released its entities. With ``typed_tables``, the last step publishes
    a separate replica table for each entity that returned records.
    """
    tables = JobTables(spark, data_dir, output_dir)
    ready_filter = is_ready(ACTIVE, source_instance=source_instance)
    if fetcher:
        add_runs(tables, tables.read("control_rows").filter(ready_filter), scheduler)
    claims = _claim_entities(tables, ready_filter)
    _clear_landing(tables, claims)

    responses = (
        add_responses(tables, build_fetch_tasks(claims), fetcher)
        if fetcher
        else tables.read("response_pages")
    )
    tasks = _build_tasks(claims, responses)
    extracts = Extracts.staged(filter_task_responses(responses, tasks))
    *_, (outcomes, log_entries) = run_concurrently(
        spark,
        lambda: _archive(tables, _land_extracts(tables, extracts), tasks),
        lambda: _load_replicas(tables, extracts),
        lambda: _build_outcomes_and_log_entries(tables, tasks, extracts),
    )
    tables.landing("landing", EXTRACT_KEY).release(
        tasks.filter("archives AND releases").select(*EXTRACT_KEY)
    )
    report = _write_back_outcomes(tables, outcomes)
    _close_audit(tables, _attribute_outcomes_to_runs(outcomes), log_entries)
    if typed_tables:
        publish_tables(
            tables,
            EntityReplicas(tables, TYPED_REPLICAS),
            only=outcomes.filter("rows_landed > 0"),
        )
    return report


def _claim_entities(tables: JobTables, ready_filter: Column) -> DataFrame:
    """Publish the claims and return the claimed control rows with the claiming run's ``audit_id``."""
    candidates = with_latest_run(*tables.read_all("control_rows", "job_runs"))
    tables.publish("control_rows", claim_entities(candidates, ready_filter).drop("run"))
    return (
        candidates.filter(ready_filter)
        .withColumn("audit_id", F.col("run.audit_id"))
        .drop("run")
    )


def _clear_landing(tables: JobTables, claims: DataFrame) -> None:
    """Clear the data landed by earlier runs for the claimed source instances."""
    control = with_trimmed_instance(tables.read("control_rows"))
    instance_entities = with_keys_in(
        control, with_trimmed_instance(claims), ["source_instance"]
    )
    tables.landing("landing", EXTRACT_KEY).release(
        instance_entities.select("entity_id").union(claims.select("entity_id"))
    )


def _build_tasks(claims: DataFrame, responses: DataFrame) -> DataFrame:
    """Build one task per claim, with the ``audit_id`` of the entity's latest extract."""
    tasks = claims.select(
        *task_order(),
        "source_instance",
        F.col("audit_id").alias("claimed_by"),
        (~has_no_url()).alias("has_url"),
        F.col("source_delta_url").alias("delta_url"),
        flag("archive_enabled").alias("archives"),
        flag("archive_delete_source_after").alias("releases"),
    )
    return stage(tasks.join(get_latest_runs(responses), "entity_id", "left"))


def _land_extracts(tables: JobTables, extracts: Extracts) -> DataFrame:
    """Land the records of all extracts that did not fail, with audit columns added."""
    pages = with_audit_columns(
        extracts.batches(), *tables.read_all("control_rows", "job_runs")
    )
    return tables.landing("landing", EXTRACT_KEY).land(explode_records(pages))


def _load_replicas(tables: JobTables, extracts: Extracts) -> DataFrame:
    """Merge or reload each entity's replica, migrating it first if its declared types or keys have changed."""
    control, metadata = tables.read_all("control_rows", "service_metadata")
    replicas = EntityReplicas(tables, TYPED_REPLICAS)
    extracted_entities = with_keys_in(control, extracts.first_pages(), ["entity_id"])
    definitions = replica_rules.build_definitions_from_control(
        extracted_entities, parse_declared_types(metadata)
    )
    if replicas.table.exists():
        replicas.migrate(definitions)
        definitions = replica_rules.add_missing_definitions(
            replicas.definitions(), definitions
        )
    return replicas.load(extracts.batches(), definitions)


def _build_outcomes_and_log_entries(
    tables: JobTables, tasks: DataFrame, extracts: Extracts
) -> tuple[DataFrame, DataFrame]:
    """Return task outcomes and new log entries. For a replayed run, numbering continues from its existing log."""
    outcomes = stage(with_outcomes(tasks, extracts))
    run_outcomes = _attribute_outcomes_to_runs(outcomes)
    log_entries = build_log_entries(
        run_outcomes, extracts, get_fetch_times(run_outcomes)
    )
    if tables.has("run_log_lines"):
        log_entries = continue_log_numbering(
            log_entries,
            with_keys_in(tables.read("run_log_lines"), run_outcomes, ["audit_id"]),
        )
    return outcomes, checkpointed(log_entries)


def _attribute_outcomes_to_runs(outcomes: DataFrame) -> DataFrame:
    """Fall back to the claiming run's ``audit_id`` for tasks without an extract."""
    return outcomes.withColumn("audit_id", F.coalesce("audit_id", "claimed_by"))


def _archive(
    tables: JobTables, landed_records: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Copy landed records to the archive where enabled. Landing data is released only after this and the merge."""
    return tables.landing("archive", EXTRACT_KEY).land(
        lookup(landed_records, tasks.filter("archives"), EXTRACT_KEY, "left_semi")
    )


def _write_back_outcomes(tables: JobTables, outcomes: DataFrame) -> DataFrame:
    """Write each task's status, error, run ID and delta token to the control table, and return them."""
    control, runs = tables.read_all("control_rows", "job_runs")
    report = lookup(
        outcomes, runs.select("audit_id", "run_guid"), ["audit_id"], "left"
    ).select(
        "entity_id",
        "audit_id",
        F.col("run_guid").alias("last_run_id"),
        "running_status",
        "rows_landed",
        F.col("delta_url").alias("source_delta_url"),
        F.col("error").alias("last_error_message"),
    )
    tables.publish(
        "control_rows",
        update_matched(control, report.drop("audit_id", "rows_landed"), ["entity_id"]),
    )
    return report


def _close_audit(
    tables: JobTables, outcomes: DataFrame, log_entries: DataFrame
) -> None:
    """Append to the outcome history, write to the log table and JSON Lines files, and close the audit rows."""
    runs = tables.read("job_runs")
    audit_table = tables.table("run_audit")
    history_table = tables.table("task_outcomes")
    log_lines = to_log_lines(log_entries, runs).sortWithinPartitions(
        "audit_id", "line_no"
    )
    run_concurrently(
        tables.spark,
        lambda: history_table.append(
            to_outcome_rows(outcomes, tables.next_id("task_outcomes", "outcome_id"))
        ),
        lambda: tables.table("run_log_lines").append(
            log_lines.filter(F.isnotnull("audit_id"))
        ),
        lambda: log_lines.select("raw_line").write.text(
            tables.path(f"run_logs/{uuid.uuid4().hex}")
        ),
        lambda: audit_table.publish(
            close_audit_rows(
                runs, audit_table.read_or(None), derive_audit_statuses(log_entries)
            )
        ),
    )
