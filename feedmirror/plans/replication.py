"""Jobs that load stored entity responses into landing tables and replicas."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmirror.functions.text import trimmed
from feedmirror.operators import replica_rules
from feedmirror.operators.definitions import replica_definitions
from feedmirror.operators.entity_replicas import (
    EntityReplicas,
    to_typed_table,
    get_entity_columns,
)
from feedmirror.operators.extract_audit import compute_watermarks
from feedmirror.operators.extracts import EXTRACT_KEY, Extracts, filter_to_latest_run
from feedmirror.operators.keyed import (
    lookup,
    update_matched,
    with_keys_in,
    without_keys_in,
)
from feedmirror.operators.merge import merge, merge_null_safe
from feedmirror.operators.tasks import (
    prepare_tasks,
    build_fetch_requests,
    filter_task_responses,
    with_audit_columns,
    with_outcomes,
)
from feedmirror.plans.feeds import (
    INSPECTION_ANSWERS,
    PURCHASE_LINES,
    PURCHASE_RULES,
    STOCK,
    STOCK_RULES,
    Feed,
)
from feedmirror.plans.fetching import add_responses
from feedmirror.plans.job_tables import JobTables
from feedmirror.session import run_concurrently
from feedmirror.sources.http import Fetcher
from feedmirror.sources.metadata import parse_declared_properties
from feedmirror.sources.responses import explode_fields, explode_records
from feedmirror.sources.task_files import (
    get_invalid_files,
    parse_task_files,
    get_valid_tasks,
)
from feedmirror.storage import checkpointed

_RECORD_KEY = ("entity_id", "audit_id", "page_no", "record_no")


def _read_entity_responses(tables: JobTables, control: DataFrame) -> DataFrame:
    return lookup(tables.read("response_pages"), control, ["entity_id"], "left_semi")


def _land_feed(tables: JobTables, feed: Feed) -> tuple[Extracts, DataFrame]:
    """Land a feed's records with its declared fields as string columns, and report its failed extracts."""

    def select_declared_fields(fields: Column) -> Column:
        return F.struct(
            *(fields[field].alias(column) for column, field in feed.fields.items())
        )

    entities = tables.read("control_rows").filter(
        trimmed("source_entity") == feed.source_entity
    )
    extracts = Extracts.staged(
        _read_entity_responses(tables, entities), select_declared_fields
    )
    records = extracts.landed_records().select(*_RECORD_KEY, "page_id", "fields.*")
    table_prefix = feed.source_entity.lower()
    landed, _ = run_concurrently(
        tables.spark,
        lambda: tables.landing(f"{table_prefix}_feed_landing", EXTRACT_KEY).land(
            records
        ),
        lambda: tables.publish(f"{table_prefix}_failed_extracts", extracts.failures()),
    )
    return extracts, landed


def replicate_delta_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the stock change feed from link-paginated JSON into the typed replica, and return the replica."""
    tables = JobTables(spark, data_dir, output_dir)
    extracts, landed = _land_feed(tables, STOCK)
    rules = replace(STOCK_RULES, tie_breakers=["page_id", "record_no"])
    merged = tables.publish(
        "stock_replica", merge(tables.read("stock_replica"), landed, rules)
    )
    # Save delta tokens only after the merge; otherwise a failed merge would permanently skip those changes.
    tokens = (
        compute_watermarks(extracts)
        .select("entity_id", F.col("delta_token").alias("source_delta_url"))
        .dropna()
    )
    tables.publish(
        "control_rows",
        update_matched(tables.read("control_rows"), tokens, ["entity_id"]),
    )
    return merged


def replicate_form_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the inspection form from Atom responses, overwriting each entity's rows with its latest snapshot.

    An entity whose extracts are all empty or failed keeps its existing rows.
    """
    tables = JobTables(spark, data_dir, output_dir)
    _, landed = _land_feed(tables, INSPECTION_ANSWERS)
    snapshot = filter_to_latest_run(landed.drop("page_id"))
    table = tables.table("inspection_answers")
    if table.exists():
        snapshot = without_keys_in(table.read(), landed, ["entity_id"]).unionByName(
            snapshot
        )
    return table.publish(snapshot)


def replicate_offset_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert purchase lines from offset-paginated responses into a typed table, deduplicating overlapping pages."""
    tables = JobTables(spark, data_dir, output_dir)
    _, landed = _land_feed(tables, PURCHASE_LINES)
    table = tables.table("purchase_lines")
    merged = merge_null_safe(table.read_or(None), landed, PURCHASE_RULES)
    return table.publish(merged.select("entity_id", *PURCHASE_LINES.fields, "audit_id"))


def replicate_all_entities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild every entity's replica from all of its extracts, and return one row per retained field."""
    tables = JobTables(spark, data_dir, output_dir)
    control = tables.read("control_rows")
    extracts = Extracts.staged(_read_entity_responses(tables, control))
    definitions = replica_rules.build_definitions_from_control(control)
    replicas, _ = run_concurrently(
        spark,
        lambda: EntityReplicas(tables, "text_replicas").load(
            extracts.batches(), definitions, from_empty=True
        ),
        lambda: tables.publish("backfill_failed_extracts", extracts.failures()),
    )
    return explode_fields(replicas.select(*_RECORD_KEY, "fields"))


def land_and_stamp(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the records of all known entities with their configured audit columns, and read them back."""
    tables = JobTables(spark, data_dir, output_dir)
    control, runs = tables.read_all("control_rows", "job_runs")
    pages = with_audit_columns(
        Extracts.staged(_read_entity_responses(tables, control)).batches(),
        control,
        runs,
    )
    landed = tables.landing("landing", EXTRACT_KEY).land(explode_records(pages))
    return landed.select(
        *_RECORD_KEY,
        F.size("fields").alias("field_count"),
        "stamp_audit_id",
        "stamp_entity_id",
        "stamp_extracted_at",
    )


def onboard_entities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive and store each entity's replica definition from its landed columns, metadata and keys."""
    tables = JobTables(spark, data_dir, output_dir)
    responses, control, metadata = tables.read_all(
        "response_pages", "control_rows", "service_metadata"
    )
    return tables.publish(
        "onboarded_columns",
        replica_definitions(responses, control, parse_declared_properties(metadata)),
    )


def export_entity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    entity_id: int,
    replicas: str = "typed_replicas",
) -> DataFrame:
    """Publish an onboarded entity's replica as a standalone typed table under its destination name.

    ``replicas`` selects the source table: ``typed_replicas`` (scheduled run) or ``text_replicas`` (backfill).
    """
    tables = JobTables(spark, data_dir, output_dir)
    columns = get_entity_columns(tables.table("onboarded_columns").read(), entity_id)
    typed_df = to_typed_table(
        EntityReplicas(tables, replicas).of_entity(entity_id), columns
    )
    return tables.publish(f"exports/{columns[0].replica_name or entity_id}", typed_df)


def task_file_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fetcher: Fetcher | None = None,
) -> DataFrame:
    """Run the tasks in each valid task file whose run has responses, storing their state in ``task_states``.

    If ``fetcher`` is given, process the files whose run has no responses yet instead, and call the services.
    """
    tables = JobTables(spark, data_dir, output_dir)
    tasks, extracts = land_task_files(tables, fetcher)
    states = tables.landing("task_states", ["audit_id"]).land(
        with_outcomes(tasks, extracts)
    )
    return states.select(
        "audit_id",
        "task_no",
        "entity_id",
        "run_position",
        "running_status",
        "rows_landed",
        "delta_url",
    )


def land_task_files(
    tables: JobTables, fetcher: Fetcher | None
) -> tuple[DataFrame, Extracts]:
    """Land the records for valid task files, report invalid files, and return the tasks and extracts."""
    responses, files = tables.read_all("response_pages", "task_files")
    selected_files = (without_keys_in if fetcher else with_keys_in)(
        files, responses, ["audit_id"]
    )
    parsed_files = checkpointed(parse_task_files(selected_files))
    tasks = prepare_tasks(get_valid_tasks(parsed_files))
    if fetcher:
        responses = add_responses(tables, build_fetch_requests(tasks), fetcher)
    extracts = Extracts.staged(filter_task_responses(responses, tasks))
    run_concurrently(
        tables.spark,
        lambda: tables.landing("task_file_landing", EXTRACT_KEY).land(
            extracts.landed_records()
        ),
        lambda: tables.publish("invalid_task_files", get_invalid_files(parsed_files)),
    )
    return tasks, extracts
