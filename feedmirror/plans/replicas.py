"""Jobs for typed entity replicas: incremental loads, schema migration and publishing per-entity tables.

The replicas are shared with the scheduled run. Existing replicas in the input tables
``replica_definitions`` and ``entity_replicas`` are imported by the first job that finds them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmirror.functions.columns import first_matching_label
from feedmirror.functions.edm import VALUE_COLUMNS
from feedmirror.functions.text import split_keys, drop_blanks
from feedmirror.operators import replica_rules
from feedmirror.operators.control import FAILED
from feedmirror.operators.entity_replicas import (
    INSERTED,
    UPDATED,
    EntityReplicas,
    unpivot_rows,
    with_inferred_columns,
)
from feedmirror.operators.extract_audit import compute_watermarks
from feedmirror.operators.extracts import EXTRACT_KEY, Extracts
from feedmirror.operators.keyed import (
    first_per_key,
    lookup,
    update_matched,
    update_where,
    with_keys_in,
)
from feedmirror.operators.replica_rules import EntityRules
from feedmirror.operators.tasks import with_outcomes
from feedmirror.operators.typed_tables import profile_typed_tables, write_typed_tables
from feedmirror.plans.feeds import ENTITY_RULES
from feedmirror.plans.job_tables import JobTables
from feedmirror.plans.replication import land_task_files
from feedmirror.session import run_concurrently
from feedmirror.sources.http import Fetcher
from feedmirror.sources.metadata import parse_declared_types
from feedmirror.storage import stage
from feedmirror.storage.files import StoragePath

TYPED_REPLICAS = "typed_replicas"
CATALOGUE = "typed_table_files"
PUBLISHED_TABLES_DIR = "typed_tables"

_ENTITY_KEY = ["entity_id"]


def replicate_all_entities_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all landed records into the stored replicas, using the types and keys each was created with.

    Returns all replicas unpivoted to one row per value. Failed extracts and entities without a replica are
    reported, and delta tokens are saved only after the load.
    """
    tables = JobTables(spark, data_dir, output_dir)
    responses = tables.read("response_pages")
    replicas, extracts = run_concurrently(
        spark, lambda: _open_replicas(tables), lambda: Extracts.staged(responses)
    )
    definitions = replicas.definitions()
    unmatched_entities = (
        lookup(extracts.pages, definitions, _ENTITY_KEY, "left_anti")
        .select(_ENTITY_KEY)
        .distinct()
    )
    run_concurrently(
        spark,
        lambda: replicas.load(extracts.batches(), definitions),
        lambda: tables.publish_all(
            incremental_failed_extracts=extracts.failures(),
            entities_without_replica=unmatched_entities,
        ),
    )
    _save_tokens(
        tables,
        lookup(compute_watermarks(extracts), definitions, _ENTITY_KEY, "left_semi"),
    )
    id_columns = (
        "entity_id",
        "row_id",
        "page_id",
        "record_no",
        "column_name",
        "audit_id",
    )
    return unpivot_rows(replicas.table.read()).select(*id_columns, *VALUE_COLUMNS)


def task_file_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fetcher: Fetcher | None = None,
) -> DataFrame:
    """Run task files like ``task_file_run``, load the records by the tasks' business keys, then advance delta tokens.

    Returns load metrics for each entity that returned records. An entity is rejected if it has no replica or a
    business key is missing from the replica's schema: its tasks fail and their tokens do not advance.
    """
    tables = JobTables(spark, data_dir, output_dir)
    replicas, (tasks, extracts) = run_concurrently(
        spark, lambda: _open_replicas(tables), lambda: land_task_files(tables, fetcher)
    )
    tasks_with_records = lookup(
        tasks.filter("has_url"), extracts.first_pages(), EXTRACT_KEY, "left_semi"
    )
    loads = stage(_plan_loads(tasks_with_records, replicas))
    is_rejected = F.isnotnull("refusal")
    written_rows = replicas.load(
        extracts.batches(),
        loads.filter(~is_rejected).select(
            *replica_rules.DEFINITION_COLUMNS, "match_on"
        ),
    )

    outcomes = with_outcomes(tasks.withColumn("unmoved", F.col("delta_url")), extracts)
    outcomes = lookup(
        outcomes, loads.select("entity_id", "refusal"), _ENTITY_KEY, "left"
    )
    failure_updates = {
        "running_status": F.lit(FAILED),
        "error": F.coalesce("error", "refusal"),
        "delta_url": F.col("unmoved"),
    }
    states = update_where(outcomes, is_rejected, failure_updates).drop(
        "unmoved", "refusal"
    )
    tables.landing("task_states", ["audit_id"]).land(states)

    load_metrics = written_rows.groupBy(_ENTITY_KEY).agg(
        *(
            F.count_if(F.col("effect") == action).alias(f"{action}_rows")
            for action in (INSERTED, UPDATED)
        ),
        F.count("*").alias("replica_rows"),
    )
    report = (
        loads.join(load_metrics, _ENTITY_KEY, "left")
        .join(compute_watermarks(extracts), _ENTITY_KEY)
        .fillna(0)
    )
    report = update_where(
        report,
        is_rejected,
        {"replica_rows": F.col("row_count"), "delta_token": F.lit(None)},
    )
    return report.select(
        "entity_id",
        "audit_id",
        F.when(is_rejected, "refused")
        .when(F.size("match_on") > 0, "merge")
        .otherwise("reload")
        .alias("load_mode"),
        "inserted_rows",
        "updated_rows",
        (F.col("row_count") + F.col("inserted_rows") - F.col("replica_rows")).alias(
            "deleted_rows"
        ),
        "replica_rows",
        F.coalesce("delta_token", "delta_url").alias("delta_url"),
    )


def merge_rules_per_entity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Mapping[str, EntityRules] = ENTITY_RULES,
) -> DataFrame:
    """Rebuild all keyed entities in one pass, using each entity's ordering fields and delete marker.

    ``rules`` is keyed by entity name. Returns one row per field of each retained record, with typed values.
    """
    tables = JobTables(spark, data_dir, output_dir)
    control, responses, metadata = tables.read_all(
        "control_rows", "response_pages", "service_metadata"
    )
    keyed_entities = control.filter(F.size(split_keys("key_columns")) > 0)
    definitions = replica_rules.with_entity_rules(
        replica_rules.build_definitions_from_control(
            keyed_entities, parse_declared_types(metadata)
        ),
        keyed_entities,
        rules,
    )
    extracts = Extracts.staged(
        lookup(responses, keyed_entities, _ENTITY_KEY, "left_semi")
    )
    merged, _ = run_concurrently(
        spark,
        lambda: EntityReplicas(tables, "ruled_replicas").load(
            extracts.batches(), definitions, from_empty=True
        ),
        lambda: tables.publish("ruled_failed_extracts", extracts.failures()),
    )
    return unpivot_rows(merged, "field_name").select(
        "entity_id", "audit_id", "page_no", "record_no", "field_name", *VALUE_COLUMNS
    )


def migrate_replicas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate replicas whose metadata or business keys changed, and return all replicas with one row per value.

    Rows dropped because of a key change go to ``typed_replicas_quarantine``. Changes are recorded in
    ``typed_replicas_migrations``.
    """
    tables = JobTables(spark, data_dir, output_dir)
    replicas, (control, metadata) = _open_replicas(tables), tables.read_all(
        "control_rows", "service_metadata"
    )
    replica_control = (
        replicas.definitions().select(_ENTITY_KEY).join(control, _ENTITY_KEY, "left")
    )
    replicas.migrate(
        replica_rules.build_definitions_from_control(
            replica_control, parse_declared_types(metadata)
        )
    )
    column_name = F.col("column_name")
    return unpivot_rows(
        lookup(replicas.table.read(), replicas.definitions(), _ENTITY_KEY)
    ).select(
        *("entity_id", "row_id", column_name, "audit_id"),
        F.col("edm_types")[column_name].alias("edm_type"),
        F.array_contains("keys", column_name).alias("is_key"),
        *VALUE_COLUMNS,
    )


def publish_typed_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each replica as a separate typed table, and return a column profile of the written files.

    The table ``typed_table_files`` maps each entity to its files. Rows without a definition are reported.
    """
    tables = JobTables(spark, data_dir, output_dir)
    replicas = _open_replicas(tables)
    unmatched_rows = lookup(
        tables.read("entity_replicas"), replicas.definitions(), _ENTITY_KEY, "left_anti"
    )
    catalogue, _ = run_concurrently(
        spark,
        lambda: publish_tables(tables, replicas),
        lambda: tables.publish(
            "rows_without_definition", unmatched_rows.select("entity_id", "row_id")
        ),
    )
    return profile_typed_tables(catalogue)


def publish_tables(
    tables: JobTables, replicas: EntityReplicas, only: DataFrame | None = None
) -> DataFrame:
    """Write new tables for all replicas, or for the entities in ``only``, and return the committed catalogue."""
    catalogue = tables.table(CATALOGUE)
    definitions = replicas.definitions()
    if only is not None:
        definitions = with_keys_in(definitions, only, _ENTITY_KEY)
    schemaless_rows = replicas.table.read(
        only=definitions.filter(F.isnull("columns")).select(_ENTITY_KEY)
    )
    output_path = (
        StoragePath(tables.spark, tables.path(PUBLISHED_TABLES_DIR)).as_prefix()
        + f"{uuid.uuid4().hex}/tables"
    )
    files = write_typed_tables(
        replicas.table,
        stage(with_inferred_columns(definitions, schemaless_rows)),
        output_path,
    )
    if catalogue.exists():
        files = files.union(
            lookup(catalogue.read(), definitions, _ENTITY_KEY, "left_anti")
        )
    return catalogue.publish(files)


def _open_replicas(tables: JobTables) -> EntityReplicas:
    definitions, rows = tables.read_all("replica_definitions", "entity_replicas")
    replicas = EntityReplicas(tables, TYPED_REPLICAS)
    replicas.adopt(replica_rules.build_definitions_from_columns(definitions), rows)
    return replicas


def _plan_loads(tasks_with_records: DataFrame, replicas: EntityReplicas) -> DataFrame:
    """Return each entity's latest task with its merge keys (``match_on``), replica metadata and any ``refusal``."""
    latest_tasks = first_per_key(
        tasks_with_records, _ENTITY_KEY, [F.desc("audit_id"), F.desc("task_no")]
    )
    latest_tasks = latest_tasks.select(
        "entity_id",
        "audit_id",
        "delta_url",
        drop_blanks("business_keys").alias("match_on"),
    )
    rejection_rules = {
        "The entity has no stored replica": F.isnull("row_count"),
        "A business key is no column of the replica": F.array_size(
            F.array_except("match_on", "columns")
        )
        > 0,
    }
    return latest_tasks.join(replicas.table.contents(), _ENTITY_KEY, "left").withColumn(
        "refusal", first_matching_label(rejection_rules)
    )


def _save_tokens(tables: JobTables, watermarks: DataFrame) -> None:
    """Upsert tokens from ``compute_watermarks`` into ``replica_tokens``, and update control rows for the next run."""
    tokens = stage(
        watermarks.select(
            "entity_id", F.col("delta_token").alias("source_delta_url")
        ).dropna()
    )
    existing_tokens = tables.table("replica_tokens").read_or(tokens)
    outputs = {
        "replica_tokens": tokens.union(
            existing_tokens.join(tokens, _ENTITY_KEY, "left_anti")
        )
    }
    if tables.has("control_rows"):
        outputs["control_rows"] = update_matched(
            tables.read("control_rows"), tokens, _ENTITY_KEY
        )
    tables.publish_all(**outputs)
