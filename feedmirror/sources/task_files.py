"""Parse JSON task files: either a list of tasks, or an object with a ``tasks`` list and optional ``defaults``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmirror.functions.columns import (
    first_matching_label,
    with_column_evaluated_once,
)
from feedmirror.functions.documents import (
    JsonField,
    build_variant_schema,
    with_json_columns,
)
from feedmirror.sources.spreading import repartition_for_parsing
from feedmirror.sources.wire import ATOM, SINGLE_RESPONSE

DEFAULT_PAGE_SIZE = 2000
DEFAULT_PARQUET_PATH = "out/output.parquet"

# The JSON path, type and default value of each task column.
TASK_SCHEMA = {
    "entity_id": JsonField("entity.entity_id", "bigint"),
    "source_instance": JsonField("entity.source_instance"),
    "entity_name": JsonField("entity.entity_name"),
    "status_id": JsonField("entity.status_id", "bigint", 1),
    "running_status": JsonField("entity.running_status", "bigint", 0),
    "source_type": JsonField("entity.source_type", "string", SINGLE_RESPONSE),
    "pool_id": JsonField("entity.pool_id", "bigint", 1),
    "order_id": JsonField("entity.order_id", "bigint", 1),
    "delta_enabled": JsonField("entity.delta_enabled", "bigint", 1),
    "business_keys": JsonField("entity.business_keys", "array<string>", []),
    "credential": JsonField("source.credential"),
    "response_format": JsonField("source.response_format", "string", ATOM),
    "url_init": JsonField("source.urls.init"),
    "url_delta": JsonField("source.urls.delta"),
    "start_date": JsonField("source.selection.start_date"),
    "selection_filter": JsonField("source.selection.filter"),
    "landing_container": JsonField("bronze.landing.container"),
    "landing_directory": JsonField("bronze.landing.directory"),
    "archive_enabled": JsonField("bronze.archive.enabled", "boolean", False),
    "archive_container": JsonField("bronze.archive.container"),
    "page_size": JsonField("page_size", "bigint", DEFAULT_PAGE_SIZE),
    "parquet_path": JsonField("parquet_path", "string", DEFAULT_PARQUET_PATH),
}
REQUIRED_COLUMNS = ("entity_id", "source_instance", "entity_name", "credential")

# The remaining task settings, keyed by control table column name.
SETTINGS_SCHEMA = {
    "last_run_id": JsonField("entity.last_run_id"),
    "last_error_message": JsonField("entity.last_error_message"),
    "source_metadata_service_url": JsonField("source.urls.metadata"),
    "stage_connection": JsonField("bronze.landing.connection"),
    "parquet_filename": JsonField("bronze.landing.parquet_filename"),
    "add_audit_id": JsonField("bronze.enrichment.add_audit_id", "boolean", True),
    "add_entity_id": JsonField("bronze.enrichment.add_entity_id", "boolean", True),
    "add_extracted_at_utc": JsonField(
        "bronze.enrichment.add_extracted_at_utc", "boolean", True
    ),
    "log_connection": JsonField("bronze.logs.connection"),
    "log_container": JsonField("bronze.logs.container"),
    "log_directory": JsonField("bronze.logs.directory"),
    "log_task_config_filename": JsonField("bronze.logs.task_config_filename"),
    "log_execution_filename": JsonField("bronze.logs.execution_log_filename"),
    "archive_connection": JsonField("bronze.archive.connection"),
    "archive_overwrite": JsonField("bronze.archive.overwrite", "boolean", True),
    "archive_delete_source_after": JsonField(
        "bronze.archive.delete_source_blob_after_archive", "boolean", False
    ),
    "delete_local_file": JsonField("delete_local_file", "boolean", False),
}


def target_schema(section: str) -> dict[str, JsonField]:
    """Return the fields that identify a task's target table, under a top-level ``section`` named after the warehouse."""
    if not section.isidentifier():
        raise ValueError(f"{section!r} is no plain member name")
    return {
        "destination_database": JsonField(f"{section}.destination.replica_database"),
        "destination_schema": JsonField(f"{section}.destination.replica_schema"),
        "destination_table": JsonField(f"{section}.destination.replica_table_name"),
    }


def parse_task_files(
    files_df: DataFrame,
    columns: Iterable[str] = tuple(TASK_SCHEMA),
    **extra_fields: JsonField,
) -> DataFrame:
    """Return one row per task: ``audit_id``, 1-based ``task_no``, ``columns`` with defaults applied, and ``reason``.

    ``reason`` is the validation error for the task's file, or null if the file is valid. One incomplete task
    invalidates the whole file. A file without tasks produces one row with a null ``task_no``. Any
    ``extra_fields`` are extracted as additional columns.
    """
    columns = [*columns, *extra_fields]
    schema = {
        name: (TASK_SCHEMA | SETTINGS_SCHEMA | extra_fields)[name]
        for name in (*columns, *REQUIRED_COLUMNS)
    }
    variant_schema = build_variant_schema(schema.values())
    documents_df = with_json_columns(
        repartition_for_parsing(files_df.select("audit_id", "body"), ["audit_id"]),
        "body",
        as_list=("$", "array<variant>"),
        as_object=("$", "struct<tasks: array<variant>, defaults: string>"),
        defaults=("$.defaults", variant_schema),
    )
    task_array = F.coalesce("as_list", "as_object.tasks")
    structure_checks = {
        "not a JSON list or object": F.isnull("as_list") & F.isnull("as_object"),
        "no list of tasks": task_array.isNull(),
        "defaults is no object": F.isnotnull("as_object.defaults")
        & F.isnull("defaults"),
    }
    # Validate before exploding to avoid copying the whole document into every task row.
    validated_df = documents_df.select(
        "audit_id",
        "defaults",
        first_matching_label(structure_checks).alias("reason"),
        task_array.alias("tasks"),
    )
    exploded_df = validated_df.select(
        "audit_id",
        "defaults",
        "reason",
        F.posexplode_outer("tasks").alias("index", "element"),
    )
    tasks_df = with_column_evaluated_once(
        exploded_df, "task", F.try_variant_get("element", "$", variant_schema)
    ).withColumns(_merge_with_defaults(schema))

    missing_field_error = first_matching_label(
        {f"a task has no {name}": F.isnull(name) for name in REQUIRED_COLUMNS}
    )
    task_error = F.coalesce("reason", F.when(F.isnotnull("index"), missing_field_error))
    # A file's tasks were exploded from a single row, so they fit in one window partition.
    file_error = F.min(task_error).over(Window.partitionBy("audit_id"))
    return tasks_df.select(
        "audit_id",
        (F.col("index") + 1).alias("task_no"),
        *columns,
        file_error.alias("reason"),
    )


def _merge_with_defaults(schema: Mapping[str, JsonField]) -> dict[str, Column]:
    """Build column expressions that deep-merge each task over the file's defaults.

    Objects are merged field by field; any other value, including null, overrides the default. A default
    therefore applies only if every parent field in the task is an object or is missing.
    """

    @cache
    def inherits_defaults(path: str) -> Column:
        if not path:
            return F.isnotnull("task")
        is_missing = F.isnull(F.try_variant_get("element", f"$.{path}", "variant"))
        return inherits_defaults(path.rpartition(".")[0]) & (
            F.isnotnull(f"task.{path}") | is_missing
        )

    def resolve_value(path: str) -> Column:
        return F.coalesce(
            f"task.{path}",
            F.when(
                inherits_defaults(path.rpartition(".")[0]), F.col(f"defaults.{path}")
            ),
        )

    return {
        name: field.read(resolve_value(field.path)) for name, field in schema.items()
    }


def get_invalid_files(parsed_df: DataFrame) -> DataFrame:
    """Return the ``audit_id`` and ``reason`` of each file that ``parse_task_files`` rejected."""
    return (
        parsed_df.filter(F.isnotnull("reason")).select("audit_id", "reason").distinct()
    )


def get_valid_tasks(parsed_df: DataFrame) -> DataFrame:
    """Return the tasks from the files that ``parse_task_files`` accepted."""
    return parsed_df.filter(F.isnull("reason") & F.isnotnull("task_no")).drop("reason")
