"""Sync task files into the control table. Matched rows are updated; new rows are never inserted."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmirror.functions.documents import JsonField
from feedmirror.functions.text import cleaned, join_keys
from feedmirror.operators.control_updates import ENTITY_KEY, with_trimmed_instance
from feedmirror.operators.keyed import first_per_key, lookup, update_matched
from feedmirror.sources.task_files import (
    SETTINGS_SCHEMA,
    parse_task_files,
    get_valid_tasks,
)

# Mappings from control column to task column. RUN_SETTINGS is the subset that controls run execution.
RUN_SETTINGS = {
    "pool_id": "pool_id",
    "order_id": "order_id",
    "key_columns": "business_keys",
    "source_url_init": "url_init",
    "source_delta_url": "url_delta",
    "archive_enabled": "archive_enabled",
}
ALL_SETTINGS = {
    **RUN_SETTINGS,
    "source_type": "source_type",
    "response_format": "response_format",
    "delta_indicator": "delta_enabled",
    "source_connection_details": "credential",
    "stage_container": "landing_container",
    "stage_directory": "landing_directory",
    "archive_container": "archive_container",
    "local_parquet_path": "parquet_path",
    **{name: name for name in SETTINGS_SCHEMA},
}

_STATUS_COLUMNS = ("status_id", "running_status")


def tasks_as_control_rows(
    files: DataFrame, settings: Mapping[str, str], **extra_fields: JsonField
) -> DataFrame:
    """Map the status, selection, ``settings`` and ``extra_fields`` of valid tasks to the control table schema."""
    required_columns = [
        *ENTITY_KEY,
        *_STATUS_COLUMNS,
        "start_date",
        "selection_filter",
        *settings.values(),
    ]
    tasks = with_trimmed_instance(
        get_valid_tasks(parse_task_files(files, required_columns, **extra_fields))
    )
    data_types, settings = dict(tasks.dtypes), {
        **settings,
        **{name: name for name in extra_fields},
    }
    selection = F.to_json(
        F.struct("start_date", F.col("selection_filter").alias("filter")),
        {"ignoreNullFields": True},
    )
    return tasks.select(
        "audit_id",
        "task_no",
        *ENTITY_KEY,
        *_STATUS_COLUMNS,
        F.nullif(selection, F.lit("{}")).alias("selection_json"),
        *(
            _format_as_string(source, data_types[source]).alias(name)
            for name, source in settings.items()
        ),
    )


def _format_as_string(name: str, data_type: str) -> Column:
    """Format a column as a string: trim strings, join arrays, cast numbers, and encode booleans as 1 or 0."""
    if data_type == "string":
        return cleaned(name)
    return (
        join_keys(name)
        if data_type == "array<string>"
        else F.col(name).cast("bigint").cast("string")
    )


def sync_tasks(
    control: DataFrame, tasks: DataFrame, keep_if_null: Collection[str] = ()
) -> DataFrame:
    """Update each control row from its latest task (see ``tasks_as_control_rows``) and add ``synced_from``.

    Nulls overwrite existing values, except in the ``keep_if_null`` columns.
    """
    latest_tasks = first_per_key(
        tasks, ENTITY_KEY, [F.desc("audit_id"), F.desc("task_no")]
    ).drop("task_no")
    return update_matched(
        control,
        latest_tasks.withColumnRenamed("audit_id", "synced_from"),
        ENTITY_KEY,
        keep_if_null,
    )


def _with_is_known(tasks: DataFrame, control: DataFrame) -> DataFrame:
    control_keys = control.select(*ENTITY_KEY, F.lit(True).alias("is_known"))
    return lookup(
        with_trimmed_instance(tasks), control_keys, ENTITY_KEY, "left"
    ).fillna(False, "is_known")


def sync_totals(control: DataFrame, tasks: DataFrame) -> DataFrame:
    """Count the ``total``, ``synced`` and ``failed`` (no matching control row) tasks in each task file."""
    is_known = F.col("is_known")
    by_file = _with_is_known(tasks, control).groupBy("audit_id")
    return by_file.agg(
        F.count("*").alias("total"),
        F.count_if(is_known).alias("synced"),
        F.count_if(~is_known).alias("failed"),
    )


def count_synced_tasks(
    control: DataFrame, tasks: DataFrame, only: DataFrame
) -> DataFrame:
    """Count each task file's tasks, those selected for sync, and how many of those match a control row.

    ``only`` restricts a file to the entities listed for its ``audit_id``. If none are listed, all are selected.
    """
    join_keys = ["audit_id", "entity_id"]
    allowlist = only.select(*join_keys).distinct().withColumn("is_listed", F.lit(True))
    is_listed = F.col("is_listed")
    is_known = F.col("is_known")
    counts = (
        lookup(_with_is_known(tasks, control), allowlist, join_keys, "left")
        .groupBy("audit_id")
        .agg(
            F.count("task_no").alias("task_count"),
            F.count_if(is_known).alias("known"),
            F.count_if(is_listed).alias("listed"),
            F.count_if(is_listed & is_known).alias("listed_and_known"),
        )
    )
    has_allowlist = F.col("id_count") > 0
    selected_count = F.when(has_allowlist, F.col("listed")).otherwise(
        F.col("task_count")
    )
    matched_count = F.when(has_allowlist, F.col("listed_and_known")).otherwise(
        F.col("known")
    )
    return (
        counts.join(
            allowlist.groupBy("audit_id").agg(F.count("*").alias("id_count")),
            "audit_id",
            "left",
        )
        .fillna(0)
        .select(
            "audit_id",
            "id_count",
            "task_count",
            selected_count.alias("chosen_count"),
            matched_count.alias("matched_count"),
            (selected_count - matched_count).alias("unmatched_count"),
        )
    )
