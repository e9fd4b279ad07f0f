"""Replica definitions: each entity's landed columns, their types, and whether the entity can be merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmirror.functions.text import split_keys
from feedmirror.operators.control import replica_name
from feedmirror.operators.extracts import EXTRACT_KEY, Extracts
from feedmirror.operators.keyed import first_per_key
from feedmirror.sources.responses import AUDIT_FIELD

# Change feed fields that hold each record's change mode and its sequence number within a key and run.
CHANGE_MODE_FIELD = "ODQ_CHANGEMODE"
COUNTER_FIELD = "ODQ_ENTITYCNTR"


def _get_current_columns(responses: DataFrame, control: DataFrame) -> DataFrame:
    """For each control row with landed data, return the ``columns`` of the first record in its latest load."""
    columns = F.when(
        F.col("page_no") == 1, F.array_append(F.get("field_names", 0), AUDIT_FIELD)
    )
    first_pages = (
        Extracts.with_names(responses, columns=columns)
        .first_pages()
        .select(*EXTRACT_KEY, "columns")
    )
    targets = control.select(
        "entity_id",
        split_keys("key_columns").alias("business_keys"),
        replica_name().alias("replica_name"),
    )
    return first_per_key(first_pages, ["entity_id"], [F.desc("audit_id")]).join(
        targets, "entity_id"
    )


def replica_definitions(
    responses: DataFrame, control: DataFrame, properties: DataFrame
) -> DataFrame:
    """Return one row per entity and replica column. Columns not in ``properties`` default to nullable strings."""
    columns = _get_current_columns(responses, control).select(
        "*", F.posexplode("columns").alias("index", "column_name")
    )
    declared_columns = properties.withColumnRenamed("property_name", "column_name")
    is_audit_field = F.col("column_name") == AUDIT_FIELD
    return columns.join(
        declared_columns.filter(~is_audit_field), ["entity_id", "column_name"], "left"
    ).select(
        "entity_id",
        (F.col("index") + 1).alias("ordinal"),
        "column_name",
        F.coalesce(
            "column_type", F.when(is_audit_field, "bigint").otherwise("string")
        ).alias("column_type"),
        F.coalesce("is_nullable", F.lit(True)).alias("is_nullable"),
        F.array_contains("business_keys", F.col("column_name")).alias("is_key"),
        "replica_name",
    )


def check_merge_readiness(responses: DataFrame, control: DataFrame) -> DataFrame:
    """Return each entity's load mode (merge or reload) and any missing columns that a merge requires."""
    has_keys = F.size("business_keys") > 0
    required_columns = F.when(
        has_keys, F.concat("business_keys", F.lit([CHANGE_MODE_FIELD, COUNTER_FIELD]))
    )
    missing_columns = F.sort_array(
        F.array_except(required_columns.otherwise(F.col("business_keys")), "columns")
    )
    return _get_current_columns(responses, control).select(
        "entity_id",
        "audit_id",
        F.when(has_keys, "merge").otherwise("reload").alias("load_mode"),
        missing_columns.alias("missing_columns"),
        (F.size(missing_columns) == 0).alias("can_load"),
    )
