"""Input table schemas and helpers for reading the tables from a data folder."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from feedmirror.functions.columns import matching_labels, named, require_columns

# Sentinel values that mark a column as missing from a file, keyed by landed column type.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010ffff\U0010ffff absent'",
    "bigint": "-9223372036854775807L",
    "timestamp_ntz": "TIMESTAMP_NTZ '1000-01-01 00:00:00.000001'",
}

SCHEMAS = {
    # The manually maintained control table: one row per entity, with its source and destination settings.
    "control_rows": """
        entity_id bigint, source_instance string, source_entity string, status_id int, running_status int,
        last_run_id string, last_error_message string, updated_at timestamp_ntz, source_type string,
        response_format string, pool_id string, order_id string, delta_indicator string, key_columns string,
        source_connection_details string, source_metadata_service_url string, source_url_init string,
        source_delta_url string, selection_json string,
        stage_connection string, stage_container string, stage_directory string, parquet_filename string,
        add_audit_id string, add_entity_id string, add_extracted_at_utc string,
        log_connection string, log_container string, log_directory string, log_task_config_filename string,
        log_execution_filename string,
        archive_enabled string, archive_connection string, archive_container string, archive_overwrite string,
        archive_delete_source_after string, local_parquet_path string, delete_local_file string,
        destination_database string, destination_schema string, destination_table string
    """,
    # The audit row created at the start of each run.
    "job_runs": """
        audit_id bigint, run_guid string, source_instance string, job_name string, job_scheduler string,
        started_at timestamp_ntz
    """,
    # Raw HTTP responses, including retries.
    "response_pages": """
        page_id bigint, audit_id bigint, entity_id bigint, page_no int, source_type string,
        response_format string, url string, http_status int, fetched_at timestamp_ntz, body string
    """,
    # The latest EDMX document fetched for each entity.
    "service_metadata": "entity_id bigint, fetched_at timestamp_ntz, body string",
    # The JSON task file that each run started with.
    "task_files": "audit_id bigint, saved_at timestamp_ntz, body string",
    # Task outcomes not yet written back to the control table.
    "task_outcomes": """
        outcome_id bigint, audit_id bigint, entity_id bigint, source_instance string, succeeded boolean,
        error_message string, delta_url string, finished_at timestamp_ntz
    """,
    # Raw lines of each run's JSON Lines log.
    "run_log_lines": "audit_id bigint, line_no int, raw_line string",
    # An object storage listing.
    "stored_blobs": "blob_path string, size_bytes bigint, modified_at timestamp_ntz",
    # The columns, types and keys that each existing replica was created with.
    "replica_definitions": """
        entity_id bigint, created_at timestamp_ntz,
        replica_columns array<struct<column_name: string, edm_type: string, is_key: boolean>>
    """,
    # Replica rows, with values stored as strings.
    "entity_replicas": """
        row_id bigint, entity_id bigint, audit_id bigint, fields array<struct<field_name: string, field_value: string>>
    """,
    # Landed CDC rows from the stock feed, not yet cast from strings.
    "stock_landing": """
        row_id bigint, audit_id bigint, landed_at timestamp_ntz, material_no string, plant string,
        description string, quantity string, pallets string, weight_kg string, blocked string,
        changed_at string, odq_changemode string, odq_entitycntr string
    """,
    # The typed stock replica. The steward column is not in any feed, so merges must preserve it.
    "stock_replica": """
        material_no string, plant string, description string, quantity decimal(38,10), pallets decimal(38,0),
        weight_kg double, blocked boolean, changed_at timestamp_ntz, odq_changemode string,
        odq_entitycntr decimal(38,0), audit_id bigint, steward string
    """,
    # Landed full extracts of the inspection form, which has no business key.
    "inspection_landing": """
        row_num string, inspection_name string, region_name string, location_name string,
        location_code string, inspection_date string, category string, checklist string, section_name string,
        question_code string, question string, answer string, points_awarded string, audit_id bigint
    """,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the table path, ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Read all files of an input table with its declared schema.

    A declared column that is missing from a file is read as null. To prevent silent data corruption,
    raises ``ValueError`` if any non-empty file is missing one of the ``required_columns``.
    """
    path = table_path(data_dir, name)
    if required_columns:
        schema = StructType.fromDDL(SCHEMAS[name])
        require_columns(schema.names, required_columns, name)
        _validate_required_columns(
            spark, path, [schema[column] for column in dict.fromkeys(required_columns)]
        )
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def _validate_required_columns(
    spark: SparkSession, path: str, fields: list[StructField]
) -> None:
    """Read the columns with sentinel defaults that no feed sends, and raise if any row contains one.

    The Parquet statistics of a valid file rule out the sentinels, so tasks only read its footer.
    """
    sentinels = {
        field.name: _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
        for field in fields
    }
    sentinel_fields = [
        StructField(
            field.name, field.dataType, True, {"EXISTS_DEFAULT": sentinels[field.name]}
        )
        for field in fields
    ]
    missing_checks = {
        name: named(name) == F.expr(sentinel) for name, sentinel in sentinels.items()
    }
    invalid_df = (
        spark.read.schema(StructType(sentinel_fields))
        .parquet(path)
        .filter(reduce(operator.or_, missing_checks.values()))
    )
    for file_path, missing_columns in (
        invalid_df.select("_metadata.file_path", matching_labels(missing_checks))
        .orderBy("file_path")
        .take(1)
    ):
        require_columns([], missing_columns, file_path)
