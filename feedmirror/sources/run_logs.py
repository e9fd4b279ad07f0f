"""Parse JSON Lines run logs and recover records from corrupt lines."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmirror.functions.documents import (
    JsonField,
    build_variant_schema,
    with_json_columns,
)
from feedmirror.functions.edm import to_timestamp
from feedmirror.sources.spreading import repartition_for_parsing

# The JSON path and type of each log column.
LOG_SCHEMA = {
    "entry_id": JsonField("Id", "bigint"),
    "run_guid": JsonField("Guid"),
    "job_name": JsonField("JobName"),
    "log_level": JsonField("level"),
    "message": JsonField("message"),
    "logged_at": JsonField("timestamp"),
    "entity_id": JsonField("context.entity_id", "bigint"),
    "error": JsonField("context.error"),
    "batch_rows": JsonField("context.batch_rows", "bigint"),
    "total_rows": JsonField("context.total_rows", "bigint"),
}

# Log messages for a run's lifecycle events.
JOB_STARTED = "Main started"
TASK_START = "Task start"
BATCH_WRITTEN = "Parquet batch written"
TASK_SUCCESS = "Task success"
TASK_FAILED = "Task failed"
JOB_FINISHED = "Job finished"

# The prefix of every record, used to find record boundaries within a line.
RECORD_MARKER = '{"Id": '


def parse_log_lines(
    lines_df: DataFrame, columns: Iterable[str] = tuple(LOG_SCHEMA)
) -> DataFrame:
    """Parse ``raw_line``, adding ``entry_id`` and the requested ``columns`` of ``LOG_SCHEMA``.

    A line is valid if it is exactly one JSON object with an integer ``Id``. For any other line all added
    columns are null, so a null ``entry_id`` identifies a corrupt line.
    """
    return _parse_json_records(
        repartition_for_parsing(lines_df, ["audit_id", "line_no"]), columns
    )


def _parse_json_records(lines_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    schema = {name: LOG_SCHEMA[name] for name in ("entry_id", *columns)}
    parsed_df = with_json_columns(
        lines_df, "raw_line", record=("$", build_variant_schema(schema.values()))
    )
    parsed_df = parsed_df.withColumn(
        "entry_id", schema.pop("entry_id").read_from("record")
    )
    is_valid = F.isnotnull("entry_id")
    parsed_df = parsed_df.withColumns(
        {
            name: F.when(is_valid, field.read_from("record"))
            for name, field in schema.items()
        }
    )
    if "logged_at" in schema:
        parsed_df = parsed_df.withColumn("logged_at", to_timestamp(F.col("logged_at")))
    return parsed_df.drop("record")


def salvage_records(lines_df: DataFrame) -> DataFrame:
    """Split corrupt lines before each record marker and parse each fragment separately.

    A writer that crashes mid-record leaves no newline, so the next intact record ends up on the same line.
    """
    marker_pattern = rf"\Q{RECORD_MARKER}\E"
    candidates_df = parse_log_lines(
        lines_df.filter(F.col("raw_line").contains(RECORD_MARKER)), []
    )
    corrupt_df = (
        candidates_df.filter(F.isnull("entry_id"))
        .select("audit_id", "line_no", "raw_line")
        .distinct()
    )
    fragments_df = (
        corrupt_df.select(
            "audit_id",
            "line_no",
            F.posexplode(F.split("raw_line", marker_pattern)).alias("piece_no", "rest"),
        )
        .filter(F.col("piece_no") > 0)
        .withColumn("raw_line", F.concat(F.lit(RECORD_MARKER), "rest"))
    )
    return _parse_json_records(fragments_df, ["log_level", "message"]).select(
        "audit_id",
        "line_no",
        "piece_no",
        F.regexp_substr("rest", F.lit(r"\A\d{1,18}(?!\d)"))
        .cast("bigint")
        .alias("entry_id"),
        F.isnotnull("entry_id").alias("intact"),
        "log_level",
        "message",
    )
