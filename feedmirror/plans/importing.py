"""Jobs that ingest raw files into the input tables used by other jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmirror.operators.casting import (
    conform_to_schema,
    infer_landing_schema,
    sanitise_column_names,
)
from feedmirror.operators.keyed import first_per_key
from feedmirror.operators.ordered import with_row_number
from feedmirror.plans.job_tables import JobTables
from feedmirror.sources import folders
from feedmirror.sources.tables import SCHEMAS


def create_missing_tables(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Create an empty table for each missing input. A new installation needs only ``control_rows``."""
    tables = JobTables(spark, data_dir, output_dir)
    missing = [name for name in SCHEMAS if not tables.has(name)]
    for name in missing:
        tables.publish(name, spark.createDataFrame([], SCHEMAS[name]).limit(0))
    return spark.createDataFrame([(name,) for name in missing], "created_table string")


def import_run_logs(
    spark: SparkSession, data_dir: str, output_dir: str, folder: str
) -> DataFrame:
    """Append new lines from JSON Lines files to ``run_log_lines``, and report lines without an ``audit_id``."""
    tables = JobTables(spark, data_dir, output_dir)
    log_lines = folders.read_log_files(spark, folder)
    numbered_lines = with_row_number(
        log_lines.filter(F.isnotnull("audit_id")), ["audit_id"], ["position"], "line_no"
    )
    new_lines = numbered_lines.select(
        "audit_id", F.col("line_no").cast("int"), "raw_line"
    )
    if tables.has("run_log_lines"):
        new_lines = new_lines.join(
            tables.read("run_log_lines"), ["audit_id", "line_no"], "left_anti"
        )
    tables.publish(
        "unattributed_log_lines",
        log_lines.filter(F.isnull("audit_id")).select("position.file_path", "raw_line"),
    )
    return tables.table("run_log_lines").append(new_lines)


def import_task_files(
    spark: SparkSession, data_dir: str, output_dir: str, folder: str
) -> DataFrame:
    """Publish the latest JSON file per run in ``folder`` as ``task_files``, skipping filenames without a run ID."""
    documents = folders.read_task_documents(spark, folder).filter(
        F.isnotnull("audit_id")
    )
    latest = first_per_key(
        documents, ["audit_id"], [F.desc("saved_at"), F.desc("body")]
    )
    return JobTables(spark, data_dir, output_dir).publish("task_files", latest)


def import_landed_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    folder: str,
    table: str,
    safe_names: bool = False,
    append: bool = False,
) -> DataFrame:
    """Load a folder of Parquet files with schema drift into ``table`` as strings, ready to cast and merge.

    Every row must have its run's ``audit_id``. Only that column stays numeric, so run 1000 sorts after run 999.
    ``safe_names`` sanitises the column names. ``append`` adds rows using the schema of the table's first import.
    """
    missing_id_error = F.raise_error(
        F.concat(F.lit("a row has no audit_id in "), "source_file")
    )
    audit_id = F.coalesce(F.col("audit_id").try_cast("bigint"), missing_id_error)
    df = folders.read_parquet_as_text(spark, folder).withColumn("audit_id", audit_id)
    df = sanitise_column_names(df) if safe_names else df
    target_table = JobTables(spark, data_dir, output_dir).table(table)
    if append and target_table.exists():
        return target_table.append(
            conform_to_schema(df, infer_landing_schema(target_table.read()))
        )
    return target_table.publish(df)


def import_storage_listing(
    spark: SparkSession, data_dir: str, output_dir: str, folder: str
) -> DataFrame:
    """Publish a listing of the files under ``folder`` as ``stored_blobs``, treating its subfolders as containers."""
    return JobTables(spark, data_dir, output_dir).publish(
        "stored_blobs", folders.list_blobs(spark, folder)
    )
