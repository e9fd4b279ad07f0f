"""Detect new data in a landing folder. A run may span several files, some of which arrive late.

Progress is therefore tracked by row count per *run file* (the rows of one run in one file), not per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmirror.operators.keyed import lookup
from feedmirror.storage import stage

SOURCE_FILE = "source_file"
RUN_FILE_KEY = ["audit_id", SOURCE_FILE]


def with_source_file(df: DataFrame, table: str) -> DataFrame:
    """Add each row's file path relative to its input table, so it stays stable if the data folder moves.

    The path is empty for single-file tables and for tables that a job has published in full.
    """
    return df.withColumn(
        SOURCE_FILE,
        F.regexp_extract("_metadata.file_path", rf"/{table}\.parquet/(.*)", 1),
    )


def find_changed_run_files(df: DataFrame, processed: DataFrame) -> DataFrame:
    """Find run files that are missing from ``processed`` or differ in ``row_count``. Only ``audit_id`` is read."""
    return stage(
        _count_rows_per_run_file(df)
        .join(processed, [*RUN_FILE_KEY, "row_count"], "left_anti")
        .select(*RUN_FILE_KEY)
    )


def filter_by_run_files(df: DataFrame, run_files: DataFrame) -> DataFrame:
    """Filter ``df`` to the given run files. Parquet statistics let the scan skip runs before the earliest one."""
    recent_rows = df.filter(
        F.col("audit_id") >= run_files.select(F.min("audit_id")).scalar()
    )
    return lookup(recent_rows, run_files, RUN_FILE_KEY, "left_semi")


def find_unloaded_rows(df: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return rows of ``df`` not in ``loaded``, counting duplicates. Only partially loaded run files are diffed."""
    changed_files = find_changed_run_files(df, _count_rows_per_run_file(loaded))
    already_loaded = stage(filter_by_run_files(loaded, changed_files))
    candidate_rows = filter_by_run_files(df, changed_files)
    partial_files = already_loaded.select(*RUN_FILE_KEY).distinct()
    remaining_rows = lookup(
        candidate_rows, partial_files, RUN_FILE_KEY, "left_semi"
    ).exceptAll(already_loaded)
    return lookup(candidate_rows, partial_files, RUN_FILE_KEY, "left_anti").union(
        stage(remaining_rows)
    )


def _count_rows_per_run_file(df: DataFrame) -> DataFrame:
    return df.groupBy(*RUN_FILE_KEY).agg(F.count("*").alias("row_count"))
