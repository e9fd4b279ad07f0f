"""Jobs that find and reclaim storage still used by truncated landing tables and superseded replicas."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmirror.operators.casting import cast_edm_columns
from feedmirror.plans.feeds import INSPECTION_TYPES
from feedmirror.plans.replicas import CATALOGUE, PUBLISHED_TABLES_DIR
from feedmirror.session import run_concurrently
from feedmirror.sources.tables import read_table
from feedmirror.storage import Workspace
from feedmirror.storage.files import StoragePath
from feedmirror.storage.retention import vacuum

_RUN_KEY = ["audit_id"]
_STORAGE_AREAS = {
    "landing": "reloads/landing",
    "replica": "reloads/replica",
    "archive": "reloads/archive",
}


def unused_storage(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """List workspace folders that no current table references, with their size in bytes. Nothing is deleted."""
    workspace = Workspace(spark, output_dir)
    unused_folders = vacuum(workspace).drop("removed")
    return unused_folders.union(
        spark.createDataFrame(
            list(_find_unreferenced_table_folders(workspace)), unused_folders.schema
        )
    )


def _find_unreferenced_table_folders(
    workspace: Workspace,
) -> Iterator[tuple[str, str, int, bool]]:
    """Yield the typed table folders that the catalogue no longer references."""
    catalogue = workspace.table(CATALOGUE)
    referenced_folders = set()
    if catalogue.exists():
        version_folder = F.element_at(F.split("file", "/"), -4)
        referenced_folders = {
            name
            for (name,) in catalogue.read().select(version_folder).distinct().collect()
        }
    for name in (
        set(
            StoragePath(
                workspace.spark, workspace.path(PUBLISHED_TABLES_DIR)
            ).subfolders()
        )
        - referenced_folders
    ):
        folder = workspace.path(f"{PUBLISHED_TABLES_DIR}/{name}")
        storage_path = StoragePath(workspace.spark, folder)
        yield PUBLISHED_TABLES_DIR, folder, storage_path.size(), storage_path.modified_at() >= catalogue.committed_at()


def reclaim_storage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_directory: str | None = "inspection_history",
    remove: bool = True,
) -> DataFrame:
    """Reload the inspection form run by run, vacuum superseded data, and count the rows left in storage.

    Candidates are logged to ``reclaimed_folders`` before deletion. Only folders written by this job are
    deleted, and only if ``remove`` is true. Returns row counts across all data files, by storage area and run.
    """
    workspace = Workspace(spark, output_dir)
    inspections = read_table(spark, data_dir, "inspection_landing")
    for (audit_id,) in sorted(inspections.select(_RUN_KEY).distinct().collect()):
        reload_run(
            workspace,
            inspections.filter(F.col("audit_id") == audit_id),
            "inspections",
            archive_directory,
        )
    workspace.table("reclaimed_folders").append(vacuum(workspace).drop("removed"))
    if remove:
        vacuum(workspace, remove=True)

    def read_remaining_rows(area: str) -> DataFrame:
        folder = workspace.path(_STORAGE_AREAS[area])
        reader = spark.read.schema("audit_id bigint").options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        df = (
            reader.parquet(folder)
            if StoragePath(spark, folder).exists()
            else reader.parquet()
        )
        return df.select(F.lit(area).alias("area"), "audit_id")

    return (
        reduce(DataFrame.union, map(read_remaining_rows, _STORAGE_AREAS))
        .groupBy("area", *_RUN_KEY)
        .agg(F.count("*").alias("row_count"))
    )


def reload_run(
    workspace: Workspace,
    df: DataFrame,
    directory: str,
    archive_directory: str | None = None,
) -> None:
    """Truncate the landing table, land one inspection run, overwrite the replica with it, and archive a copy.

    ``archive_directory`` defaults to ``directory``, the name of the landing directory.
    """
    landing = workspace.landing(f"{_STORAGE_AREAS['landing']}/{directory}", _RUN_KEY)
    archive = workspace.landing(
        f"{_STORAGE_AREAS['archive']}/{archive_directory or directory}", _RUN_KEY
    )
    if landing.exists():
        landing.release(landing.contents().select(_RUN_KEY))
    landed = landing.land(df)
    replica = workspace.table(f"{_STORAGE_AREAS['replica']}/{directory}")
    typed_df = cast_edm_columns(landed, INSPECTION_TYPES)
    run_concurrently(
        workspace.spark, lambda: replica.publish(typed_df), lambda: archive.land(landed)
    )
