"""Find workspace folders that no current table version references, and reclaim their storage."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from feedmirror.storage.files import StoragePath
from feedmirror.storage.snapshots import SnapshotTable
from feedmirror.storage.units import LEDGER
from feedmirror.storage.workspace import Workspace

_LISTING_SCHEMA = "table_name string, folder string, size_bytes bigint, may_be_in_progress boolean, removed boolean"

# The maximum folder depth of a table within a workspace.
_MAX_TABLE_DEPTH = 3


def vacuum(workspace: Workspace, remove: bool = False) -> DataFrame:
    """List every data folder not referenced by its table's latest commit, with its size in bytes.

    With ``remove``, also delete the listed folders that were written through this ``workspace`` instance and
    whose writes have ended. DataFrames that still read an old version will then fail. Folders from other runs
    are only listed, for use by a retention policy. They are safe to delete unless ``may_be_in_progress`` is
    true, because a write that started before its table's latest commit can never be committed.
    """
    spark, listing, removed = workspace.spark, [], set()
    for table_name, committed_at, folders in _find_unreferenced_folders(
        workspace, "", _MAX_TABLE_DEPTH
    ):
        for folder in folders:
            path = StoragePath(spark, folder)
            write_ended = workspace.new_folders.has_ended(folder)
            in_progress = (
                path.modified_at() >= committed_at
                if write_ended is None
                else not write_ended
            )
            listing.append((table_name, folder, path.size(), in_progress))
    if remove:
        candidates = {
            folder for _, folder, _, in_progress in listing if not in_progress
        }
        # Recheck references: a write may have committed between listing its folder and checking whether it had ended.
        still_unreferenced = {
            folder
            for *_, folders in _find_unreferenced_folders(
                workspace, "", _MAX_TABLE_DEPTH
            )
            for folder in folders
        }
        removed = workspace.new_folders.remove(candidates & still_unreferenced)
    return spark.createDataFrame(
        [(*entry, entry[1] in removed) for entry in listing], _LISTING_SCHEMA
    )


def _find_unreferenced_folders(
    workspace: Workspace, prefix: str, max_depth: int
) -> Iterator[tuple[str, int, list[str]]]:
    """Yield the name, latest commit time and unreferenced folders of each table whose name starts with ``prefix``."""
    for subfolder in (
        StoragePath(workspace.spark, workspace.path(prefix)).subfolders()
        if max_depth
        else ()
    ):
        name = prefix + subfolder
        if StoragePath(workspace.spark, workspace.path(f"{name}/{LEDGER}")).exists():
            unit_table = workspace.landing(name, unit=())
            yield name, unit_table.ledger.committed_at(), unit_table.unused_folders()
        elif StoragePath(workspace.spark, workspace.path(f"{name}/data")).exists():
            snapshot_table = SnapshotTable(workspace.spark, workspace.path(name))
            yield name, snapshot_table.committed_at(), snapshot_table.unused_folders()
        else:
            yield from _find_unreferenced_folders(workspace, f"{name}/", max_depth - 1)
