"""The root directory for a job's tables, landing data and streaming checkpoints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from feedmirror.storage.files import CreatedFolderTracker
from feedmirror.storage.scratch import scratch_path
from feedmirror.storage.snapshots import SnapshotTable
from feedmirror.storage.units import UnitTable


class Workspace:
    """A job's storage location. Jobs that share a ``root`` resume from the same tables.

    Without a root, the workspace is a new scratch directory that lasts for the lifetime of the application.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/") if root else scratch_path(spark, "workspace")
        self.new_folders = CreatedFolderTracker(spark)

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside the workspace."""
        return f"{self.root}/{name}"

    def table(self, name: str) -> SnapshotTable:
        """Open the latest version of a table, which need not exist yet."""
        return SnapshotTable(self.spark, self.path(name), self.new_folders)

    def landing(
        self, name: str, unit: Sequence[str], partition_by_unit: bool = False
    ) -> UnitTable:
        """Open a landing table keyed by ``unit``. Writing a unit again overwrites only that unit."""
        return UnitTable(
            self.spark,
            self.path(name),
            unit,
            unit if partition_by_unit else (),
            self.new_folders,
        )
