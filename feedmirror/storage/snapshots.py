"""Versioned Parquet tables with atomic commits.

Plain Parquet has no transactions, and a job cannot overwrite the directory it is reading. So every write
goes to a new directory and becomes visible only when a small, numbered commit file references it::

    <table>/data/<random name>/part-*.parquet
    <table>/commits/<version>.json

A failed write leaves an orphaned directory behind and the table unchanged.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedmirror.storage.files import CreatedFolderTracker, StoragePath

# Tiered compaction: this many directories at one level are compacted into one at the next level.
FOLDERS_PER_FOLD = 8


class ConcurrentUpdateError(RuntimeError):
    """Another writer changed the table after this handle was opened."""


class SnapshotTable:
    """A handle on one table version: the latest when it was opened, or the last one it committed.

    Two writers that start from the same version cannot both commit, provided that the file system
    renames atomically and rejects an existing target. On other file systems, run one writer per table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        new_folders: CreatedFolderTracker | None = None,
    ) -> None:
        self._spark = spark
        self._new_folders = new_folders or CreatedFolderTracker(spark)
        self.path = path
        self.version = self._newest_version()
        self._commit = (
            json.loads(self._commit_file(self.version).read_text())
            if self.version
            else {}
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version > 0

    @property
    def progress(self) -> dict:
        """Progress metadata committed with the data, such as the last run or batch it includes."""
        return self._commit.get("progress", {})

    @property
    def folders(self) -> list[str]:
        """The Parquet directories that make up this version, for readers that do not use this class."""
        return [f"{self.path}/{folder}" for folder in self._commit.get("folders", [])]

    def committed_at(self) -> int:
        """Return this version's commit time in epoch milliseconds, or 0 if there is no commit."""
        return self._commit_file(self.version).modified_at() if self.exists() else 0

    def unused_folders(self) -> list[str]:
        """Return the data directories that this version does not reference."""
        data_dirs = (
            f"{self.path}/data/{name}"
            for name in StoragePath(self._spark, f"{self.path}/data").subfolders()
        )
        return [folder for folder in data_dirs if folder not in self.folders]

    def read(self) -> DataFrame:
        """Read this version's snapshot. It remains readable after later commits."""
        if not self.exists():
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return self._read(self.folders)

    def read_last_write(self) -> DataFrame:
        """Read the rows added by this version's commit."""
        return self._read(self.folders[-1:])

    def read_or(self, initial: DataFrame | None) -> DataFrame | None:
        """Read the table, or return ``initial`` if it does not exist yet."""
        return self.read() if self.exists() else initial

    def publish(
        self, rows: DataFrame, rows_per_file: int = 0, **progress: object
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored.

        ``progress`` is written in the same commit, so the data and its progress metadata are always
        consistent. ``rows_per_file`` limits the number of rows in each file; 0 means no limit.
        """
        return self._commit_write(rows, 0, 0, progress, rows_per_file)

    def append(
        self,
        rows: DataFrame,
        compact: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        **progress: object,
    ) -> DataFrame:
        """Append ``rows`` to an unpartitioned table without a full rewrite, and return them as stored.

        Earlier appends are first compacted in groups by applying ``compact`` to their rows. After n appends
        the table has about log n directories, and each row has been rewritten about log n times.
        """
        while (
            len(levels := self._folds()[-FOLDERS_PER_FOLD:]) == FOLDERS_PER_FOLD
            and len(set(levels)) == 1
        ):
            compacted_df = compact(self._read(self.folders[-FOLDERS_PER_FOLD:]))
            self._commit_write(
                compacted_df, len(self.folders) - FOLDERS_PER_FOLD, levels[0] + 1, {}
            )
        return self._commit_write(rows, len(self.folders), 0, progress)

    def _folds(self) -> list[int]:
        """Return each directory's compaction level: the number of times its rows have been compacted."""
        return self._commit.get("folds", [0] * len(self.folders))

    def _commit_write(
        self,
        rows: DataFrame,
        kept: int,
        folds: int,
        progress: dict,
        rows_per_file: int = 0,
    ) -> DataFrame:
        """Write ``rows`` to a new directory and commit it along with the first ``kept`` existing directories."""
        with self._new_folders.writing(f"{self.path}/data/") as name:
            rows.write.option("maxRecordsPerFile", rows_per_file).parquet(
                f"{self.path}/data/{name}", compression="snappy"
            )
            commit = {
                "folders": [*self._commit.get("folders", [])[:kept], f"data/{name}"],
                "folds": [*self._folds()[:kept], folds],
                "schema": rows.schema.jsonValue(),
                "progress": {**self.progress, **progress},
            }
            if not self._commit_file(self.version + 1).create_once(json.dumps(commit)):
                raise ConcurrentUpdateError(
                    f"{self.path} has changed since version {self.version} was read"
                )
        self.version, self._commit = self.version + 1, commit
        return self.read_last_write()

    def _read(self, folders: list[str]) -> DataFrame:
        return self._spark.read.schema(
            StructType.fromJson(self._commit["schema"])
        ).parquet(*folders)

    def _commit_file(self, version: int) -> StoragePath:
        return StoragePath(self._spark, f"{self.path}/commits/{version:010d}.json")

    def _newest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so a binary search avoids listing every commit."""
        upper_bound = 1
        while self._commit_file(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._commit_file(version).exists(),
        )
