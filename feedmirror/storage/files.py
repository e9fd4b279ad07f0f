"""File system operations that the DataFrame API does not provide, for any storage that Spark can access."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Container, Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def count_input_files(df: DataFrame) -> int:
    """Count the input files of ``df``. Unlike ``inputFiles``, this does not copy their paths into Python."""
    return len(df._jdf.inputFiles())


def source_bytes(df: DataFrame) -> int:
    """Estimate the size of the source tables of ``df`` without scanning them. Unknown sizes count as very large."""
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        leaf_nodes.apply(index).stats().sizeInBytes()
        for index in range(leaf_nodes.size())
    )


class StoragePath:
    """A file or folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(location)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def as_prefix(self) -> str:
        """Return this folder's fully qualified path, including the scheme and a trailing slash."""
        return self._files.makeQualified(self._path).toString().removesuffix("/") + "/"

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a folder. The path must exist."""
        return self._files.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def modified_at(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._path).getModificationTime()

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subfolders, or an empty list if this path does not exist."""
        statuses = self._files.listStatus(self._path) if self.exists() else ()
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def read_text(self) -> str:
        """Read a small text file into a string."""
        stream = self._files.open(self._path)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_once(self, text: str) -> bool:
        """Create a small text file without exposing a partial write. Return ``False`` if the path already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        created = not self.exists() and self._files.rename(temp_path, self._path)
        if not created:
            self._files.delete(temp_path, False)
        return created

    def new_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self._path.suffix(f"/{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(folder)
        self._files.deleteOnExit(folder)
        return folder.toString()


class CreatedFolderTracker:
    """Tracks the data folders created by this run. The library never deletes any other data folder."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._ended: dict[str, bool] = {}

    @contextmanager
    def writing(self, prefix: str) -> Iterator[str]:
        """Yield a random name and mark the folder ``prefix + name`` as in progress until the context exits."""
        name = uuid.uuid4().hex
        self._ended[prefix + name] = False
        try:
            yield name
        finally:
            self._ended[prefix + name] = True

    def has_ended(self, folder: str) -> bool | None:
        """Return whether the write to ``folder`` has ended, committed or not, or ``None`` if another run created it."""
        return self._ended.get(folder)

    def remove(self, unreferenced: Container[str]) -> set[str]:
        """Delete and return the tracked folders in ``unreferenced`` whose writes have ended. Failures are only logged."""
        removed = set()
        for folder in [
            folder
            for folder, write_ended in self._ended.items()
            if write_ended and folder in unreferenced
        ]:
            path = StoragePath(self._spark, folder)
            with suppress(Py4JJavaError):
                path._files.delete(path._path, True)
            if path.exists():
                logging.getLogger(__name__).warning("Could not remove %s", folder)
            else:
                removed.add(folder)
        return removed
