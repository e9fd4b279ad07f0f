"""Per-job table access that overlays the input tables with the output of earlier jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedmirror.functions.columns import require_columns
from feedmirror.session import run_concurrently
from feedmirror.sources.tables import read_table, table_path
from feedmirror.storage import SnapshotTable, Workspace
from feedmirror.storage.files import StoragePath

# Jobs append to these tables. All other tables are replaced with a full snapshot.
APPEND_ONLY_TABLES = ("response_pages", "run_log_lines", "task_outcomes")


class JobTables(Workspace):
    """A workspace at ``output_dir`` layered over the read-only input tables in ``data_dir``.

    Each table is pinned to the version the job first accessed. Publishing fails if another job has modified it
    since (optimistic concurrency), so two runs cannot claim the same entity or overwrite each other's merge.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> None:
        super().__init__(spark, output_dir)
        self.data_dir = data_dir
        self._opened: dict[str, SnapshotTable] = {}

    def table(self, name: str) -> SnapshotTable:
        """Return this job's cached handle to a workspace table, which may not exist yet."""
        if name not in self._opened:
            self._opened[name] = super().table(name)
        return self._opened[name]

    def is_given(self, name: str) -> bool:
        """Return whether the table exists in ``data_dir``."""
        return StoragePath(self.spark, table_path(self.data_dir, name)).exists()

    def has(self, name: str) -> bool:
        """Return whether the table exists in the workspace or in ``data_dir``."""
        return self.table(name).exists() or self.is_given(name)

    def read(self, name: str, required_columns: Sequence[str] = ()) -> DataFrame:
        """Read the current rows of an input table. Raises if its files lack any of ``required_columns``."""
        stored_table = self.table(name)
        if stored_table.exists() and not (
            name in APPEND_ONLY_TABLES and self.is_given(name)
        ):
            require_columns(
                stored_table.read().columns if required_columns else (),
                required_columns,
                name,
            )
            return stored_table.read()
        input_df = read_table(self.spark, self.data_dir, name, required_columns)
        return (
            input_df.unionByName(stored_table.read())
            if stored_table.exists()
            else input_df
        )

    def read_all(self, *names: str) -> list[DataFrame]:
        """Read multiple tables, in the order given."""
        return [self.read(name) for name in names]

    def next_id(self, name: str, column: str) -> int:
        """Return the maximum of ``column`` plus one, or 1 if the table is empty or does not exist."""
        return (
            (self.read(name).agg({column: "max"}).first()[0] or 0) + 1
            if self.has(name)
            else 1
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Atomically overwrite a table and return the stored result."""
        return self.table(name).publish(df)

    def publish_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Publish multiple independent tables concurrently."""
        return run_concurrently(
            self.spark,
            *(partial(self.publish, name, df) for name, df in tables.items()),
        )
