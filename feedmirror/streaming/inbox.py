"""Exactly-once file ingestion into a table, with optional cleanup of the source files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from feedmirror.functions.columns import named
from feedmirror.storage import Workspace
from feedmirror.streaming.batches import for_each_batch

# Cleanup options for a source file once its rows are committed.
CLEAN_SOURCE_MODES = ("archive", "delete", "off")


class Inbox:
    """A new staging directory in the workspace for working copies of landed files.

    Only an inbox supports cleanup after a load. It creates its own directory, so the files that get archived
    or deleted are always its own copies and never a caller's originals.
    """

    def __init__(self, workspace: Workspace, schema: StructType) -> None:
        self._workspace = workspace
        self._schema = schema
        self._name = f"inbox-{uuid.uuid4().hex}"
        self.path = workspace.path(f"inboxes/{self._name}")

    def deliver(self, df: DataFrame) -> None:
        """Write ``df`` to the inbox as new files, at least one per run."""
        df.write.mode("append").partitionBy("audit_id").parquet(
            self.path, compression="snappy"
        )

    def load_into(
        self, name: str, after_load: str = "off", files_per_batch: int | None = None
    ) -> DataStreamWriter:
        """Append each inbox file to the table ``name`` exactly once, even across stream restarts.

        Spark deletes a file, or moves it under ``<name>_archive``, only after its batch is committed and a
        later batch has arrived. Cleanup failures are logged and do not stop the stream.
        """
        if after_load not in CLEAN_SOURCE_MODES:
            raise ValueError(f"after_load is one of {', '.join(CLEAN_SOURCE_MODES)}")
        workspace = self._workspace
        reader = workspace.spark.readStream.schema(self._schema).option(
            "cleanSource", after_load
        )
        if after_load == "archive":
            reader = reader.option(
                "sourceArchiveDir", workspace.path(f"{name}_archive")
            )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            table, batch_key = workspace.table(name), f"{self.path}#{batch_id}"
            if table.progress.get("last_batch") != batch_key:
                table.append(batch_df, last_batch=batch_key)

        stream_df = reader.parquet(self.path).select(*map(named, self._schema.names))
        return for_each_batch(stream_df, workspace, self._name, append_batch)
