"""Tables whose *units*, such as runs, extracts or entities, can be overwritten independently.

Landing tables and multi-entity replicas use this layout. Each write is one *delivery* of Snappy-compressed
Parquet, and a manifest (the *ledger*) maps each unit to the delivery that holds its current data::

    <table>/delivery=<random name>/[<partition column>=<value>/]part-*.snappy.parquet
    <table>/_ledger/

Overwriting or deleting a unit leaves other units' files untouched and takes effect on the ledger commit.
Unlike a partition overwrite, this is atomic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedmirror.functions.columns import all_of, named, require_columns
from feedmirror.storage.files import CreatedFolderTracker, StoragePath
from feedmirror.storage.scratch import read_back, stage
from feedmirror.storage.snapshots import SnapshotTable

DELIVERY = "delivery"
LEDGER = "_ledger"
ONLY_FILE = "only_file"


class UnitTable:
    """A table overwritten by ``unit``: the non-null key columns that identify the unit a row belongs to.

    Partitioning by the unit key gives each unit its own files, which suits a few large runs. Files are
    always sorted by the unit key, so readers can use Parquet statistics for data skipping, and thousands
    of small extracts do not need thousands of small files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        unit: Sequence[str],
        partition_by: Sequence[str] = (),
        new_folders: CreatedFolderTracker | None = None,
    ) -> None:
        self._spark = spark
        self._new_folders = new_folders or CreatedFolderTracker(spark)
        self.path = path
        self._unit = list(unit)
        self._partition_by = list(partition_by)
        self.ledger = SnapshotTable(spark, f"{path}/{LEDGER}", self._new_folders)

    def exists(self) -> bool:
        """Return whether the table has at least one committed write."""
        return self.ledger.exists()

    def land(self, df: DataFrame, units_df: DataFrame | None = None) -> DataFrame:
        """Overwrite the units present in ``df`` and return the rows as stored.

        Other units are unchanged. ``units_df`` optionally lists the units to overwrite, including empty ones. The
        ledger then also stores its non-key columns, and ``ONLY_FILE`` for each unit held in a single file.
        """
        require_columns(df.columns, self._unit, "the rows to land")
        with self._new_folders.writing(self._folder_of("")) as delivery:
            folder = self._folder_of(delivery)
            sorted_df = df.sortWithinPartitions(
                *dict.fromkeys([*self._partition_by, *self._unit])
            )
            sorted_df.write.partitionBy(*self._partition_by).parquet(
                folder, compression="snappy"
            )
            landed_df = read_back(df, folder)

            entries_df = self._entries(landed_df, units_df).withColumn(
                DELIVERY, F.lit(delivery)
            )
            if self.exists():
                replaced_df = entries_df if units_df is None else units_df
                entries_df = entries_df.unionByName(
                    self.contents().join(replaced_df, self._unit, "left_anti")
                )
            self.ledger.publish(entries_df, last_schema=df.schema.jsonValue())
        return landed_df

    def _entries(self, landed_df: DataFrame, units_df: DataFrame | None) -> DataFrame:
        row_count = F.count("*").alias("row_count")
        file = F.col(ONLY_FILE)
        if units_df is None:
            return landed_df.groupBy(*self._unit).agg(row_count)
        grouped = landed_df.select(
            *self._unit, F.col("_metadata.file_name").alias(ONLY_FILE)
        ).groupBy(*self._unit)
        stats_df = grouped.agg(
            row_count, F.when(F.min(file) == F.max(file), F.min(file)).alias(ONLY_FILE)
        )
        return units_df.join(stats_df, self._unit, "left").fillna(0, "row_count")

    def release(self, units_df: DataFrame) -> None:
        """Remove from the ledger every unit that matches a row of ``units_df`` on all of its columns."""
        if self.exists():
            self.ledger.publish(
                self.contents().join(units_df, units_df.columns, "left_anti")
            )

    def contents(self, only: DataFrame | None = None) -> DataFrame:
        """Return one row per unit with its ``row_count`` and ``delivery``, optionally filtered by ``only``."""
        entries_df = self.ledger.read()
        return (
            entries_df
            if only is None
            else entries_df.join(only, only.columns, "left_semi")
        )

    def folders_in_use(self, only: DataFrame | None = None) -> list[str]:
        """Return the delivery directories referenced by ``contents``."""
        deliveries = (
            self.contents(only).select(DELIVERY).distinct().collect()
            if self.exists()
            else []
        )
        return sorted(self._folder_of(row[DELIVERY]) for row in deliveries)

    def unused_folders(self) -> list[str]:
        """Return the directories of unreferenced deliveries and old ledger versions."""
        subdirs = {
            f"{self.path}/{name}"
            for name in StoragePath(self._spark, self.path).subfolders()
        }
        deliveries = {
            folder for folder in subdirs if folder.startswith(self._folder_of(""))
        }
        return [
            *sorted(deliveries.difference(self.folders_in_use())),
            *self.ledger.unused_folders(),
        ]

    def read_unit(self, *key_values: object) -> DataFrame:
        """Read one unit, scanning only its delivery, or only its file if the ledger records one."""
        unit_filter = all_of(
            named(name) == value
            for name, value in zip(self._unit, key_values, strict=True)
        )
        entries = [
            entry.asDict() for entry in self.contents().filter(unit_filter).collect()
        ]
        paths = [
            f"{self._folder_of(entry[DELIVERY])}/{entry.get(ONLY_FILE) or ''}"
            for entry in entries
        ]
        return (
            self._spark.read.schema(self._last_schema())
            .parquet(*paths)
            .filter(unit_filter)
        )

    def read(
        self,
        schema: StructType | None = None,
        only: DataFrame | None = None,
        joined_to: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows and their ``source_file`` using ``schema``, by default the latest delivery's.

        Columns missing from a file are null, and columns outside the schema are dropped. ``joined_to`` is an optional
        table to join on the unit key. That join also selects the current rows, so they are shuffled at most once.
        """
        schema = schema or self._last_schema()
        columns = [
            *map(named, schema.names),
            F.col("_metadata.file_path").alias("source_file"),
        ]
        reader = self._spark.read.schema(
            StructType([*schema, StructField(DELIVERY, StringType())])
        )
        folders = self.folders_in_use(
            only if joined_to is None else joined_to.select(*self._unit)
        )
        if not folders:
            empty_df = reader.parquet().select(*columns)
            return (
                empty_df if joined_to is None else empty_df.join(joined_to, self._unit)
            )
        df = (
            reader.option("basePath", self.path)
            .parquet(*folders)
            .select(*columns, DELIVERY)
        )
        ledger_df = self.contents(only).select(*self._unit, DELIVERY)
        if joined_to is not None:
            return df.join(
                stage(ledger_df.distinct().join(joined_to, self._unit)),
                ledger_df.columns,
            ).drop(DELIVERY)
        return df.join(ledger_df, ledger_df.columns, "left_semi").select(
            *map(named, schema.names), "source_file"
        )

    def _last_schema(self) -> StructType:
        return StructType.fromJson(self.ledger.progress["last_schema"])

    def _folder_of(self, delivery: str) -> str:
        return f"{self.path}/{DELIVERY}={delivery}"
