"""Helpers for reading corpus tables, building document keys and passing columns through operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmirror.functions.columns import named
from feedmirror.sources.tables import table_path

DOCUMENT = "document"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def normalise_text(name: str = "text") -> Column:
    """Normalise a text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).alias(
        name
    )


def text_digest() -> Column:
    """Return the SHA-256 digest of the normalised text, truncated to 128 bits."""
    return F.unhex(F.substring(F.sha2(normalise_text(), 256), 1, 32)).alias("digest")


def document_key() -> Column:
    """Build the key for joining results back to documents. Unlike the id alone, it handles null and duplicate ids."""
    return F.struct("doc_id", text_digest()).alias("key")


def pack_columns(documents: DataFrame) -> Column:
    """Pack all columns into a struct to avoid name collisions with an operator's intermediate columns."""
    return F.struct(*map(named, documents.columns)).alias(DOCUMENT)


def unpack_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand the ``pack_columns`` struct and append ``extra_cols``, which replace any fields of the same name."""
    names = exclude_conflicting_names(df.schema[DOCUMENT].dataType.names, extra_cols)
    return df.select(
        *(F.col(DOCUMENT).getField(name).alias(name) for name in names), *extra_cols
    )


def exclude_conflicting_names(
    names: Iterable[str], reserved_names: Iterable[str]
) -> list[str]:
    """Return the ``names`` not in ``reserved_names``, comparing case-insensitively as Spark does."""
    reserved_names = {name.lower() for name in reserved_names}
    return [name for name in names if name.lower() not in reserved_names]


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
