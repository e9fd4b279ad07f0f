"""Type casting, column name sanitisation, schema enforcement and cast failure metrics for landed tables."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StringType, StructField, StructType

from feedmirror.functions.columns import named
from feedmirror.functions.edm import typed
from feedmirror.functions.names import METADATA_FIELD, sanitise_name
from feedmirror.functions.text import is_blank


def cast_edm_columns(df: DataFrame, edm_types: Mapping[str, str]) -> DataFrame:
    """Cast the given string columns to their EDM types. Invalid values become null."""
    return df.withColumns(
        {name: typed(named(name), edm_type) for name, edm_type in edm_types.items()}
    )


def infer_landing_schema(first_batch: DataFrame) -> StructType:
    """Infer a load's schema from its first batch, dropping ``__metadata`` and mapping ``NullType`` to string."""
    return StructType(
        [
            StructField(
                field.name,
                StringType() if field.dataType == NullType() else field.dataType,
            )
            for field in first_batch.schema
            if not re.fullmatch(METADATA_FIELD, field.name)
        ]
    )


def conform_to_schema(batch: DataFrame, schema: StructType) -> DataFrame:
    """Conform a batch to ``schema``: drop extra columns, fill missing ones with null and raise on type changes."""
    batch_types = {field.name: field.dataType for field in batch.schema}
    changed = [
        f.name
        for f in schema
        if batch_types.get(f.name, f.dataType) not in (f.dataType, NullType())
    ]
    if changed:
        raise ValueError(f"columns changed their type: {', '.join(changed)}")
    return batch.select(
        *(
            (named(f.name) if f.name in batch_types else F.lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in schema
        )
    )


def sanitise_column_names(df: DataFrame) -> DataFrame:
    """Sanitise every column name. Raise if a resulting name is empty or collides with another, ignoring case."""
    names = [sanitise_name(name) for name in df.columns]
    name_counts = Counter(name.upper() for name in names)
    invalid_names = [
        raw
        for raw, name in zip(df.columns, names, strict=True)
        if not name or name_counts[name.upper()] > 1
    ]
    if invalid_names:
        raise ValueError(
            f"columns have no safe name of their own: {', '.join(invalid_names)}"
        )
    return df.toDF(*names)


def count_cast_failures(
    df: DataFrame, edm_types: Mapping[str, str], group_col: str = "audit_id"
) -> DataFrame:
    """Count blanks and failed casts per ``group_col`` and typed column, and report the most common invalid value."""

    def get_failed_value(name: str) -> Column:
        """Return null for valid values and '' for blanks, so that only invalid strings add to the shuffle."""
        text = named(name)
        return F.when(
            typed(text, edm_types[name]).isNull(),
            F.when(is_blank(text), "").otherwise(text),
        ).alias(name)

    value_counts = (
        df.select(group_col, *map(get_failed_value, edm_types))
        .unpivot(group_col, None, "column_name", "lost")
        .groupBy(group_col, "column_name", "lost")
        .agg(F.count("*").alias("uses"))
    )
    failed_value = F.col("lost")
    frequency = F.col("uses")
    return value_counts.groupBy(group_col, "column_name").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(F.when(failed_value == "", frequency).otherwise(0)).alias("blank_count"),
        F.sum(F.when(failed_value != "", frequency).otherwise(0)).alias("failed_count"),
        F.count_if(failed_value != "").alias("distinct_failed"),
        F.min_by(
            failed_value, F.when(failed_value != "", F.struct(-frequency, failed_value))
        ).alias("worst_value"),
    )
