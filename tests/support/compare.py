"""Order-independent assertions for DataFrame rows, and schema assertions."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame


def _normalise_value(value: object) -> object:
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.11g}")
    if isinstance(value, dict):
        return tuple(
            (key, _normalise_value(item)) for key, item in sorted(value.items())
        )
    return (
        tuple(map(_normalise_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame has exactly the expected rows, including duplicates, in any order."""
    actual_counts = Counter(map(_normalise_value, df.collect()))
    expected_counts = Counter(map(_normalise_value, expected))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not extra and not missing, (
        f"columns {df.columns}\n"
        f"{len(extra)} unexpected: {sorted(extra, key=repr)[:4]}\n"
        f"{len(missing)} missing: {sorted(missing, key=repr)[:4]}"
    )


def assert_schema(df: DataFrame, ddl: str) -> None:
    """Assert that the DataFrame's column names, types and order match the DDL string."""
    assert ", ".join(
        f"{name} {data_type}" for name, data_type in df.dtypes
    ) == " ".join(ddl.split())
