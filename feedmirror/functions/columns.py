"""Helpers for referencing columns, labelling rows, and evaluating an expensive expression only once."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def named(name: str) -> Column:
    """Reference a top-level column by its exact name, which may contain dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Returns true if there are no conditions."""
    return reduce(operator.and_, conditions, F.lit(True))


def all_not_null(column_names: Iterable[str]) -> Column:
    """Check whether all the given columns are non-null."""
    return all_of(named(name).isNotNull() for name in column_names)


def require_columns(
    actual_columns: Iterable[str], required_columns: Iterable[str], source_name: str
) -> None:
    """Raise ``ValueError`` listing any required columns missing from ``source_name``."""
    missing = sorted(set(required_columns) - set(actual_columns))
    if missing:
        raise ValueError(f"missing from {source_name}: {', '.join(missing)}")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, however often ``func`` references it."""
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    With a plain ``withColumn``, the optimizer inlines the expression into every downstream filter on it.
    Generator output is not inlined, which avoids repeating expensive work such as JSON parsing.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def matching_labels(conditions: dict[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the order given."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in conditions.items()))
    )


def first_matching_label(conditions: dict[str, Column]) -> Column:
    """Return the first label whose condition is true, or null if none matches."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items())
    )
