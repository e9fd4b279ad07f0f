"""Apply OData query options (select, filter, orderby, skip and top) to a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmirror.functions.columns import ColumnOrName, named
from feedmirror.operators.ordered import with_row_number
from feedmirror.sources.task_files import DEFAULT_PAGE_SIZE

# Row limit for top-k selection with one heap per task; larger requests use a full sort.
TOP_K_ROWS = 100_000


def apply_query_options(
    df: DataFrame,
    select: Sequence[str] | None = None,
    where: Column | str | None = None,
    order_by: Sequence[ColumnOrName] = (),
    skip: int = 0,
    top: int | None = None,
) -> DataFrame:
    """Return the requested rows with their 1-based ``row_position`` in the full sort order.

    Any option may be omitted. The selected columns break ties in ``order_by``, so successive pages never overlap.
    """
    if skip < 0 or (top is not None and top < 0):
        raise ValueError("skip and top cannot be negative")
    columns = [named(name) for name in select or df.columns]
    sort_keys = [*order_by, *columns]
    if where is not None:
        df = df.filter(where)
    if top is not None and skip + top <= TOP_K_ROWS:
        top_rows = df.orderBy(*sort_keys).limit(skip + top)
        ranked = top_rows.withColumn(
            "row_position",
            F.row_number().over(Window.orderBy(*sort_keys)).cast("bigint"),
        )
    else:
        ranked = with_row_number(df, [], sort_keys, "row_position")
    position = F.col("row_position")
    in_range = (
        position > skip if top is None else position.between(skip + 1, skip + top)
    )
    return ranked.filter(in_range).select(position, *columns)


def paginate_by_offset(
    df: DataFrame, order_by: Sequence[ColumnOrName], page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Add the offset pagination columns ``page_no``, ``skip_rows`` and ``record_no`` to each row."""
    if page_size < 1:
        raise ValueError("a page holds at least one row")
    page_index = F.call_function("div", F.col("_position") - 1, F.lit(page_size))
    page_columns = {
        "page_no": page_index + 1,
        "skip_rows": page_index * page_size,
        "record_no": (F.col("_position") - page_index * page_size).cast("int"),
    }
    return (
        with_row_number(df, [], order_by, "_position")
        .withColumns(page_columns)
        .drop("_position")
    )


def filter_changed_since(
    df: DataFrame, time_column: str, start_date: date | None
) -> DataFrame:
    """Keep rows whose ``time_column`` is on or after ``start_date``, or all rows if ``start_date`` is None."""
    if start_date is None:
        return df
    return df.filter(
        named(time_column) >= F.lit(start_date.isoformat()).cast("timestamp_ntz")
    )
