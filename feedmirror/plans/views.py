"""Jobs that build typed, filtered, sorted or paginated views of landed or replicated stock data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmirror.operators.casting import count_cast_failures, cast_edm_columns
from feedmirror.operators.selection import (
    apply_query_options,
    filter_changed_since,
    paginate_by_offset,
)
from feedmirror.plans.feeds import STOCK_COLUMNS, STOCK_KEY, STOCK_TYPES
from feedmirror.plans.job_tables import JobTables
from feedmirror.sources.task_files import DEFAULT_PAGE_SIZE


def typed_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast the landed stock changes to their source types; unparseable values become null."""
    changes = JobTables(spark, data_dir, output_dir).read("stock_landing")
    return cast_edm_columns(changes, STOCK_TYPES).select(
        "row_id", *STOCK_COLUMNS, "audit_id"
    )


def cast_failures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the stock values that fail to cast, per run and column."""
    return count_cast_failures(
        JobTables(spark, data_dir, output_dir).read("stock_landing"), STOCK_TYPES
    )


def select_since(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_date: date | None = date(2025, 2, 15),
) -> DataFrame:
    """Return the stock changes on or after ``start_date``, or all changes if it is ``None``."""
    recent_changes = filter_changed_since(
        typed_view(spark, data_dir, output_dir), "changed_at", start_date
    )
    return recent_changes.select(
        "row_id", "audit_id", *STOCK_KEY, "odq_changemode", "changed_at"
    )


def table_query_spec(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    skip: int = 100,
    top: int | None = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return one page of unblocked, on-hand stock, sorted by quantity descending."""
    return apply_query_options(
        JobTables(spark, data_dir, output_dir).read("stock_replica"),
        select=[*STOCK_KEY, "quantity", "changed_at"],
        where=~F.col("blocked") & (F.col("quantity") > 0),
        order_by=[F.desc("quantity"), *STOCK_KEY, "changed_at"],
        skip=skip,
        top=top,
    )


def page_by_offset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Assign each landed stock row to an offset-based page, sorted by key and then arrival order."""
    sort_columns = [*STOCK_KEY, "row_id"]
    changes = JobTables(spark, data_dir, output_dir).read("stock_landing")
    return paginate_by_offset(
        changes.select(*sort_columns), sort_columns, page_size
    ).drop(*STOCK_KEY)
