"""Compute row-level differences between consecutive runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmirror.functions.columns import named
from feedmirror.operators.keyed import lookup
from feedmirror.operators.ordered import RunningAggregate, with_running_aggregates
from feedmirror.storage import stage


def diff_consecutive_runs(
    df: DataFrame, compare_columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per run and ``compare_columns`` value whose row count differs from the group's previous run.

    The output has ``group_by``, ``audit_id``, ``previous_audit_id``, ``compare_columns``, ``old_count`` and
    ``new_count``. Each row is counted against both its previous and next run, so all run pairs share one shuffle.
    """
    distinct_runs = df.select(*group_by, "audit_id").distinct()
    previous_run = RunningAggregate(F.max, F.col("audit_id"), inclusive=False)
    run_pairs = with_running_aggregates(
        distinct_runs, group_by, ["audit_id"], previous_audit_id=previous_run
    )
    exploded_pairs = run_pairs.filter(F.isnotnull("previous_audit_id")).withColumn(
        "_side", F.explode(F.array("audit_id", "previous_audit_id"))
    )
    is_new = F.col("_side") == F.col("audit_id")
    return (
        lookup(
            df.withColumnRenamed("audit_id", "_side"),
            stage(exploded_pairs),
            [*group_by, "_side"],
        )
        .groupBy(
            *group_by, "audit_id", "previous_audit_id", *map(named, compare_columns)
        )
        .agg(
            F.count_if(~is_new).alias("old_count"),
            F.count_if(is_new).alias("new_count"),
        )
        .filter(F.col("old_count") != F.col("new_count"))
    )
