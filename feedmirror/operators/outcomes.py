"""Aggregate task outcomes by run and entity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmirror.operators.ordered import RunningAggregate, with_running_aggregates


def get_latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return ``succeeded`` and ``finished_at`` from the last outcome received for each run and entity."""
    return outcomes.groupBy("audit_id", "entity_id").agg(
        *(
            F.max_by(name, "outcome_id").alias(name)
            for name in ("succeeded", "finished_at")
        )
    )


def count_task_outcomes(runs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return each run's reported, succeeded and failed task counts, and its latest finish time."""
    counts = (
        get_latest_outcomes(outcomes)
        .groupBy("audit_id")
        .agg(
            F.count("*").alias("total_tasks"),
            F.count_if("succeeded").alias("succeeded_tasks"),
            F.count_if(~F.col("succeeded")).alias("failed_tasks"),
            F.max("finished_at").alias("last_finished_at"),
        )
    )
    return (
        runs.select("audit_id", "source_instance")
        .join(counts, "audit_id", "left")
        .fillna(0)
    )


def compute_failure_streaks(outcomes: DataFrame) -> DataFrame:
    """Return each entity's run counts, last success, and current and longest failure streaks.

    Streaks are identified by grouping failures on the most recent preceding success.
    """
    succeeded = F.col("succeeded")
    last_success = RunningAggregate(F.max, F.when(succeeded, F.col("audit_id")))
    streaks = (
        with_running_aggregates(
            get_latest_outcomes(outcomes),
            ["entity_id"],
            ["audit_id"],
            since=last_success,
        )
        .groupBy("entity_id", "since")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(~succeeded).alias("failures"),
            F.max(F.when(succeeded, F.col("finished_at"))).alias("succeeded_at"),
        )
    )
    return streaks.groupBy("entity_id").agg(
        F.sum("runs").alias("run_count"),
        F.sum("failures").alias("failed_runs"),
        F.max("since").alias("last_success_audit_id"),
        F.max_by("succeeded_at", "since").alias("last_success_at"),
        F.coalesce(F.max_by("failures", "since"), F.sum("failures")).alias(
            "current_streak"
        ),
        F.max("failures").alias("longest_streak"),
    )
