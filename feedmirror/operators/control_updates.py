"""Control table updates: creating runs, claiming entities and applying outcomes.

Each update returns the full updated table and never adds or removes an entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmirror.functions.text import clipped, trimmed
from feedmirror.functions.times import utc_now
from feedmirror.operators.control import CLAIMED, FAILED, IDLE, task_order
from feedmirror.operators.keyed import lookup, update_matched, update_where
from feedmirror.operators.ordered import with_row_number

# Join key from an outcome or task to its control row.
ENTITY_KEY = ["entity_id", "source_instance"]

# Columns written by runs. All others are maintained manually.
RUN_STATE_COLUMNS = (
    "running_status",
    "last_run_id",
    "last_error_message",
    "source_delta_url",
    "updated_at",
)


def create_runs(entities: DataFrame, runs: DataFrame, scheduler: str) -> DataFrame:
    """Create a run starting now for each source instance in ``entities``, with ids after the highest in ``runs``."""
    instances = with_row_number(
        entities.select("source_instance").dropna().distinct(),
        [],
        ["source_instance"],
        "turn",
    )
    max_audit_id = runs.select(F.coalesce(F.max("audit_id"), F.lit(0))).scalar()
    return instances.select(
        (max_audit_id + F.col("turn")).alias("audit_id"),
        F.uuid().alias("run_guid"),
        "source_instance",
        F.concat(F.lit("LOAD_"), trimmed("source_instance")).alias("job_name"),
        F.lit(scheduler).alias("job_scheduler"),
        utc_now().alias("started_at"),
    )


def with_latest_run(control: DataFrame, runs: DataFrame) -> DataFrame:
    """Add a ``run`` struct with the latest run of each row's source instance, or null if it has none."""
    latest_runs = runs.groupBy("source_instance").agg(
        F.max(F.struct("audit_id", "run_guid", "started_at")).alias("run")
    )
    return lookup(control, latest_runs, ["source_instance"], "left")


def claim_entities(control: DataFrame, condition: Column) -> DataFrame:
    """Mark rows matching ``condition`` as claimed by their run. Expects the output of ``with_latest_run``."""
    updates = {
        "running_status": F.lit(CLAIMED),
        "last_run_id": F.col("run.run_guid"),
        "updated_at": F.coalesce("run.started_at", "updated_at"),
    }
    return update_where(control, condition, updates)


def with_run_position(control: DataFrame, group_cols: list[str]) -> DataFrame:
    """Add ``run_position``, each row's 1-based execution order within its group."""
    with_sort_key = control.withColumn("_turn", F.struct(*task_order()))
    ranked = with_row_number(with_sort_key, group_cols, ["_turn"], "run_position").drop(
        "_turn"
    )
    return ranked.withColumn("run_position", F.col("run_position").cast("int"))


def with_trimmed_instance(df: DataFrame) -> DataFrame:
    """Trim ``source_instance`` so outcomes and control rows match regardless of surrounding whitespace."""
    return df.withColumn("source_instance", trimmed("source_instance"))


def get_latest_states(outcomes: DataFrame) -> DataFrame:
    """Aggregate unordered outcomes into the latest state per entity and instance. Supports streaming input.

    Outcomes are ordered by run, not arrival time. The delta token comes from the latest successful outcome
    that has one, so a failure never advances it.
    """
    sort_key = F.struct("audit_id", "outcome_id")
    latest = F.max_by(
        F.struct("audit_id", "succeeded", clipped("error_message").alias("error")),
        sort_key,
    )
    has_valid_token = F.col("succeeded") & (F.col("delta_url") != "")
    return (
        with_trimmed_instance(outcomes)
        .groupBy(*ENTITY_KEY)
        .agg(
            latest["audit_id"].alias("last_audit_id"),
            F.when(latest["succeeded"], IDLE).otherwise(FAILED).alias("running_status"),
            F.when(~latest["succeeded"], latest["error"]).alias("last_error_message"),
            F.max_by("delta_url", F.when(has_valid_token, sort_key)).alias(
                "source_delta_url"
            ),
            F.count("*").alias("outcome_count"),
        )
    )


def apply_states(control: DataFrame, states: DataFrame) -> DataFrame:
    """Update the control table from ``get_latest_states``, keeping the stored delta token if there is no new one."""
    join_keys = {
        "entity_id": F.col("entity_id"),
        "source_instance": trimmed("source_instance"),
    }
    return update_matched(control, states, join_keys, keep_if_null={"source_delta_url"})


def apply_outcomes(
    control: DataFrame, outcomes: DataFrame, runs: DataFrame
) -> DataFrame:
    """Update each entity's status, error, last run and delta token from its outcomes."""
    run_guids = runs.select(
        F.col("audit_id").alias("last_audit_id"), F.col("run_guid").alias("last_run_id")
    )
    states = lookup(get_latest_states(outcomes), run_guids, ["last_audit_id"], "left")
    return apply_states(control, states.drop("last_audit_id", "outcome_count"))


def unmatched_outcomes(control: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the distinct outcomes that have no matching control row."""
    return lookup(
        with_trimmed_instance(outcomes),
        with_trimmed_instance(control),
        ENTITY_KEY,
        "left_anti",
    ).distinct()


def evaluate_retries(
    control: DataFrame, failure_streaks: DataFrame, max_streak: int
) -> DataFrame:
    """Return each failed entity's ``current_streak`` and ``running_status``, reset to idle below ``max_streak``."""
    failed_entities = control.filter(F.col("running_status") == FAILED).join(
        failure_streaks, "entity_id", "left"
    )
    streak = F.coalesce("current_streak", F.lit(0))
    status = F.when(streak < max_streak, IDLE).otherwise(FAILED)
    return failed_entities.select(
        "entity_id", streak.alias("current_streak"), status.alias("running_status")
    )
