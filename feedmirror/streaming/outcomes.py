"""Maintain each entity's status and delta token from a stream of task outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedmirror.operators.control_updates import (
    ENTITY_KEY,
    apply_states,
    get_latest_states,
    with_trimmed_instance,
)
from feedmirror.operators.keyed import without_keys_in
from feedmirror.storage import Workspace, checkpointed
from feedmirror.streaming.batches import for_each_batch, is_batch_pending

STATES_TABLE = "outcome_states"
_REPORT_SCHEMA = "entity_id bigint, last_audit_id bigint, running_status int, source_delta_url string, outcome_count bigint"


def maintain_control_table(
    outcomes_df: DataFrame, control_df: DataFrame, workspace: Workspace
) -> DataStreamWriter:
    """Write each batch's state changes to the workspace's control table for later runs to read.

    The table is initialized from ``control_df`` and picks up entities added to it. Spark's state store
    deduplicates outcomes and holds each entity's latest state. There is no watermark because outcomes
    arrive days late, so start the stream under ``state_on_disk``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Checkpoint first, because the state store commits only if every partition of the batch is read.
        states_df = checkpointed(batch_df).withColumn("applied", F.lit(False))
        table = workspace.table(STATES_TABLE)
        if is_batch_pending(table, batch_id):
            if table.exists():
                states_df = states_df.unionByName(
                    without_keys_in(table.read(), states_df, ENTITY_KEY)
                )
            table.publish(
                _apply_pending_states(states_df, control_df, workspace),
                last_batch=batch_id,
            )

    states_df = get_latest_states(
        outcomes_df.dropna(subset=ENTITY_KEY).dropDuplicates(["outcome_id"])
    )
    return for_each_batch(states_df, workspace, STATES_TABLE, process_batch).outputMode(
        "update"
    )


def read_reported_states(control_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the state of each control row with an outcome, even if the outcome arrived before the row was added."""
    table = workspace.table(STATES_TABLE)
    if not table.exists():
        return workspace.spark.createDataFrame([], _REPORT_SCHEMA)
    entities_df = with_trimmed_instance(
        _add_missing_entities(workspace.table("control_rows").read(), control_df)
    )
    if (
        not table.read()
        .filter("NOT applied")
        .join(entities_df, ENTITY_KEY, "left_semi")
        .isEmpty()
    ):
        table.publish(_apply_pending_states(table.read(), control_df, workspace))
    matched_df = table.read().join(
        entities_df.select(
            *ENTITY_KEY, F.col("source_delta_url").alias("stored_token")
        ),
        ENTITY_KEY,
    )
    token = F.coalesce("source_delta_url", "stored_token").alias("source_delta_url")
    return matched_df.select(
        "entity_id", "last_audit_id", "running_status", token, "outcome_count"
    )


def _apply_pending_states(
    states_df: DataFrame, control_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Write pending states to the control table, and mark those with a matching row as ``applied``.

    Each state is applied only once, so it never overwrites a later run's update.
    """
    table = workspace.table("control_rows")
    target_df = (
        _add_missing_entities(table.read(), control_df)
        if table.exists()
        else control_df
    )
    pending_df = states_df.filter("NOT applied").select(
        *ENTITY_KEY, "running_status", "last_error_message", "source_delta_url"
    )
    updated_df = table.publish(apply_states(target_df, pending_df))
    keys_df = with_trimmed_instance(updated_df).select(
        *ENTITY_KEY, F.lit(True).alias("found")
    )
    return (
        states_df.join(keys_df, ENTITY_KEY, "left")
        .withColumn("applied", F.isnotnull("found"))
        .drop("found")
    )


def _add_missing_entities(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    return target_df.unionByName(source_df.join(target_df, "entity_id", "left_anti"))
