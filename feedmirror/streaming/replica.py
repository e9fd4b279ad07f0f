"""Maintain a merge-on-read replica from a stream of landed changes.

Merging each batch directly would rewrite the replica every time, let a late, older row overwrite a newer
one, and lose replica-only columns to a delete that is later superseded. Instead, the initial snapshot is
stored once, each batch commits only its latest change per key, and reads merge the two. Changes from several
batches are periodically compacted to one per key, so a read never scans the full history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from feedmirror.functions.columns import require_columns
from feedmirror.operators.merge import MergeRules, get_latest_changes, merge
from feedmirror.storage import Workspace
from feedmirror.streaming.batches import for_each_batch, is_batch_pending


def maintain_replica(
    changes_df: DataFrame,
    initial_df: DataFrame,
    rules: MergeRules,
    workspace: Workspace,
    name: str,
) -> DataStreamWriter:
    """Commit each batch so ``read_current_replica`` equals one merge of all changes so far into ``initial_df``."""
    require_columns(changes_df.columns, rules.required_columns, "the streamed changes")
    if not (base_table := workspace.table(f"{name}/start")).exists():
        base_table.publish(initial_df)

    def compact_changes(typed_df: DataFrame) -> DataFrame:
        return get_latest_changes(typed_df, rules.once_typed(typed_df.columns))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_table = workspace.table(f"{name}/winners")
        if is_batch_pending(changes_table, batch_id) and not batch_df.isEmpty():
            changes_table.append(
                get_latest_changes(batch_df, rules),
                compact_changes,
                last_batch=batch_id,
            )

    return for_each_batch(changes_df, workspace, name, process_batch)


def read_current_replica(
    workspace: Workspace, name: str, rules: MergeRules
) -> DataFrame:
    """Return the replica as of the last batch committed by ``maintain_replica``."""
    base_df = workspace.table(f"{name}/start").read()
    changes_df = workspace.table(f"{name}/winners").read_or(None)
    return (
        base_df
        if changes_df is None
        else merge(base_df, changes_df, rules.once_typed(changes_df.columns))
    )
