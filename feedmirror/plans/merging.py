"""Jobs that merge landed rows into a replica, and jobs that audit or validate those merges."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from feedmirror.functions.columns import all_not_null
from feedmirror.operators import merge_audit
from feedmirror.operators.casting import cast_edm_columns
from feedmirror.operators.merge import (
    DEFAULT_RUNS_PER_COMMIT,
    MergeRules,
    get_latest_changes,
    merge,
    merge_pending_runs,
)
from feedmirror.operators.run_diff import diff_consecutive_runs
from feedmirror.plans.feeds import (
    INSPECTION_TYPES,
    MATERIAL_RULES,
    STOCK_COLUMNS,
    STOCK_KEY,
    STOCK_RULES,
    STOCK_VALUES,
)
from feedmirror.plans.job_tables import JobTables


def _read_stock_changes(
    tables: JobTables, checked_for: MergeRules | None = None
) -> DataFrame:
    required_columns = checked_for.required_columns if checked_for else ()
    return tables.read("stock_landing", required_columns).select(
        "row_id", *STOCK_COLUMNS, "audit_id"
    )


def merge_apply(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all landed stock changes into the replica, then publish and return the full snapshot."""
    tables = JobTables(spark, data_dir, output_dir)
    changes = _read_stock_changes(tables, checked_for=STOCK_RULES)
    return tables.publish(
        "stock_replica", merge(tables.read("stock_replica"), changes, STOCK_RULES)
    )


def merge_version_guard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a replay-safe merge that preserves newer replica rows and quarantines changes with null keys."""
    tables = JobTables(spark, data_dir, output_dir)
    rules = replace(STOCK_RULES, keep_newer_by=STOCK_RULES.version)
    changes = _read_stock_changes(tables, checked_for=rules)
    has_key = all_not_null(STOCK_KEY)
    replica, _ = tables.publish_all(
        stock_replica=merge(
            tables.read("stock_replica"), changes.filter(has_key), rules
        ),
        null_key_changes=changes.filter(~has_key),
    )
    return replica


def merge_custom_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: MergeRules = MATERIAL_RULES,
) -> DataFrame:
    """Merge stock changes into a separate replica using the keys, ordering and delete marker in ``rules``."""
    tables = JobTables(spark, data_dir, output_dir)
    changes = _read_stock_changes(tables, checked_for=rules)
    target_table = tables.table("material_replica")
    return target_table.publish(merge(target_table.read_or(None), changes, rules))


def merge_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs_per_commit: int = DEFAULT_RUNS_PER_COMMIT,
    max_runs: int | None = None,
) -> DataFrame:
    """Merge up to ``max_runs`` pending landed runs into the replica sequentially."""
    tables = JobTables(spark, data_dir, output_dir)
    changes = _read_stock_changes(tables, checked_for=STOCK_RULES)
    replica = tables.read("stock_replica")
    return merge_pending_runs(
        tables.table("stock_replica"),
        changes,
        STOCK_RULES,
        replica,
        runs_per_commit,
        max_runs,
    )


def merge_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_after: int = 5,
) -> DataFrame:
    """Run ``merge_runs`` for up to ``stop_after`` runs, then resume using only the stored replica as state."""
    workspace_root = JobTables(spark, data_dir, output_dir).root
    merge_runs(spark, data_dir, workspace_root, max_runs=stop_after)
    return merge_runs(spark, data_dir, workspace_root)


def full_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast the landed inspection data and overwrite its replica, as the feed has no primary key."""
    tables = JobTables(spark, data_dir, output_dir)
    return tables.publish(
        "inspection_replica",
        cast_edm_columns(tables.read("inspection_landing"), INSPECTION_TYPES),
    )


def dedupe_latest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate stock changes across all runs to the latest typed record per key, including deletes."""
    return get_latest_changes(
        _read_stock_changes(JobTables(spark, data_dir, output_dir)), STOCK_RULES
    )


def merge_actions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preview the stock merge, classifying each landed key as an insert, update, delete or no-op."""
    tables = JobTables(spark, data_dir, output_dir)
    return merge_audit.plan_merge_actions(
        tables.read("stock_replica"), _read_stock_changes(tables), STOCK_RULES
    )


def merge_counts_by_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each run's insert, update and delete counts and the resulting replica row count."""
    tables = JobTables(spark, data_dir, output_dir)
    return merge_audit.count_merge_actions_by_run(
        tables.read("stock_replica"), _read_stock_changes(tables), STOCK_RULES
    )


def version_ties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find stock keys with version conflicts that the merge resolves only by arrival order."""
    changes = _read_stock_changes(JobTables(spark, data_dir, output_dir))
    return merge_audit.find_version_conflicts(
        changes, STOCK_RULES, [*STOCK_VALUES, "odq_changemode"]
    )


def change_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each stock key's quantity history per run, with the range of runs for which each value was valid."""
    history = merge_audit.build_state_history(
        _read_stock_changes(JobTables(spark, data_dir, output_dir)), STOCK_RULES
    )
    return history.select(
        "row_id", *STOCK_KEY, "quantity", "valid_from", "valid_to", "ended_by"
    )


def replica_reconcile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the stock replica against the latest landed state, and return the mismatched keys and columns."""
    tables = JobTables(spark, data_dir, output_dir)
    return merge_audit.find_replica_mismatches(
        tables.read("stock_replica"),
        _read_stock_changes(tables),
        STOCK_RULES,
        STOCK_VALUES,
    )


def key_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the stock replica's unenforced primary key for duplicates and nulls."""
    return merge_audit.find_key_violations(
        JobTables(spark, data_dir, output_dir).read("stock_replica"), STOCK_KEY
    )


def snapshot_diff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report additions and removals between consecutive full inspection extracts, ignoring row numbers."""
    snapshots = (
        JobTables(spark, data_dir, output_dir)
        .read("inspection_landing")
        .drop("row_num")
    )
    return diff_consecutive_runs(snapshots, snapshots.drop("audit_id").columns).drop(
        "previous_audit_id"
    )
