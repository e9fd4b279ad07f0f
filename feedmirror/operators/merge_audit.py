"""Read-only merge diagnostics and replica validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmirror.functions.columns import (
    first_matching_label,
    matching_labels,
    named,
    all_not_null,
)
from feedmirror.operators.casting import cast_edm_columns
from feedmirror.operators.keyed import KEY_HASH, first_per_key, lookup, with_key_hash
from feedmirror.operators.merge import (
    IS_DELETE,
    RUN_ID_COLUMN,
    MergeRules,
    align_key_types,
    join_latest_changes,
    get_latest_changes_per_run,
)
from feedmirror.operators.ordered import RunningAggregate, with_running_aggregates
from feedmirror.operators.pairing import CHANGE, IS_STORED
from feedmirror.storage import stage


def _with_stored_row_count(
    df: DataFrame, replica: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``stored_rows``, the number of replica rows matching each key. ``df`` must have a ``KEY_HASH`` column."""
    stored_counts = (
        with_key_hash(replica, keys)
        .groupBy(KEY_HASH, *keys)
        .agg(F.count("*").alias("stored_rows"))
    )
    return df.join(stored_counts, [KEY_HASH, *keys], "left").fillna(0, "stored_rows")


def plan_merge_actions(
    replica: DataFrame, changes: DataFrame, rules: MergeRules
) -> DataFrame:
    """Return each landed key's ``merge_action``, latest change's tie-breakers, and matched and superseded row counts."""
    changes, rules = align_key_types(replica, changes, rules)
    sort_fields = [
        part for name in rules.ranking for part in (F.isnull(name), F.col(name))
    ]
    latest_per_key = (
        cast_edm_columns(changes, rules.types_of(rules.required_columns))
        .transform(with_key_hash, rules.keys)
        .groupBy(KEY_HASH, *rules.keys)
        .agg(
            F.max(F.struct(*sort_fields, rules.is_delete().alias("deletes"))).alias(
                "winner"
            ),
            F.count("*").alias("rows"),
        )
    )
    is_delete = F.col("winner.deletes")
    is_matched = F.col("stored_rows") > 0
    action = first_matching_label(
        {
            "delete": is_delete & is_matched,
            "ignore": is_delete,
            "update": is_matched,
            "insert": ~is_matched,
        }
    )
    return _with_stored_row_count(latest_per_key, replica, rules.keys).select(
        *(F.col("winner")[name].alias(name) for name in rules.tie_breakers),
        *rules.keys,
        action.alias("merge_action"),
        F.col("stored_rows").alias("matched_rows"),
        (F.col("rows") - 1).alias("superseded_rows"),
    )


def count_merge_actions_by_run(
    replica: DataFrame, changes: DataFrame, rules: MergeRules
) -> DataFrame:
    """Count the rows each run would insert, update and delete if the runs were merged sequentially.

    No merge is executed: a key's row count before each run is derived from its stored rows and its latest
    change in each earlier run. The window processes one row per key and run, however many changes the key has.
    """
    changes, rules = align_key_types(replica, changes, rules)
    latest_changes = get_latest_changes_per_run(changes, rules).withColumn(
        "deletes", rules.is_delete()
    )
    prior_runs_window = (
        Window.partitionBy(KEY_HASH, *rules.keys)
        .orderBy(RUN_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_is_delete = F.last("deletes").over(prior_runs_window)
    match_count_expr = (
        F.when(~all_not_null(rules.keys) | previous_is_delete, 0)
        .when(previous_is_delete.isNull(), F.col("stored_rows"))
        .when(F.max("deletes").over(prior_runs_window), 1)
        .otherwise(F.greatest("stored_rows", F.lit(1)))
    )
    is_delete = F.col("deletes")
    match_count = F.col("matched")
    run_counts = (
        _with_stored_row_count(latest_changes, replica, rules.keys)
        .withColumn("matched", match_count_expr)
        .groupBy(RUN_ID_COLUMN)
        .agg(
            F.count_if(~is_delete & (match_count == 0)).alias("inserted_rows"),
            F.sum(F.when(is_delete, 0).otherwise(match_count)).alias("updated_rows"),
            F.sum(F.when(is_delete, match_count).otherwise(0)).alias("deleted_rows"),
            F.count_if(is_delete & (match_count == 0)).alias("ignored_deletes"),
        )
    )
    net_row_change = RunningAggregate(
        F.sum, F.col("inserted_rows") - F.col("deleted_rows")
    )
    running_totals = with_running_aggregates(
        run_counts, [], [RUN_ID_COLUMN], replica_rows=net_row_change
    )
    return running_totals.withColumn(
        "replica_rows", F.col("replica_rows") + replica.select(F.count("*")).scalar()
    )


def find_version_conflicts(
    changes: DataFrame, rules: MergeRules, payload_columns: Sequence[str]
) -> DataFrame:
    """Find keys whose latest version has more than one distinct payload, comparing the raw landed values.

    The first pass reads only keys and versions; payloads are compared only for tied rows.
    """
    version_key = [*rules.keys, *rules.version]
    typed_changes = cast_edm_columns(changes, rules.types_of(version_key))
    version_counts = typed_changes.groupBy(*version_key).agg(F.count("*").alias("rows"))
    latest_versions = first_per_key(
        version_counts, rules.keys, [F.desc_nulls_first(name) for name in rules.version]
    )
    tied_versions = stage(latest_versions.filter(F.col("rows") > 1).drop("rows"))
    payload_counts = (
        lookup(typed_changes, tied_versions, version_key, "left_semi", nulls_match=True)
        .groupBy(*version_key, *payload_columns)
        .agg(F.count("*").alias("rows"))
    )
    is_delete = rules.is_delete()
    return (
        cast_edm_columns(payload_counts, rules.types_of([rules.change_column]))
        .groupBy(*version_key)
        .agg(
            F.sum("rows").alias("tied_rows"),
            F.count("*").alias("distinct_payloads"),
            (F.bool_or(is_delete) & ~F.bool_and(is_delete)).alias("delete_disputed"),
        )
        .filter(F.col("distinct_payloads") > 1)
    )


def build_state_history(changes: DataFrame, rules: MergeRules) -> DataFrame:
    """Build a typed SCD Type 2 history. Each row is valid from its run until the key's next change, exclusive.

    A delete closes the previous version without adding a row. Keys containing nulls are excluded. The
    window processes one row per key and run, however many changes the key has.
    """
    key_window = Window.partitionBy(KEY_HASH, *rules.keys).orderBy(RUN_ID_COLUMN)
    states = get_latest_changes_per_run(changes, rules).filter(all_not_null(rules.keys))
    return states.withColumns(
        {
            "valid_from": F.col(RUN_ID_COLUMN),
            "valid_to": F.lead(RUN_ID_COLUMN).over(key_window),
            "ended_by": F.lead(
                F.when(rules.is_delete(), "delete").otherwise("update")
            ).over(key_window),
        }
    ).filter(~rules.is_delete())


def find_replica_mismatches(
    replica: DataFrame,
    changes: DataFrame,
    rules: MergeRules,
    compare_columns: Sequence[str],
) -> DataFrame:
    """Find non-null keys whose replica rows are inconsistent with the latest landed change."""
    change = F.col(CHANGE)
    is_delete = F.bool_or(change[IS_DELETE])
    is_stored = F.bool_or(IS_STORED)
    differing_columns = matching_labels(
        {
            name: F.bool_or(~change[name].eqNullSafe(named(name)))
            for name in sorted(compare_columns)
        }
    )
    finding = first_matching_label(
        {
            "not_deleted": is_delete & is_stored,
            "missing": ~is_delete & ~is_stored,
            "differs": ~is_delete & (F.size(differing_columns) > 0),
        }
    )
    return (
        join_latest_changes(replica, changes, rules)
        .groupBy(*(change[key].alias(key) for key in rules.keys))
        .agg(
            finding.alias("finding"),
            F.when(is_stored & ~is_delete, differing_columns)
            .otherwise(F.array())
            .alias("differing_columns"),
            F.bool_or(F.col(RUN_ID_COLUMN) > change[RUN_ID_COLUMN])
            .eqNullSafe(True)
            .alias("replica_newer"),
        )
        .filter(all_not_null([*rules.keys, "finding"]))
    )


def find_key_violations(replica: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find keys that contain nulls or are duplicated, with a distinct row count to identify exact duplicates.

    The first pass reads only the key columns. Full rows are compared only for the few invalid keys.
    """
    violation_type = first_matching_label(
        {"null_key": ~all_not_null(keys), "repeated_key": F.col("row_count") > 1}
    )
    key_counts = replica.groupBy(*map(named, keys)).agg(F.count("*").alias("row_count"))
    invalid_keys = stage(
        key_counts.withColumn("problem", violation_type).filter(F.isnotnull("problem"))
    )
    distinct_rows = lookup(replica, invalid_keys, keys, nulls_match=True).distinct()
    return distinct_rows.groupBy(*map(named, keys), "problem", "row_count").agg(
        F.count("*").alias("distinct_rows")
    )
