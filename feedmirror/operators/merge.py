"""Merge landed changes into a replica: deduplicate to the latest version per key, then delete, update or insert.

A delete removes all stored rows with its key. An upsert updates all of them, or is inserted if none match.
Columns that exist only in the replica keep their values, and are null in inserted rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmirror.functions.columns import named, all_not_null, require_columns
from feedmirror.operators.casting import cast_edm_columns
from feedmirror.operators.keyed import KEY_HASH, first_per_key, with_key_hash
from feedmirror.operators.pairing import CHANGE, IS_STORED, join_changes_by_key
from feedmirror.storage import SnapshotTable

RUN_ID_COLUMN = "audit_id"
IS_DELETE = "_deletes"
DEFAULT_RUNS_PER_COMMIT = 8


@dataclass(frozen=True)
class MergeRules:
    """Configuration for casting, deduplicating and merging an entity's changes.

    Attributes:
        keys: Business key columns. Nulls are equal for deduplication, but never match a stored row.
        order_by: Columns that rank a key's changes within one run, descending with nulls first.
            A higher ``audit_id`` always takes precedence.
        tie_breakers: Columns that break ties between equal versions, making the result deterministic.
        change_column: Column that marks deletes, or ``None`` if the feed has no deletes.
        delete_value: The exact value that marks a delete. Any other value, including null, is an upsert.
        edm_types: Source EDM types of the columns that land as strings.
        keep_newer_by: Skip the change for stored rows that rank above it on these columns. If empty,
            the change is always applied.
    """

    keys: Sequence[str]
    order_by: Sequence[str] = ("odq_entitycntr",)
    tie_breakers: Sequence[str] = ()
    change_column: str | None = "odq_changemode"
    delete_value: object = "D"
    edm_types: Mapping[str, str] = field(default_factory=dict)
    keep_newer_by: Sequence[str] = ()

    def __post_init__(self) -> None:
        if any(
            isinstance(columns, str)
            for columns in (
                self.keys,
                self.order_by,
                self.tie_breakers,
                self.keep_newer_by,
            )
        ):
            raise TypeError(
                "keys, order_by, tie_breakers and keep_newer_by are lists of column names"
            )
        if not self.keys:
            raise ValueError(
                "a merge needs a business key; reload an entity that has none"
            )

    @property
    def version(self) -> list[str]:
        """The columns that define a row's version, most significant first."""
        return [RUN_ID_COLUMN, *self.order_by]

    @property
    def ranking(self) -> list[str]:
        """The sort columns used to select the latest change per key, most significant first."""
        return [*self.version, *self.tie_breakers]

    @property
    def required_columns(self) -> list[str]:
        """The columns that changes must have to be merged."""
        change_columns = [self.change_column] if self.change_column else []
        return [*self.keys, *self.ranking, *change_columns, *self.keep_newer_by]

    def is_delete(self) -> Column:
        """Return a non-null predicate that is true for deletes. Expects the change column to be cast already."""
        return (
            named(self.change_column).eqNullSafe(self.delete_value)
            if self.change_column
            else F.lit(False)
        )

    def types_of(self, columns: Sequence[str]) -> dict[str, str]:
        """Return the ``edm_types`` entries for the given columns."""
        return {
            name: edm_type
            for name, edm_type in self.edm_types.items()
            if name in columns
        }

    def once_typed(self, columns: Sequence[str]) -> MergeRules:
        """Return a copy of the rules with the already cast ``columns`` removed from ``edm_types``."""
        return replace(
            self,
            edm_types={
                name: edm_type
                for name, edm_type in self.edm_types.items()
                if name not in columns
            },
        )


def get_latest_changes(
    changes: DataFrame, rules: MergeRules, keep_hash: bool = False
) -> DataFrame:
    """Return the latest change per key, cast to its EDM types. Deletes are ranked like any other change.

    Only the key and ranking columns are cast before deduplication; the rest are cast afterwards.
    """
    require_columns(
        changes.columns,
        [*rules.required_columns, *rules.edm_types],
        "the landed changes",
    )
    dedup_columns = [*rules.keys, *rules.ranking]
    newest_first = [named(name).desc_nulls_first() for name in rules.ranking]
    latest_changes = first_per_key(
        cast_edm_columns(changes, rules.types_of(dedup_columns)),
        rules.keys,
        newest_first,
        keep_hash,
    )
    return cast_edm_columns(latest_changes, rules.once_typed(dedup_columns).edm_types)


def get_latest_changes_per_run(changes: DataFrame, rules: MergeRules) -> DataFrame:
    """Return the latest typed change per key and run, with ``KEY_HASH`` computed from the business key only."""
    return with_key_hash(
        get_latest_changes(changes, replace(rules, keys=[*rules.keys, RUN_ID_COLUMN])),
        rules.keys,
    )


def join_latest_changes(
    replica: DataFrame, changes: DataFrame, rules: MergeRules
) -> DataFrame:
    """Join the replica to the latest typed changes, flagged with ``IS_DELETE``, using ``join_changes_by_key``.

    Deduplication and the join share one shuffle of the changes.
    """
    changes, rules = align_key_types(replica, changes, rules)
    latest_changes = get_latest_changes(changes, rules, keep_hash=True).withColumn(
        IS_DELETE, rules.is_delete()
    )
    return join_changes_by_key(
        replica, latest_changes, rules.keys, F.lit(True), changes
    )


def merge(
    replica: DataFrame | None, changes: DataFrame, rules: MergeRules
) -> DataFrame:
    """Merge all landed ``changes`` into the replica as one batch. If there is no replica, build it from the upserts."""
    if replica is None:
        return get_latest_changes(changes, rules).filter(~rules.is_delete())
    return _apply_changes(join_latest_changes(replica, changes, rules), rules)


def merge_null_safe(
    replica: DataFrame | None, changes: DataFrame, rules: MergeRules
) -> DataFrame:
    """Like ``merge``, but with null-safe key matching, so repeating a merge does not duplicate rows with null keys."""
    key_struct = F.struct(*map(named, rules.keys))
    keyed_changes = cast_edm_columns(changes, rules.types_of(rules.keys)).withColumn(
        "_key", key_struct
    )
    keyed_replica = None if replica is None else replica.withColumn("_key", key_struct)
    return merge(
        keyed_replica,
        keyed_changes,
        replace(rules.once_typed(rules.keys), keys=["_key"]),
    ).drop("_key")


def merge_runs_in_order(
    replica: DataFrame,
    changes: DataFrame,
    rules: MergeRules,
    last_run: int | None = None,
) -> DataFrame:
    """Compute in one pass the result of merging the runs in ``changes`` sequentially, oldest first.

    Unlike a single ``merge``, each run is deduplicated separately. A key deleted in one run and upserted
    in a later one is reinserted as a single new row, and every run inserts its null keys again.

    Values come only from a key's latest change; earlier runs are checked only for deletes.
    Passing ``last_run``, the last run in ``changes``, skips that check for it without affecting the result.
    """
    if rules.keep_newer_by:
        raise ValueError(
            "runs that are merged in turn always overwrite; use merge to keep newer stored rows"
        )
    changes, rules = align_key_types(replica, changes, rules)
    has_key = all_not_null(rules.keys)
    keyed_changes = changes.filter(has_key & F.isnotnull(RUN_ID_COLUMN))
    latest_changes = get_latest_changes(
        keyed_changes, rules, keep_hash=True
    ).withColumn(IS_DELETE, rules.is_delete())
    deleted_keys = _get_deleted_keys(
        (
            keyed_changes
            if last_run is None
            else keyed_changes.filter(F.col(RUN_ID_COLUMN) < last_run)
        ),
        rules,
    )
    merged = _apply_changes(
        join_changes_by_key(
            replica,
            latest_changes,
            rules.keys,
            F.lit(True),
            changes,
            cleared=deleted_keys,
        ),
        rules,
    )
    null_key_upserts = get_latest_changes_per_run(
        changes.filter(~has_key), rules
    ).filter(~rules.is_delete())
    inserts = null_key_upserts.select(
        *(named(name) for name in replica.columns if name in changes.columns)
    )
    return merged.unionByName(inserts, allowMissingColumns=True)


def merge_pending_runs(
    table: SnapshotTable,
    changes: DataFrame,
    rules: MergeRules,
    initial_replica: DataFrame,
    runs_per_commit: int = DEFAULT_RUNS_PER_COMMIT,
    max_runs: int | None = None,
) -> DataFrame:
    """Merge pending runs into the stored replica in order, starting from ``initial_replica`` if none exists.

    Each commit records the ``merged_runs`` and their row counts, so an interrupted job resumes without
    repeating a run, and late-arriving runs are still merged. ``runs_per_commit`` trades work lost on
    interruption against rewrites of the replica, and never affects the result. Runs beyond ``max_runs``
    are left for the next job.

    A run is never applied twice. If a merged run has since gained rows, this raises ``ValueError``
    before writing anything, rather than silently skipping them.
    """
    if runs_per_commit < 1:
        raise ValueError("a commit holds at least one run")
    landed_counts, merged_counts = dict(
        changes.groupBy(RUN_ID_COLUMN).count().collect()
    ), dict(table.progress.get("merged_runs", []))
    if runs_with_new_rows := [
        run
        for run, row_count in merged_counts.items()
        if landed_counts.get(run, 0) > row_count
    ]:
        raise ValueError(
            f"runs {runs_with_new_rows} have gained rows since they were merged; land those under a new audit_id"
        )
    for runs in batched(
        sorted(landed_counts.keys() - merged_counts.keys())[:max_runs], runs_per_commit
    ):
        merged = merge_runs_in_order(
            table.read_or(initial_replica),
            changes.filter(F.col(RUN_ID_COLUMN).isin(*runs)),
            rules,
            last_run=runs[-1],
        )
        merged_counts |= {run: landed_counts[run] for run in runs}
        table.publish(merged, merged_runs=list(map(list, merged_counts.items())))
    return table.read_or(initial_replica)


def align_key_types(
    replica: DataFrame, changes: DataFrame, rules: MergeRules
) -> tuple[DataFrame, MergeRules]:
    """Cast change keys to the replica's types so equal keys hash identically. Return the changes and updated rules."""
    require_columns(replica.columns, [*rules.keys, *rules.keep_newer_by], "the replica")
    require_columns(changes.columns, rules.required_columns, "the landed changes")
    typed_changes = cast_edm_columns(changes, rules.types_of(rules.keys))
    mismatched_keys = [
        name
        for name, _ in set(replica.dtypes) - set(typed_changes.dtypes)
        if name in rules.keys
    ]
    key_casts = {
        key: named(key).cast(replica.schema[key].dataType) for key in mismatched_keys
    }
    return typed_changes.withColumns(key_casts), rules.once_typed(rules.keys)


def _get_deleted_keys(changes: DataFrame, rules: MergeRules) -> DataFrame:
    """Return keys whose latest change in any run is a delete. Ties favour the upsert, as it may be the final change."""
    keys = list(map(named, rules.keys))
    newest_first = [named(name).desc_nulls_first() for name in rules.ranking]
    # Don't partition by KEY_HASH: with so few columns, it would double the shuffle size.
    run_window = Window.partitionBy(*keys, RUN_ID_COLUMN).orderBy(
        *newest_first, IS_DELETE
    )
    typed_changes = cast_edm_columns(changes, rules.edm_types).withColumn(
        IS_DELETE, rules.is_delete()
    )
    latest_changes = typed_changes.withColumn(
        "_rank", F.row_number().over(run_window)
    ).filter("_rank = 1")
    return latest_changes.filter(IS_DELETE).select(*keys).distinct()


def _apply_changes(joined: DataFrame, rules: MergeRules) -> DataFrame:
    """Apply the deletes and upserts in the joined rows and return the resulting replica."""
    change = F.col(CHANGE)
    change_columns = joined.schema[CHANGE].dataType.names
    should_apply = change.isNotNull()
    if version_columns := rules.keep_newer_by:
        is_current = _nulls_last_sort_key(
            [change[name] for name in version_columns]
        ) >= _nulls_last_sort_key([*map(named, version_columns)])
        should_apply &= ~F.col(IS_STORED) | is_current
    updates = {
        name: F.when(should_apply, change[name]).otherwise(named(name))
        for name in joined.columns
        if name in change_columns
    }
    return (
        joined.filter(~(should_apply & change[IS_DELETE]))
        .withColumns(updates)
        .drop(IS_STORED, CHANGE)
    )


def _nulls_last_sort_key(values: Sequence[Column]) -> Column:
    """Build a struct that compares like the tuple of ``values``, with nulls greater than any other value."""
    parts = [part for value in values for part in (value.isNull(), value)]
    return F.struct(*(part.alias(f"part_{index}") for index, part in enumerate(parts)))
