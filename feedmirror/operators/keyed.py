"""Skew-tolerant deduplication, join and update helpers for keyed tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmirror.functions.columns import all_of, named, all_not_null

KEY_HASH = "_key_hash"


def with_key_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``KEY_HASH`` for use as the leading partition and sort column, ahead of the keys.

    Spark sorts fastest on the first column's eight-byte prefix, which is identical across zero-padded keys.
    """
    return rows.withColumn(KEY_HASH, F.xxhash64(*map(named, keys)))


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    keep_hash: bool = False,
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``. Null keys are treated as equal.

    Spark plans this exact pattern as a partial and a final ``WindowGroupLimit``: each input task reduces
    every key to one row before the shuffle, so a hot key shuffles one row per task instead of all its rows.
    With ``keep_hash``, a subsequent join on ``KEY_HASH`` and the keys needs no additional shuffle.
    """
    key_window = Window.partitionBy(KEY_HASH, *map(named, keys)).orderBy(*order_by)
    ranked = with_key_hash(rows, keys).withColumn(
        "_rank", F.row_number().over(key_window)
    )
    deduplicated = ranked.filter("_rank = 1").drop("_rank")
    return deduplicated if keep_hash else deduplicated.drop(KEY_HASH)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per key.

    Spark broadcasts the table if it is known to be small. Otherwise adaptive query execution splits the skewed
    partition, but only if no step before or after the join shares its partitioning. A null-safe join is
    partitioned by its own derived expressions, so its partitioning is never shared.
    """
    key_aliases = {key: f"_lookup_key_{index}" for index, key in enumerate(keys)}
    lookup_table = table if nulls_match else table.filter(all_not_null(keys))
    join_condition = all_of(
        named(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    return rows.join(
        lookup_table.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def with_keys_in(rows: DataFrame, listed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose key appears in ``listed`` (semi join). Both sides may be skewed."""
    return lookup(rows, listed.select(*keys).distinct(), keys, "left_semi")


def without_keys_in(
    rows: DataFrame, listed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose key does not appear in ``listed`` (anti join). Both sides may be skewed."""
    return lookup(rows, listed.select(*keys).distinct(), keys, "left_anti")


def update_where(
    rows: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply ``UPDATE rows SET assignments WHERE condition``. A null condition leaves the row unchanged."""
    return rows.withColumns(
        {
            name: F.when(condition, value).otherwise(named(name))
            for name, value in assignments.items()
        }
    )


def update_matched(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str] | Mapping[str, Column],
    keep_if_null: Collection[str] = (),
) -> DataFrame:
    """Update the rows of ``target`` that match a row in ``updates``, without inserting new rows.

    ``keys`` lists the join keys, on which ``updates`` must be unique, and may map each to the ``target``
    expression it must equal. Every other column of ``updates`` overwrites the target column of the same name,
    even with nulls, except that a null in a ``keep_if_null`` column preserves the existing value. Columns
    missing from ``target`` are added, and are null in unmatched rows.
    """
    if not isinstance(keys, Mapping):
        keys = {name: named(name) for name in keys}
    update = F.col("_update")
    update_structs = updates.select(F.struct("*").alias("_update"))
    joined = target.join(
        update_structs,
        all_of(update[name] == target_key for name, target_key in keys.items()),
        "left",
    )

    def get_updated_value(name: str) -> Column:
        if name not in target.columns:
            return update[name]
        should_update = (
            update[name].isNotNull() if name in keep_if_null else update.isNotNull()
        )
        return F.when(should_update, update[name]).otherwise(named(name))

    return joined.withColumns(
        {name: get_updated_value(name) for name in updates.columns if name not in keys}
    ).drop("_update")
