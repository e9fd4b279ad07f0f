"""The full outer join between stored rows and changes that underlies a merge.

Spark cannot apply broadcast or skew join optimisations to a full outer join. For large tables this
module provides both, depending on row counts and sampled key frequencies:

* If few keys change, stored rows with unchanged keys bypass the join and are never shuffled.
* Hot keys in the stored table are salted, and their changes are replicated to each salt value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmirror.functions.columns import all_of, named, all_not_null
from feedmirror.operators.keyed import KEY_HASH, with_key_hash
from feedmirror.storage import checkpointed

# Tables below this row count use a plain join.
LARGE_TABLE_ROWS = 100_000

# Approximate stored row count at which a key is hot. Only the most frequent keys are salted; any other
# key then accounts for less than 1 / MAX_HOT_KEYS of the rows and is joined unsalted.
HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 2000
_SAMPLED_ROWS_PER_HOT_KEY = 20

# Maximum number of changes whose key hashes are broadcast, at eight bytes each.
MAX_BROADCAST_CHANGES = 2_000_000
_STORED_ROWS_PER_BROADCAST_CHANGE = 10

IS_STORED = "_is_stored"
CHANGE = "_change"


def join_changes_by_key(
    stored: DataFrame,
    latest_changes: DataFrame,
    keys: Sequence[str],
    can_match: Column,
    changed_keys: DataFrame,
    cleared: DataFrame | None = None,
) -> DataFrame:
    """Full outer join on ``keys``, returning the ``stored`` columns, the ``IS_STORED`` flag and the ``CHANGE`` struct.

    Args:
        stored: Target table; must be cheap to rescan. Keys may be duplicated. Keys containing nulls never match.
        latest_changes: Changes with a ``KEY_HASH`` column and the same key types as ``stored``.
        keys: The join key columns.
        can_match: Non-null predicate selecting the changes that may match stored rows, at most one per key.
        changed_keys: A table that is cheap to count and has every key in ``latest_changes``. Duplicates are allowed.
        cleared: Distinct, non-null keys from ``latest_changes`` whose stored rows are replaced by one placeholder row.
    """
    stored_count = stored.count()
    target = with_key_hash(stored, keys).withColumn(IS_STORED, F.lit(True))
    unchanged = None
    on = [KEY_HASH, *keys]
    changes = latest_changes.select(
        *map(named, on), F.struct("*").alias(CHANGE), can_match.alias("_can_match")
    )
    should_keep, salted_keys = F.lit(True), None
    if stored_count >= LARGE_TABLE_ROWS:
        if changed_keys.count() <= min(
            MAX_BROADCAST_CHANGES, stored_count // _STORED_ROWS_PER_BROADCAST_CHANGE
        ):
            hashes = F.broadcast(
                with_key_hash(changed_keys, keys).select(KEY_HASH).distinct()
            )
            target, unchanged = target.join(hashes, KEY_HASH, "left_semi"), target.join(
                hashes, KEY_HASH, "left_anti"
            )
        hot_keys = _find_hot_keys(stored, keys)
        if hot_keys.take(1):
            salted_keys = checkpointed(hot_keys)
            target, changes = _salt_hot_keys(target, changes, keys, salted_keys)
            on, should_keep = [*on, "_salt"], F.col(IS_STORED) | ~F.col("_is_copy")
    if cleared is not None:
        target = _collapse_cleared_keys(target, cleared, keys, on, salted_keys)

    aliases = {name: f"_change_key_{index}" for index, name in enumerate(on)}
    join_condition = all_of(
        named(name) == F.col(alias) for name, alias in aliases.items()
    ) & F.col("_can_match")
    joined = target.join(
        changes.withColumnsRenamed(aliases).hint("merge"), join_condition, "full"
    ).filter(should_keep)
    if unchanged is not None:
        joined = joined.unionByName(unchanged, allowMissingColumns=True)
    return joined.select(
        *map(named, stored.columns), F.isnotnull(IS_STORED).alias(IS_STORED), CHANGE
    )


def _collapse_cleared_keys(
    stored: DataFrame,
    cleared: DataFrame,
    keys: Sequence[str],
    on: Sequence[str],
    hot_keys: DataFrame | None,
) -> DataFrame:
    """Replace each ``cleared`` key's rows with one key-only placeholder, reusing the join's shuffle and sort."""
    placeholders = with_key_hash(cleared, keys).withColumn(IS_STORED, F.lit(False))
    keep_placeholder = F.lit(True)
    if hot_keys is not None:
        # Replicate a hot key's placeholder to every salt value, as for changes. Only one copy is kept.
        _, replicated = _salt_hot_keys(
            stored, placeholders.withColumn("_can_match", F.lit(True)), keys, hot_keys
        )
        placeholders = replicated.drop("_can_match", "_is_copy")
        keep_placeholder = F.col("_salt") == 0
    has_no_placeholder = F.bool_and(IS_STORED).over(Window.partitionBy(*map(named, on)))
    should_keep = F.when(F.col(IS_STORED), has_no_placeholder).otherwise(
        keep_placeholder
    )
    combined = stored.unionByName(placeholders, allowMissingColumns=True).withColumn(
        "_stays", should_keep
    )
    return combined.filter("_stays").drop("_stays").withColumn(IS_STORED, F.lit(True))


def _find_hot_keys(stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Detect hot keys by sampling and return them as the struct ``_hot_key``. All are guaranteed to be in ``stored``."""
    sample = stored.select(F.struct(*map(named, keys)).alias("_hot_key")).sample(
        min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS), seed=0
    )
    frequent_keys = (
        sample.groupBy("_hot_key")
        .count()
        .filter(F.col("count") >= _SAMPLED_ROWS_PER_HOT_KEY)
    )
    return frequent_keys.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).drop("count")


def _salt_hot_keys(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both join sides. Changes flagged ``_is_copy`` have an existing key and must never be inserted."""
    num_salts = 4 * int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = F.isnotnull("_hot_key")

    def mark_hot_keys(df: DataFrame) -> DataFrame:
        return df.join(
            F.broadcast(hot_keys),
            F.struct(*map(named, keys)) == F.col("_hot_key"),
            "left",
        )

    # Salting by input partition spreads identical rows and, unlike a random salt, is deterministic on retry.
    salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(F.col("_is_copy"), num_salts - 1).otherwise(0))
    )
    is_copy = is_hot & all_not_null(keys) & F.col("_can_match")
    return (
        mark_hot_keys(stored).withColumn("_salt", salt).drop("_hot_key"),
        mark_hot_keys(changes)
        .withColumn("_is_copy", is_copy)
        .withColumn("_salt", exploded_salts)
        .drop("_hot_key"),
    )
