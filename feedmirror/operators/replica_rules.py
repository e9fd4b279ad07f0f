"""Build replica definitions: one row per entity describing how its replica is typed and merged.

A definition is stored with its replica and contains ``columns`` (null to keep all source fields), ``edm_types``
(by column name; untyped columns default to string) and ``keys`` (empty for a full reload).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmirror.functions.text import is_blank, is_one_of, split_keys, trimmed
from feedmirror.operators.definitions import CHANGE_MODE_FIELD, COUNTER_FIELD
from feedmirror.operators.keyed import lookup
from feedmirror.sources.responses import AUDIT_FIELD

DEFINITION_COLUMNS = ["entity_id", "columns", "edm_types", "keys"]
COUNTER_TYPE = "Edm.Int64"


@dataclass(frozen=True)
class EntityRules:
    """Per-entity rules for ranking records within a run (descending, nulls first) and detecting deletes.

    ``order_by`` is a field name or a list of any length. ``delete_value`` is a string that is cast to the
    type of ``change_field``.
    """

    order_by: str | Sequence[str] = COUNTER_FIELD
    change_field: str = CHANGE_MODE_FIELD
    delete_value: str = "D"

    def __post_init__(self) -> None:
        order_by = (
            list(self.order_by)
            if isinstance(self.order_by, list | tuple)
            else [self.order_by]
        )
        if not all(
            isinstance(value, str)
            for value in (*order_by, self.change_field, self.delete_value)
        ):
            raise TypeError(
                "order_by is a field name or a list of them; change_field and delete_value are text"
            )
        object.__setattr__(self, "order_by", order_by)


def build_definitions_from_control(
    control: DataFrame, types: DataFrame | None = None
) -> DataFrame:
    """Build definitions that keep all fields, using the control table's current keys.

    ``types`` is the output of ``parse_declared_types``. If omitted, all columns are strings.
    """
    df = control.select("entity_id", split_keys("key_columns").alias("keys"))
    df = (
        df.withColumn("edm_types", F.lit(None))
        if types is None
        else df.join(types, "entity_id", "left")
    )
    edm_types = F.coalesce("edm_types", F.create_map().cast("map<string,string>"))
    return df.withColumns(
        {"columns": F.lit(None).cast("array<string>"), "edm_types": edm_types}
    ).select(DEFINITION_COLUMNS)


def build_definitions_from_columns(replica_definitions: DataFrame) -> DataFrame:
    """Build definitions from ``replica_columns``, dropping blank names, duplicates and the audit column."""
    replica_columns = F.coalesce("replica_columns", F.array())

    def is_valid_column(column: Column, index: Column) -> Column:
        name = column["column_name"]
        is_first = F.array_position(replica_columns["column_name"], name) == index + 1
        return ~is_blank(name) & ~is_one_of(name, AUDIT_FIELD) & is_first

    filtered = replica_definitions.select(
        "entity_id", F.filter(replica_columns, is_valid_column).alias("defined")
    )
    return filtered.select(
        "entity_id",
        F.col("defined.column_name").alias("columns"),
        F.map_from_arrays("defined.column_name", "defined.edm_type").alias("edm_types"),
        F.filter("defined", lambda column: column["is_key"])["column_name"].alias(
            "keys"
        ),
    )


def add_missing_definitions(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Append the ``current`` definitions of entities that are missing from ``stored``."""
    return stored.unionByName(current.join(stored, "entity_id", "left_anti"))


def evolve_definitions(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Apply the current keys and types to ``stored`` and return only the definitions that changed.

    ``current`` is the output of ``build_definitions_from_control``. A column keeps its type unless a different
    one is declared, so missing or truncated metadata has no effect. With an explicit column list, the keys are
    replaced only if the new key list is non-empty and all its keys are in the column list.

    Each row also has ``old_keys``, ``retyped`` (columns whose type changed) and ``rekeyed`` (whether the key
    set or the type of a key changed).
    """
    updates = current.select(
        "entity_id",
        F.col("keys").alias("new_keys"),
        F.col("edm_types").alias("declared"),
    )
    df = stored.withColumnsRenamed({"keys": "old_keys", "edm_types": "old_types"}).join(
        updates, "entity_id"
    )

    def has_column(name: Column) -> Column:
        return F.isnull("columns") | F.array_contains("columns", name)

    type_changes = F.map_filter(
        "declared",
        lambda name, new: has_column(name) & ~new.eqNullSafe(F.col("old_types")[name]),
    )
    new_keys_valid = F.isnull("columns") | (
        (F.size("new_keys") > 0) & F.forall("new_keys", has_column)
    )
    df = df.withColumns(
        {
            "edm_types": _merge_maps(F.col("old_types"), type_changes),
            "retyped": F.map_keys(type_changes),
            "keys": F.when(new_keys_valid, F.col("new_keys")).otherwise(
                F.col("old_keys")
            ),
        }
    )
    old_key_set, new_key_set = (
        F.array_sort(F.array_distinct(name)) for name in ("old_keys", "keys")
    )
    df = df.withColumn(
        "rekeyed", (old_key_set != new_key_set) | F.arrays_overlap("keys", "retyped")
    )
    return df.filter(F.col("rekeyed") | (F.size("retyped") > 0)).select(
        *DEFINITION_COLUMNS, "old_keys", "retyped", "rekeyed"
    )


def with_entity_rules(
    definitions: DataFrame, control: DataFrame, rules: Mapping[str, EntityRules]
) -> DataFrame:
    """Add the ``EntityRules`` columns, looked up by trimmed entity name, and type the counter as an integer."""
    schema = "source_entity string, order_by array<string>, change_field string, delete_value string"
    rules_df = control.sparkSession.createDataFrame(
        [(name, *astuple(rule)) for name, rule in rules.items()], schema
    )
    entity_names = control.select(
        "entity_id", trimmed("source_entity").alias("source_entity")
    )
    entity_rules = lookup(entity_names, rules_df, ["source_entity"], "left").drop(
        "source_entity"
    )
    defaults = {
        name: F.coalesce(name, F.lit(default))
        for name, default in vars(EntityRules()).items()
    }
    edm_types = _merge_maps(
        F.col("edm_types"), F.create_map(F.lit(COUNTER_FIELD), F.lit(COUNTER_TYPE))
    )
    return definitions.join(entity_rules, "entity_id").withColumns(
        {**defaults, "edm_types": edm_types}
    )


def _merge_maps(base: Column, overrides: Column) -> Column:
    return F.map_zip_with(base, overrides, lambda _, old, new: F.coalesce(new, old))
