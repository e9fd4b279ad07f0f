"""Store the replicas of any number of entities in one table, updated by a single job.

A table per entity would require a Spark job per entity. Instead, each row stores one record as two maps:
``fields`` holds the raw strings and ``typed`` holds the parsed values of non-string fields. Each replica is
committed together with its definition (see ``replica_rules``). Merge keys are never stored: every merge derives
them for both sides from the same definition, so a metadata change cannot stop an update from matching its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from feedmirror.functions.edm import (
    VALUE_COLUMNS,
    VALUE_TYPES,
    canonical_text,
    column_type,
    typed,
    to_typed_columns,
)
from feedmirror.operators.definitions import COUNTER_FIELD
from feedmirror.operators.extracts import get_latest_runs
from feedmirror.operators.keyed import first_per_key, lookup
from feedmirror.operators.pairing import CHANGE, IS_STORED, join_changes_by_key
from feedmirror.operators.replica_rules import (
    COUNTER_TYPE,
    DEFINITION_COLUMNS,
    EntityRules,
    evolve_definitions,
)
from feedmirror.session import run_concurrently
from feedmirror.sources.responses import AUDIT_FIELD, explode_records
from feedmirror.storage import Workspace, stage, stage_counting

# How the most recent write to a replica affected each row.
KEPT = "kept"
INSERTED = "inserted"
UPDATED = "updated"

_ENTITY_KEY = ["entity_id"]
_MERGE_KEY = ["entity_id", "record_key"]
_RECORD_COLUMNS = ("audit_id", "page_id", "page_no", "record_no", "fields")
_ROW_COLUMNS = ("entity_id", "row_id", *_RECORD_COLUMNS)


class EntityReplicas:
    """Stored replicas. A load reads and rewrites only the entities with incoming records."""

    def __init__(self, workspace: Workspace, name: str) -> None:
        self._workspace, self._name = workspace, name
        self.table = workspace.landing(name, _ENTITY_KEY)

    def definitions(self) -> DataFrame:
        """Return the definition of each stored replica, including empty replicas."""
        return self.table.contents().select(DEFINITION_COLUMNS)

    def of_entity(self, entity_id: int) -> DataFrame:
        """Return the stored rows of one entity. Reading a small entity opens only one file."""
        return self.table.read_unit(entity_id)

    def adopt(self, definitions: DataFrame, rows: DataFrame) -> None:
        """Import existing replicas that are not yet in this table. ``rows`` comes from ``entity_replicas``."""
        if self.table.exists():
            definitions = definitions.join(self.definitions(), _ENTITY_KEY, "left_anti")
        definitions, new_count = stage_counting(definitions, F.lit(True))
        if new_count or not self.table.exists():
            missing_column_types = {
                "page_id": "bigint",
                "page_no": "int",
                "record_no": "int",
            }
            imported_rows = lookup(rows, definitions, _ENTITY_KEY).withColumns(
                {
                    "fields": _to_deduplicated_field_map(F.col("fields")),
                    "effect": F.lit(KEPT),
                }
                | {
                    name: F.lit(None).cast(data_type)
                    for name, data_type in missing_column_types.items()
                }
            )
            self._store(imported_rows.select(*_ROW_COLUMNS, "effect"), definitions)

    def load(
        self, batches: DataFrame, definitions: DataFrame, from_empty: bool = False
    ) -> DataFrame:
        """Apply the landed ``batches`` of the defined entities and return the updated replicas of those with batches.

        Entities with keys are merged into their stored rows, or into an empty replica if ``from_empty`` is set.
        The rest are fully reloaded from their latest run. ``definitions`` may also include the ``EntityRules``
        columns and ``match_on``, which overrides the merge keys for this load only.
        """
        if "match_on" not in definitions.columns:
            definitions = definitions.withColumn("match_on", F.col("keys"))
        entities = stage(
            definitions.join(
                get_latest_runs(batches).withColumnRenamed("audit_id", "newest_run"),
                _ENTITY_KEY,
            )
        )
        records = explode_records(lookup(batches, entities, _ENTITY_KEY))
        has_keys = F.size("match_on") > 0
        record_key = _record_key("match_on")

        changes = records.filter(has_keys).select(
            "entity_id", *_RECORD_COLUMNS, record_key, *_rank_and_delete_flag(entities)
        )
        newest_first = [
            F.desc_nulls_first(name)
            for name in ("audit_id", "rank", "page_no", "record_no")
        ]
        latest_changes = first_per_key(
            changes, _MERGE_KEY, newest_first, keep_hash=True
        ).drop("rank")
        if self.table.exists() and not from_empty:
            stored_rows = self._rows_of(entities.filter(has_keys)).select(
                *_ROW_COLUMNS, record_key
            )
            merged = _resolve_changes(
                join_changes_by_key(
                    stored_rows, latest_changes, _MERGE_KEY, _is_complete_key(), changes
                )
            )
        else:
            merged = _to_inserted_rows(latest_changes.filter("NOT deletes"))
        reloaded = records.filter(
            ~has_keys & (F.col("audit_id") == F.col("newest_run"))
        )
        return self._store(merged.unionByName(_to_inserted_rows(reloaded)), entities)

    def migrate(self, current_definitions: DataFrame) -> None:
        """Apply type and key changes from ``current_definitions`` to the replicas (see ``evolve_definitions``).

        Rows that end up with the same complete key are deduplicated, keeping the latest. Duplicates go to
        ``<name>_quarantine`` and changes are logged to ``<name>_migrations``. Both are written before the replicas,
        so every dropped row has an audit trail.
        """
        changed_definitions, changed_count = stage_counting(
            evolve_definitions(self.definitions(), current_definitions), F.lit(True)
        )
        if not changed_count:
            return
        rows = self._rows_of(changed_definitions).select("*", _record_key("keys"))
        rows = rows.select(
            *_ROW_COLUMNS,
            "record_key",
            (F.col("rekeyed") & _is_complete_key()).alias("competes"),
            _count_lost_values(),
        )
        rows = stage(rows.withColumn("serial", F.monotonically_increasing_id()))
        newest_first = [
            F.desc(name)
            for name in ("audit_id", "row_id", "page_no", "record_no", "serial")
        ]
        latest_rows = first_per_key(rows.filter("competes"), _MERGE_KEY, newest_first)
        duplicates = stage(
            rows.filter("competes")
            .join(latest_rows, "serial", "left_anti")
            .select(*_ROW_COLUMNS)
        )

        loss_counts = rows.groupBy(_ENTITY_KEY).agg(
            F.sum("lost_values").alias("unreadable_values")
        )
        loss_counts = loss_counts.join(
            duplicates.groupBy(_ENTITY_KEY).agg(F.count("*").alias("displaced_rows")),
            _ENTITY_KEY,
            "left",
        )
        report = (
            changed_definitions.drop("columns")
            .join(loss_counts, _ENTITY_KEY, "left")
            .fillna(0)
        )
        run_concurrently(
            self._workspace.spark,
            lambda: self._workspace.table(f"{self._name}_quarantine").append(
                duplicates
            ),
            lambda: self._workspace.table(f"{self._name}_migrations").append(report),
        )
        self._store(
            rows.filter("NOT competes")
            .unionByName(latest_rows)
            .select(*_ROW_COLUMNS, F.lit(KEPT).alias("effect")),
            changed_definitions,
        )

    def _rows_of(self, entities: DataFrame) -> DataFrame:
        return lookup(
            self.table.read(only=entities.select(_ENTITY_KEY)), entities, _ENTITY_KEY
        )

    def _store(self, rows: DataFrame, definitions: DataFrame) -> DataFrame:
        """Overwrite the replicas in ``definitions`` with ``rows``, projected and cast to the defined schema."""
        definitions = definitions.select(DEFINITION_COLUMNS)
        fields = F.col("fields")
        edm_types = F.col("edm_types")
        defined_fields = F.map_from_arrays(
            "columns", F.transform("columns", lambda name: fields[name])
        )
        non_string_fields = F.map_filter(
            fields,
            lambda name, text: text.isNotNull()
            & (column_type(edm_types[name]) != "string"),
        )
        typed_values = F.transform_values(
            non_string_fields,
            lambda name, text: F.struct(*to_typed_columns(text, edm_types[name])[1:]),
        )
        # Rebalancing writes a small entity to a single file and lets Spark split a very large one across tasks.
        rebalanced = lookup(rows, definitions, _ENTITY_KEY).hint(
            "rebalance", "entity_id"
        )
        conformed = rebalanced.withColumn(
            "fields", F.coalesce(defined_fields, fields)
        ).withColumn("typed", typed_values)
        return self.table.land(conformed.select(*rows.columns, "typed"), definitions)


def _to_deduplicated_field_map(field_entries: Column) -> Column:
    """Build a map of the defined ``columns`` from an array of fields, keeping the last value of duplicate names."""

    def get_last_value(name: Column) -> Column:
        return F.try_element_at(
            F.filter(field_entries, lambda field: field["field_name"] == name),
            F.lit(-1),
        )["field_value"]

    return F.map_from_arrays("columns", F.transform("columns", get_last_value))


def _record_key(key_names_column: str) -> Column:
    key = F.transform(
        key_names_column,
        lambda name: canonical_text(F.col("fields")[name], F.col("edm_types")[name]),
    )
    return key.alias("record_key")


def _is_complete_key() -> Column:
    return (F.size("record_key") > 0) & F.forall("record_key", F.isnotnull)


def _rank_and_delete_flag(entities: DataFrame) -> list[Column]:
    """Return a record's ``rank`` within its run and its ``deletes`` flag, using the entity's rules or the defaults."""
    fields = F.col("fields")
    edm_types = F.col("edm_types")
    default_rules = EntityRules()
    if "order_by" not in entities.columns:
        is_delete = fields[default_rules.change_field].eqNullSafe(
            default_rules.delete_value
        )
        return [
            typed(fields[COUNTER_FIELD], COUNTER_TYPE).alias("rank"),
            is_delete.alias("deletes"),
        ]

    def to_nulls_last_sort_key(value: Column) -> Column:
        return F.struct(
            F.coalesce(
                *(value[column].cast("string") for column in VALUE_COLUMNS)
            ).isNull(),
            value,
        )

    sort_values = F.transform(
        "order_by",
        lambda name: F.struct(*to_typed_columns(fields[name], edm_types[name])),
    )
    raw_modes = F.array(fields[F.col("change_field")], "delete_value")
    modes = F.transform(
        raw_modes, lambda text: canonical_text(text, edm_types[F.col("change_field")])
    )
    return [
        F.transform(sort_values, to_nulls_last_sort_key).alias("rank"),
        (modes[0] == modes[1]).eqNullSafe(True).alias("deletes"),
    ]


def _to_inserted_rows(records: DataFrame) -> DataFrame:
    return records.withColumn("row_id", F.lit(None).cast("bigint")).select(
        *_ROW_COLUMNS, F.lit(INSERTED).alias("effect")
    )


def _resolve_changes(joined_rows: DataFrame) -> DataFrame:
    change = F.col(CHANGE)
    effect = (
        F.when(change.isNull(), KEPT)
        .when(F.col(IS_STORED), UPDATED)
        .otherwise(INSERTED)
    )
    merged_columns = {
        name: F.coalesce(change[name], name) for name in ("entity_id", *_RECORD_COLUMNS)
    }
    return (
        joined_rows.filter(~change["deletes"].eqNullSafe(True))
        .withColumns(merged_columns)
        .select(*_ROW_COLUMNS, effect.alias("effect"))
    )


def _count_lost_values() -> Column:
    """Count a row's ``retyped`` columns whose non-null value becomes null under the new type."""

    def becomes_null(name: Column) -> Column:
        had_value = F.coalesce(
            *(column.cast("string") for column in get_typed_value_columns(name))
        ).isNotNull()
        return (
            had_value
            & canonical_text(F.col("fields")[name], F.col("edm_types")[name]).isNull()
        )

    return F.size(F.filter("retyped", becomes_null)).alias("lost_values")


def get_typed_value_columns(name: Column) -> list[Column]:
    """Return a stored row's value for column ``name`` as one column per entry in ``VALUE_COLUMNS``."""
    typed_value = F.col("typed")[name]
    string_value = F.when(typed_value.isNull(), F.col("fields")[name])
    return [
        string_value.alias(VALUE_COLUMNS[0]),
        *(typed_value[column].alias(column) for column in VALUE_COLUMNS[1:]),
    ]


def unpivot_rows(rows: DataFrame, name: str = "column_name") -> DataFrame:
    """Unpivot to one row per stored row and column, with the column name in ``name`` and its value in ``VALUE_COLUMNS``."""
    values = F.transform(
        F.map_keys("fields"),
        lambda column: F.struct(column.alias(name), *get_typed_value_columns(column)),
    )
    return rows.select("*", F.inline(values)).drop("fields", "typed")


def with_inferred_columns(definitions: DataFrame, rows: DataFrame) -> DataFrame:
    """Infer ``columns`` from the stored ``rows`` for definitions that keep every field (null ``columns``)."""
    schemaless_rows = lookup(
        rows, definitions.filter(F.isnull("columns")), _ENTITY_KEY, "left_semi"
    )
    field_names = schemaless_rows.select(
        "entity_id", F.posexplode(F.map_keys("fields")).alias("place", "name")
    )
    first_positions = field_names.groupBy("entity_id", "name").agg(
        F.min("place").alias("place")
    )
    inferred_columns = first_positions.groupBy(_ENTITY_KEY).agg(
        F.sort_array(F.collect_list(F.struct("place", "name"))).alias("found")
    )
    columns = F.coalesce("columns", "found.name", F.map_keys("edm_types"))
    return (
        definitions.join(inferred_columns, _ENTITY_KEY, "left")
        .withColumn("columns", columns)
        .drop("found")
    )


def get_entity_columns(onboarded_columns: DataFrame, entity_id: int) -> list[Row]:
    """Collect one entity's rows from ``onboarded_columns``, sorted by ordinal."""
    columns = onboarded_columns.filter(F.col("entity_id") == entity_id).collect()
    if not columns:
        raise ValueError(f"entity {entity_id} has not been onboarded")
    return sorted(columns, key=lambda column: column.ordinal)


def to_typed_table(rows: DataFrame, columns: list[Row]) -> DataFrame:
    """Convert one entity's stored rows to a flat, typed table using ``columns`` from ``get_entity_columns``."""
    value_types = {value_type.column_type: value_type for value_type in VALUE_TYPES}

    def get_typed_value(column: Row) -> Column:
        if column.column_name == AUDIT_FIELD:
            return F.col("audit_id")
        raw_value = F.col("fields")[column.column_name]
        value_type = value_types.get(column.column_type)
        return value_type.cast(raw_value) if value_type else raw_value

    return rows.select(
        *(get_typed_value(column).alias(column.column_name) for column in columns)
    )
