"""Test incremental loads into the replicas of multiple entities."""

from __future__ import annotations

from pyspark.sql import Row

from feedmirror.operators.entity_replicas import EntityReplicas, to_typed_table
from feedmirror.operators.replica_rules import build_definitions_from_control
from feedmirror.storage import Workspace
from tests.support.compare import assert_rows, assert_schema


def test_load_rewrites_only_entities_with_new_data(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    control = spark.createDataFrame(
        [(1, "k"), (2, "k"), (3, "k"), (4, None)],
        "entity_id bigint, key_columns string",
    )

    def load(run_id, records_by_entity):
        pages = [
            (10 * run_id + entity_id, run_id, entity_id, 1, records)
            for entity_id, records in records_by_entity.items()
        ]
        schema = "page_id bigint, audit_id bigint, entity_id bigint, page_no int, records array<map<string, string>>"
        EntityReplicas(workspace, "replicas").load(
            spark.createDataFrame(pages, schema),
            build_definitions_from_control(control),
        )
        return EntityReplicas(workspace, "replicas")

    initial_replicas = load(
        1, {entity_id: [{"k": "07", "v": "old"}] for entity_id in (1, 2, 3, 4)}
    )
    unchanged_file = (
        initial_replicas.table.read().filter("entity_id = 1").first().source_file
    )
    changes = {
        2: [{"k": "07", "ODQ_CHANGEMODE": "D"}],
        3: [{"k": "8", "v": "new"}, {"v": "no key"}],
        4: [{"v": "reloaded", "ODQ_CHANGEMODE": "D"}] * 2,
    }
    updated_replicas = load(2, changes)

    expected = [
        (1, "old"),
        (3, "old"),
        (3, "new"),
        (3, "no key"),
        (4, "reloaded"),
        (4, "reloaded"),
    ]
    assert_rows(updated_replicas.table.read().select("entity_id", "fields.v"), expected)
    assert (
        updated_replicas.table.read().filter("entity_id = 1").first().source_file
        == unchanged_file
    )
    assert_rows(updated_replicas.of_entity(2), [])

    columns = [
        Row(column_name="k", column_type="decimal(38,0)"),
        Row(column_name="AUDIT_ID", column_type="bigint"),
    ]
    typed_df = to_typed_table(updated_replicas.of_entity(3), columns)
    assert_schema(typed_df, "k decimal(38,0), AUDIT_ID bigint")
    assert_rows(typed_df, [(7, 1), (8, 2), (None, 2)])

    updated_replicas.migrate(build_definitions_from_control(control.replace("k", None)))
    assert_rows(updated_replicas.definitions().select("keys").distinct(), [([],)])
    assert_rows(updated_replicas.table.read().select("entity_id", "fields.v"), expected)
