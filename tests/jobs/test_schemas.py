"""Test the schema and profiling jobs for landed fields against the pure Python reference model."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import pairwise

from feedmirror.plans import profiling, schemas
from feedmirror.storage import Workspace
from tests.support.compare import assert_rows, assert_schema
from tests.support.value_model import (
    COLUMN_TYPES,
    parse_key_columns,
    sanitise,
    typed,
    unescape,
)


def _count_field_names(records):
    return Counter(name for record in records for name in record.fields)


def test_field_name_cleanup(spark, data):
    result = schemas.field_name_cleanup(spark, data.path)
    assert_schema(
        result,
        "entity_id bigint, field_name string, clean_name string, clashes boolean, record_count bigint",
    )
    expected = []
    for entity_id, records in data.feeds.records.items():
        counts = _count_field_names(records)
        clean_counts = Counter(map(sanitise, counts))
        expected += [
            (entity_id, name, sanitise(name), clean_counts[sanitise(name)] > 1, count)
            for name, count in counts.items()
        ]
    assert_rows(result, expected)


def _find_conflicting_columns(extract):
    for column in extract.records[0].fields:
        non_null = [
            record
            for record in extract.records
            if record.values.get(column) is not None
        ]
        inferred_type = next(
            (
                type(record.values[column])
                for record in non_null
                if record.page.page_no == 1
            ),
            str,
        )
        if any(type(record.values[column]) is not inferred_type for record in non_null):
            yield column


def test_conform_schema(spark, data, tmp_path):
    result = schemas.conform_schema(spark, data.path, str(tmp_path))
    assert_schema(
        result,
        "audit_id bigint, entity_id bigint, page_no int, record_no int, field_name string, field_value string",
    )
    loads = [extract for extract in data.feeds.extracts.values() if extract.records]
    expected = [
        (*extract.key, *record.place[2:], column, record.fields.get(column))
        for extract in loads
        if not list(_find_conflicting_columns(extract))
        for record in extract.records
        for column in extract.records[0].fields
    ]
    assert_rows(result, expected)
    rejected_df = Workspace(spark, str(tmp_path)).table("rejected_extracts").read()
    assert_rows(
        rejected_df.select("audit_id", "entity_id", "field_name"),
        [
            (*extract.key, column)
            for extract in loads
            for column in _find_conflicting_columns(extract)
        ],
    )


def test_schema_drift(spark, data):
    result = schemas.schema_drift(spark, data.path)
    assert_schema(
        result,
        "entity_id bigint, audit_id bigint, field_name string, previous_audit_id bigint, drift string",
    )
    expected = [
        (
            entity_id,
            new.audit_id,
            name,
            old.audit_id,
            "added" if name in _count_field_names(new.records) else "removed",
        )
        for entity_id, loads in data.feeds.loads.items()
        for old, new in pairwise(loads)
        for name in _count_field_names(old.records).keys()
        ^ _count_field_names(new.records).keys()
    ]
    assert_rows(result, expected)


def test_metadata_mismatch(spark, data):
    result = schemas.metadata_mismatch(spark, data.path)
    assert_schema(result, "entity_id bigint, column_name string, finding string")
    expected = []
    for entity_id, records in data.feeds.records.items():
        if declared := data.feeds.declared[entity_id]:
            fields, decoded_names = _count_field_names(records).keys(), set(
                map(unescape, declared)
            )
            for name in fields - declared.keys():
                expected.append(
                    (
                        entity_id,
                        name,
                        "encoded_name" if name in decoded_names else "undeclared",
                    )
                )
            expected += [
                (entity_id, name, "not_delivered")
                for name in declared
                if not fields & {name, unescape(name)}
            ]
    assert_rows(result, expected)


def test_typed_fields(spark, data):
    result = schemas.typed_fields(spark, data.path)
    assert_schema(
        result,
        """page_id bigint, record_no int, field_name string, edm_type string, text_value string,
           integer_value decimal(38,0), decimal_value decimal(38,10), double_value double, boolean_value boolean,
           time_value timestamp_ntz""",
    )
    value_types = [data_type for _, data_type in result.dtypes[4:]]
    expected = []
    for entity_id, records in data.feeds.records.items():
        for record in records:
            for name, value in record.fields.items():
                edm_type, _ = data.feeds.declared[entity_id].get(name, (None, True))
                target_type = COLUMN_TYPES.get(edm_type, "string")
                values = [
                    typed(value, edm_type) if value_type == target_type else None
                    for value_type in value_types
                ]
                expected.append(
                    (record.page.page_id, record.record_no, name, edm_type, *values)
                )
    assert_rows(result, expected)


def test_not_null_violations(spark, data):
    result = schemas.not_null_violations(spark, data.path)
    assert_schema(
        result,
        "entity_id bigint, field_name string, checked_records bigint, null_records bigint, unreadable_records bigint",
    )
    expected = []
    for entity_id, records in data.feeds.records.items():
        for name, (edm_type, nullable) in data.feeds.declared[entity_id].items():
            if not nullable and name in _count_field_names(records):
                values = [record.fields.get(name) for record in records]
                cast_failures = sum(
                    value is not None and typed(value, edm_type) is None
                    for value in values
                )
                if cast_failures or None in values:
                    expected.append(
                        (
                            entity_id,
                            name,
                            len(values),
                            values.count(None),
                            cast_failures,
                        )
                    )
    assert_rows(result, expected)


def test_merge_preflight(spark, data):
    result = schemas.merge_preflight(spark, data.path)
    assert_schema(
        result,
        "entity_id bigint, audit_id bigint, load_mode string, missing_columns array<string>, can_load boolean",
    )
    expected = []
    for entity_id, row in data.by_id("control_rows", "entity_id").items():
        if entity_id in data.feeds.loads:
            latest_load = data.feeds.loads[entity_id][-1]
            keys = parse_key_columns(row)
            required = {*keys, "ODQ_CHANGEMODE", "ODQ_ENTITYCNTR"} if keys else set()
            missing = sorted(required - {*latest_load.records[0].fields, "AUDIT_ID"})
            expected.append(
                (
                    entity_id,
                    latest_load.audit_id,
                    "merge" if keys else "reload",
                    missing,
                    not missing,
                )
            )
    assert_rows(result, expected)


def test_profile_all_entities(spark, data):
    result = profiling.profile_all_entities(spark, data.path)
    assert_schema(
        result,
        """entity_id bigint, field_name string, total_rows bigint, null_count bigint, null_pct decimal(5,2),
           distinct_values bigint""",
    )
    expected = []
    for entity_id, records in data.feeds.records.items():
        for name in _count_field_names(records):
            values = [record.fields.get(name) for record in records]
            null_pct = (
                Decimal(round(Fraction(10_000 * values.count(None), len(values)))) / 100
            )
            expected.append(
                (
                    entity_id,
                    name,
                    len(values),
                    values.count(None),
                    null_pct,
                    len(set(values) - {None}),
                )
            )
    assert_rows(result, expected)
