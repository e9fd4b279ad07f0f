"""Tests for strict JSON parsing. The malformed documents are synthetic."""

from __future__ import annotations

from feedmirror.functions.documents import (
    JsonField,
    build_variant_schema,
    with_json_columns,
)


def _read(spark, field, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    parsed_df = with_json_columns(
        df, "text", document=("$", build_variant_schema([field]))
    )
    return dict(parsed_df.select("text", field.read_from("document")).collect())


def test_document_must_be_a_single_valid_json_value(spark):
    malformed = [
        '{"a": 1} x',
        '{"a": 1}{"a": 1}',
        '{"a": 1}, 2',
        '{"a": 1}]',
        "{'a': 1}",
        '{"a": 1,}',
        '{"a": 1',
    ]
    malformed += [
        '{"a": 1, "b": NaN}',
        '{"a": 1, "b": 01}',
        '{"a": 1, "b": "\t"}',
        '{"a": 1} // note',
        "",
        None,
    ]
    cases = dict.fromkeys(malformed) | {
        ' \n{"a": 1}\r': 1,
        '{"a": 1, "a": 2}': 2,
        '{"a": 1, "b": 1e999}': 1,
    }
    assert _read(spark, JsonField("a", "bigint"), cases) == cases


def test_bigint_field_accepts_only_64_bit_integer_literals(spark):
    values = {
        "-0": 0,
        str(-(2**63)): -(2**63),
        str(2**63): 9,
        "1.0": 9,
        "1e2": 9,
        '"1"': 9,
        "true": 9,
        "null": 9,
    }
    cases = {
        f'{{"a": {{"b": {value}}}}}': expected for value, expected in values.items()
    } | {'{"a": [1]}': 9, "[]": 9}
    assert _read(spark, JsonField("a.b", "bigint", default=9), cases) == cases


def test_string_field_does_not_coerce_other_types(spark):
    cases = {
        '{"a": " 1"}': " 1",
        '{"a": 1}': None,
        '{"a": {}}': None,
        '{"a": ""}': "",
        '{"A": "x"}': None,
    }
    assert _read(spark, JsonField("a"), cases) == cases


def test_string_array_field_accepts_only_string_elements(spark):
    cases = {
        '{"a": ["x", ""]}': ["x", ""],
        '{"a": ["x", 1]}': [],
        '{"a": [null]}': [],
        '{"a": "x"}': [],
    }
    assert _read(spark, JsonField("a", "array<string>", []), cases) == cases
