"""Test the decoding jobs against the pure Python reference model."""

from __future__ import annotations

import pytest

from feedmirror.plans import decoding
from feedmirror.storage import Workspace
from tests.support.compare import assert_rows, assert_schema
from tests.support.feed_model import as_text
from tests.support.value_model import COLUMN_TYPES


@pytest.mark.parametrize(
    ("job", "formats", "left_out"),
    [
        (decoding.decode_atom, ["atom_xml_v3"], None),
        (decoding.decode_odata_v2, ["odata_v2_json", "odata_sap"], "__metadata"),
        (decoding.decode_odata_v4, ["odata_v4_json"], "__metadata"),
    ],
    ids=["atom", "v2", "v4"],
)
def test_decode_responses(spark, data, job, formats, left_out):
    result = job(spark, data.path)
    assert_schema(
        result, "page_id bigint, record_no int, field_name string, field_value string"
    )
    expected = [
        (response.page_id, record_no, name, as_text(value))
        for response in data.feeds.responses
        if response.response_format in formats
        for record_no, record in enumerate(response.records, 1)
        for name, value in record.items()
        if name.lower() != left_out
    ]
    assert_rows(result, expected)


def test_decode_edmx(spark, data):
    result = decoding.decode_edmx(spark, data.path)
    assert_schema(
        result,
        "entity_id bigint, property_name string, edm_type string, is_nullable boolean, column_type string",
    )
    expected = [
        (entity_id, name, edm_type, nullable, COLUMN_TYPES.get(edm_type, "string"))
        for entity_id, declared in data.feeds.declared.items()
        for name, (edm_type, nullable) in declared.items()
    ]
    assert_rows(result, expected)


def test_page_links(spark, data):
    result = decoding.page_links(spark, data.path)
    assert_schema(
        result, "page_id bigint, record_count int, next_link string, delta_token string"
    )
    valid = [response for response in data.feeds.responses if not response.problem]
    assert_rows(
        result,
        [(page.page_id, len(page.records), page.link, page.token) for page in valid],
    )


def test_response_quarantine(spark, data, tmp_path):
    result = decoding.response_quarantine(spark, data.path, str(tmp_path))
    assert_schema(
        result,
        "page_id bigint, audit_id bigint, entity_id bigint, page_no int, reason string, recovered boolean",
    )
    invalid = [response for response in data.feeds.responses if response.problem]

    def expected_row(response):
        extract = data.feeds.extracts[response.audit_id, response.entity_id]
        recovered = not extract.pages[response.page_no].problem
        return (
            response.page_id,
            *extract.key,
            response.page_no,
            response.problem,
            recovered,
        )

    assert_rows(result, map(expected_row, invalid))
    quarantined_df = (
        Workspace(spark, str(tmp_path)).table("quarantined_responses").read()
    )
    assert_rows(
        quarantined_df.select("page_id", "body"),
        [(response.page_id, response.body) for response in invalid],
    )
