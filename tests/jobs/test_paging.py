"""Test the pagination jobs against a reference model that processes pages sequentially."""

from __future__ import annotations

import re
from itertools import accumulate
from urllib.parse import unquote, urlsplit

from feedmirror.plans import paging, streams
from feedmirror.storage import Workspace
from feedmirror.streaming.pages import read_completed_records
from tests.support.compare import assert_rows, assert_schema


def test_extract_status(spark, data):
    result = paging.extract_status(spark, data.path)
    assert_schema(
        result,
        """audit_id bigint, entity_id bigint, ending string, last_page_no int, failed boolean, records_read bigint,
           pages_ignored bigint""",
    )

    def expected_row(extract):
        records_read = sum(len(page.records) for page in extract.read)
        pages_ignored = sum(page_no > extract.last_page_no for page_no in extract.pages)
        return (
            *extract.key,
            extract.ending,
            extract.last_page_no,
            extract.failed,
            records_read,
            pages_ignored,
        )

    assert_rows(result, map(expected_row, data.feeds.extracts.values()))


def test_running_batch_total(spark, data):
    result = paging.running_batch_total(spark, data.path)
    assert_schema(
        result,
        "audit_id bigint, entity_id bigint, page_no int, batch_rows bigint, total_rows bigint",
    )
    expected = []
    for extract in data.feeds.extracts.values():
        sizes = [len(page.records) for page in extract.batches]
        for page, size, total in zip(
            extract.batches, sizes, accumulate(sizes), strict=True
        ):
            expected.append((*extract.key, page.page_no, size, total))
    assert_rows(result, expected)


def test_last_watermark(spark, data):
    result = paging.last_watermark(spark, data.path)
    assert_schema(
        result,
        """entity_id bigint, delta_token string, token_audit_id bigint, last_data_audit_id bigint,
           last_data_page_no int, lost_tokens bigint""",
    )

    def expected_row(entity_id):
        watermark = (None, None)
        last_data_page = (None, None)
        lost_tokens = 0
        for extract in data.feeds.by_entity[entity_id]:
            for page in [] if extract.failed else extract.read:
                if page.records:
                    last_data_page = (page.audit_id, page.page_no)
                    watermark = (page.token, page.audit_id) if page.token else watermark
                elif page.token:
                    lost_tokens += 1
        return entity_id, *watermark, *last_data_page, lost_tokens

    entity_ids = {
        page.entity_id
        for page in data.feeds.responses
        if page.response_format == "odata_sap"
    }
    assert_rows(result, map(expected_row, entity_ids))


def _parse_paging_parameter(url, parameter):
    query_params = (pair.partition("=") for pair in urlsplit(url).query.split("&"))
    value = {unquote(name): unquote(value) for name, _, value in query_params}.get(
        parameter, ""
    )
    return int(value) if re.fullmatch("[0-9]{1,15}", value) else None


def test_offset_chain_audit(spark, data):
    result = paging.offset_chain_audit(spark, data.path)
    assert_schema(
        result,
        """audit_id bigint, entity_id bigint, page_no int, top_rows bigint, skip_rows bigint, expected_skip bigint,
           verdict string""",
    )
    expected_rows = []
    for extract in data.feeds.extracts.values():
        expected_skip = 0
        for page_no, page in sorted(extract.pages.items()):
            if page.source_type == "odata_v3":
                top = _parse_paging_parameter(page.url, "$top")
                skip = _parse_paging_parameter(page.url, "$skip")
                if None in (skip, expected_skip):
                    verdict = "unknown"
                else:
                    verdict = (
                        "ok"
                        if skip == expected_skip
                        else "gap" if skip > expected_skip else "overlap"
                    )
                expected_rows.append(
                    (*extract.key, page_no, top, skip, expected_skip, verdict)
                )
                expected_skip = None if None in (top, skip) else top + skip
    assert_rows(result, expected_rows)


def _follow_page_links(extract):
    pages = [
        page for _, page in sorted(extract.pages.items()) if page.source_type == "sap"
    ]
    visited, stop_reason = pages[:1], None
    while visited and not stop_reason:
        page = visited[-1]
        next_page = next(
            (candidate for candidate in pages if candidate.url == page.link), None
        )
        stop_conditions = {
            "bad": page.problem,
            "empty": not page.records,
            "done": not page.link,
            "dangling": not next_page,
            "loop": next_page in visited,
        }
        stop_reason = next(
            (reason for reason, is_met in stop_conditions.items() if is_met), None
        )
        yield *extract.key, len(visited), page.page_id, stop_reason
        visited.append(next_page)


def test_follow_next_links(spark, data):
    result = paging.follow_next_links(spark, data.path)
    assert_schema(
        result,
        "audit_id bigint, entity_id bigint, hop int, page_id bigint, ending string",
    )
    assert_rows(
        result,
        [
            row
            for extract in data.feeds.extracts.values()
            for row in _follow_page_links(extract)
        ],
    )


def test_delta_token_lineage(spark, data):
    result = paging.delta_token_lineage(spark, data.path)
    assert_schema(
        result,
        """audit_id bigint, entity_id bigint, parent_audit_id bigint, root_audit_id bigint, chain_depth int,
           chain_records bigint""",
    )
    expected = []
    for extracts in data.feeds.by_entity.values():
        chains = []
        for extract in extracts:
            if 1 in extract.pages and extract.pages[1].response_format == "odata_sap":
                parent_chains = (
                    chain
                    for chain in reversed(chains)
                    if chain[-1].saved_token == extract.pages[1].url
                )
                chain = [*next(parent_chains, []), extract]
                chains.append(chain)
                parent_audit_id = chain[-2].audit_id if len(chain) > 1 else None
                record_count = sum(
                    len(chain_extract.records) for chain_extract in chain
                )
                expected.append(
                    (
                        *extract.key,
                        parent_audit_id,
                        chain[0].audit_id,
                        len(chain) - 1,
                        record_count,
                    )
                )
    assert_rows(result, expected)


def test_stream_land_pages(spark, data, tmp_path):
    result = streams.stream_land_pages(spark, data.path, str(tmp_path))
    assert_schema(
        result,
        "audit_id bigint, entity_id bigint, extract_state string, rows_landed bigint, saved_token string",
    )
    states = {"missing": "waiting", "bad": "broken"}
    extracts = data.feeds.extracts.values()
    assert_rows(
        result,
        [
            (*e.key, states.get(e.ending, "complete"), len(e.records), e.saved_token)
            for e in extracts
        ],
    )
    completed_df = read_completed_records(Workspace(spark, str(tmp_path)))
    assert_rows(
        completed_df.select("entity_id", "audit_id", "page_no", "record_no", "fields"),
        [
            (*record.place, record.fields)
            for extract in extracts
            for record in extract.records
        ],
    )
