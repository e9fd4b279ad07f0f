"""Tests for pagination, retries and authentication, using fake services and credentials with no network access."""

from __future__ import annotations

import io
import json
import urllib.error
import urllib.request
import urllib.response
from email import message_from_string

import pytest

from feedmirror.operators.extracts import Extracts
from feedmirror.plans.fetching import add_responses
from feedmirror.plans.job_tables import JobTables
from feedmirror.sources.http import CredentialFile, Fetcher, HttpTransport, Request
from feedmirror.storage import checkpointed
from tests.support.compare import assert_rows
from tests.support.datasets import write_tables
from tests.support.services import make_stub_fetcher, make_linked_page

URL = "https://h.test/Data"


def _fetch(spark, fetcher, source_type, url=URL):
    task = {
        "audit_id": 1,
        "entity_id": 1,
        "source_type": source_type,
        "response_format": "odata_sap",
    }
    tasks_df = spark.createDataFrame(
        [task | {"request_url": url, "credential": "login"}]
    )
    responses_df = checkpointed(fetcher.responses(tasks_df))
    return responses_df, Extracts.counted(responses_df).summary().select(
        "ending", "rows_landed", "saved_token"
    )


def test_follows_next_links_and_retries_transient_errors(spark):
    last_page = make_linked_page({"a": 2}, token="next time")
    attempts = [(503, "busy"), (200, last_page[:9]), (200, last_page)]
    stub_responses = {
        URL: make_linked_page({"a": 1}, link="?page=2"),
        f"{URL}?page=2": attempts,
    }
    responses_df, summary_df = _fetch(spark, make_stub_fetcher(stub_responses), "sap")
    assert_rows(
        responses_df.select("page_no", "http_status"),
        [(1, 200), (2, 503), (2, 200), (2, 200)],
    )
    assert_rows(summary_df, [("last_link", 2, "next time")])


@pytest.mark.parametrize(
    "link", [URL, "https://elsewhere.test/Data", "http://h.test/Data", "https://["]
)
def test_cyclic_cross_origin_or_malformed_link_fails_extract(spark, link):
    responses_df, summary_df = _fetch(
        spark,
        make_stub_fetcher(dict.fromkeys([URL, link], make_linked_page({}, link=link))),
        "sap",
    )
    assert responses_df.count() == 1
    assert_rows(summary_df, [("missing", 0, None)])


def test_not_found_response_is_not_retried(spark):
    responses_df, summary_df = _fetch(spark, make_stub_fetcher({}), "rest_api")
    assert_rows(responses_df.select("http_status", "body"), [(404, "not found")])
    assert_rows(summary_df, [("bad", 0, None)])


def test_entity_offsets_are_split_across_parallel_lanes(spark):
    stub_responses = {
        f"{URL}?x=1&$top=2&$skip={skip}": make_linked_page(
            *({"n": n} for n in range(11)[skip : skip + 2])
        )
        for skip in range(0, 30, 2)
    }
    responses_df, summary_df = _fetch(
        spark,
        make_stub_fetcher(stub_responses, page_size=2),
        "odata_v3",
        f"{URL}?%24top=9&x=1",
    )
    assert_rows(summary_df, [("empty", 11, None)])
    assert_rows(
        Extracts.with_records(responses_df).landed_records().select("fields.n"),
        [(str(n),) for n in range(11)],
    )


@pytest.mark.parametrize(("stored_pages", "lanes"), [(None, 4), (550, 6), (10**6, 9)])
def test_fetch_parallelism_scales_with_previous_page_count(
    spark, tmp_path, stored_pages, lanes
):
    stub_responses = {
        f"{URL}?$top=1&$skip={skip}": make_linked_page(*[{"n": skip}] * (skip < 20))
        for skip in range(40)
    }
    data = write_tables(
        tmp_path,
        response_pages=[{"page_id": 1, "entity_id": 1, "page_no": stored_pages}],
    )
    task = {
        "audit_id": 2,
        "entity_id": 1,
        "source_type": "odata_v3",
        "response_format": "odata_sap",
    }
    tasks_df = spark.createDataFrame(
        [task | {"request_url": URL, "credential": "login"}]
    )
    responses_df = add_responses(
        JobTables(spark, data.path),
        tasks_df,
        make_stub_fetcher(stub_responses, page_size=1, max_offset_lanes=9),
    )
    # Each parallel fetch lane stops after one empty page.
    assert_rows(
        responses_df.select("page_no"),
        [(page_no + 1,) for page_no in range(20 + lanes)],
    )
    assert_rows(
        Extracts.counted(responses_df).summary().select("ending", "rows_landed"),
        [("empty", 20)],
    )


def test_pagination_terminates_when_service_ignores_offsets(spark):
    body = make_linked_page({"a": 1})
    _, summary_df = _fetch(spark, Fetcher(lambda request: (200, body)), "odata_v3")
    assert_rows(summary_df, [("missing", 0, None)])


@pytest.fixture
def transport(tmp_path):
    credentials = {
        "basic": {"user": "u", "password": "p"},
        "bearer": {"token": "t"},
        "open": {},
    }
    (tmp_path / "logins.json").write_text(json.dumps(credentials))
    return HttpTransport(CredentialFile(str(tmp_path / "logins.json")))


@pytest.mark.parametrize(
    ("login", "header"),
    [("basic", "Basic dTpw"), ("bearer", "Bearer t"), ("open", None)],
)
def test_auth_header_is_sent_but_not_forwarded_on_redirect(
    monkeypatch, transport, login, header
):
    sent_requests = []

    def fake_urlopen(request, **_):
        sent_requests.append(
            (
                request.full_url,
                request.unredirected_hdrs.get("Authorization"),
                "Authorization" in request.headers,
            )
        )
        headers = message_from_string("Content-Type: text/xml; charset=latin-1")
        return urllib.response.addinfourl(
            io.BytesIO("é".encode("latin-1")), headers, request.full_url, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert transport(Request(1, 1, f"{URL}?t='a b'", "*/*", login)) == (200, "é")
    assert sent_requests == [(f"{URL}?t='a%20b'", header, False)]


@pytest.mark.parametrize(
    ("url", "login"), [(URL, "open"), (URL, "unknown"), ("file:///", "open")]
)
def test_transport_failure_returns_null_status_and_body(
    monkeypatch, transport, url, login
):
    def failing_urlopen(request, **_):
        assert (request.full_url, login) == (URL, "open")
        raise urllib.error.URLError("unreachable")

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    assert transport(Request(1, 1, url, "*/*", login)) == (None, None)


@pytest.mark.parametrize(
    "link", ["https://h.test:443/Data?page=2", "https://H.TEST/Data?page=2"]
)
def test_follows_link_with_equivalent_origin(spark, link):
    _, summary_df = _fetch(
        spark,
        make_stub_fetcher(
            {
                URL: make_linked_page({"a": 1}, link=link),
                link: make_linked_page({"a": 2}),
            }
        ),
        "sap",
    )
    assert_rows(summary_df, [("last_link", 2, None)])


def test_credentials_are_not_sent_to_cross_origin_delta_url(spark):
    expected_credentials = {
        "https://h.test:443/Data?since=1": "login",
        "https://other.test/Data": None,
        "http://h.test/Data": None,
    }
    task = {
        "audit_id": 1,
        "entity_id": 1,
        "source_type": "rest_api",
        "response_format": "odata_sap",
    }
    task |= {"initial_url": URL, "credential": "login"}
    tasks_df = spark.createDataFrame(
        [task | {"request_url": delta_url} for delta_url in expected_credentials]
    )
    responses_df = Fetcher(lambda request: (401, request.credential)).responses(
        tasks_df
    )
    assert_rows(responses_df.select("url", "body"), expected_credentials.items())


def test_deeply_nested_value_is_stored_as_json_string(spark):
    nested_json = '[{"a":' * 700 + "[1.50,null,true,{},[]]" + "}]" * 700
    responses_df, _ = _fetch(
        spark,
        make_stub_fetcher({URL: f'{{"d": {{"results": [{{"v": {nested_json}}}]}}}}'}),
        "sap",
    )
    assert_rows(
        Extracts.with_records(responses_df).landed_records().select("fields.v"),
        [(nested_json,)],
    )
