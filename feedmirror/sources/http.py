"""Fetch entities from their source services in parallel into a table of raw responses.

Responses are parsed only as needed for pagination. Errors and retries are stored like any other response,
so decoding can be rerun and failures diagnosed without calling the service again.
"""

from __future__ import annotations

import base64
import http.client
import json
import logging
import ssl
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Generator, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote, unquote, urljoin, urlsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from feedmirror.sources.task_files import DEFAULT_PAGE_SIZE
from feedmirror.sources.wire import (
    ATOM,
    FORMATS,
    LINK_PAGING,
    OFFSET_PAGING,
    Page,
    PageReader,
    is_metadata,
)

_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_DEFAULT_PORTS = {"http": 80, "https": 443}
_TRANSIENT_STATUSES = (None, 408, 429, 500, 502, 503, 504)
_RESPONSE_SCHEMA = pa.schema(
    {
        "audit_id": pa.int64(),
        "entity_id": pa.int64(),
        "page_no": pa.int32(),
        "source_type": pa.string(),
        "response_format": pa.string(),
        "url": pa.string(),
        "http_status": pa.int32(),
        "fetched_at": pa.timestamp("us"),
        "body": pa.string(),
    }
)


class Request(NamedTuple):
    """An HTTP GET request. ``credential`` is a name that only the transport resolves to a secret."""

    entity_id: int
    page_no: int
    url: str
    accept: str
    credential: str | None


Transport = Callable[[Request], tuple[int | None, str | None]]


@dataclass(frozen=True)
class CredentialFile:
    """Resolves a credential name to auth headers using a JSON file, such as a mounted secret.

    The file maps each name to ``{"user": ..., "password": ...}`` for basic authentication, to
    ``{"token": ...}`` for a bearer token, or to ``{}`` for no authentication. It is read for every request,
    so a secret can be rotated during a long extract.
    """

    path: str

    def __call__(self, name: str) -> dict[str, str]:
        credential = json.loads(Path(self.path).read_bytes())[name]
        if "token" in credential:
            return {"Authorization": f"Bearer {credential['token']}"}
        if "user" in credential:
            user_password = f"{credential['user']}:{credential['password']}"
            return {
                "Authorization": f"Basic {base64.b64encode(user_password.encode()).decode()}"
            }
        return {}


@dataclass(frozen=True)
class HttpTransport:
    """Sends a request and returns the response status and body, or ``(None, None)`` if there is no response.

    ``headers_for`` resolves a credential name to headers. It runs on the executors, so secrets do not need
    to appear in a table or query plan.
    """

    headers_for: Callable[[str], Mapping[str, str]] | None = None
    timeout_seconds: float = 300
    ca_bundle: str | None = None

    def __call__(self, request: Request) -> tuple[int | None, str | None]:
        try:
            return self._get(request)
        except (OSError, ValueError, LookupError, http.client.HTTPException) as error:
            # Log only the exception type, because the message may contain a header value.
            logging.getLogger(__name__).warning(
                "No answer for entity %d: %s", request.entity_id, type(error).__name__
            )
            return None, None

    def _get(self, request: Request) -> tuple[int, str]:
        if urlsplit(request.url).scheme not in ("http", "https"):
            raise ValueError("only HTTP and HTTPS are fetched")
        http_request = urllib.request.Request(
            quote(request.url, safe=_URL_PUNCTUATION),
            headers={"Accept": request.accept},
        )
        auth_headers = (
            self.headers_for(request.credential)
            if self.headers_for and request.credential
            else {}
        )
        for name, value in auth_headers.items():
            http_request.add_unredirected_header(name, value)
        ssl_context = (
            ssl.create_default_context(cafile=self.ca_bundle)
            if self.ca_bundle
            else None
        )
        try:
            response = urllib.request.urlopen(
                http_request, timeout=self.timeout_seconds, context=ssl_context
            )
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(
                response.headers.get_content_charset("utf-8-sig")
            )


@dataclass(frozen=True)
class Fetcher:
    """Fetches pages through a ``transport`` using each entity's pagination strategy.

    Attributes:
        page_size: Rows per offset request, unless the task specifies its own ``page_size``.
        attempts: Maximum attempts per page. Transient errors and truncated bodies are retried.
        backoff_seconds: Delay before the first retry; it doubles with each subsequent retry.
        offset_lanes: Minimum number of parallel readers (lanes) for an offset-paginated entity, each fetching
            every n-th page. Next-link pagination is sequential, because each page supplies the next URL.
        pages_per_lane: Target pages per lane, used to scale the lane count with a task's ``expected_pages``.
        max_offset_lanes: Upper limit on that scaling, to avoid overloading the service.
    """

    transport: Transport = HttpTransport()
    page_size: int = DEFAULT_PAGE_SIZE
    attempts: int = 3
    backoff_seconds: float = 1.0
    offset_lanes: int = 4
    pages_per_lane: int = 100
    max_offset_lanes: int = 64

    def responses(self, tasks: DataFrame, first_page_id: int = 1) -> DataFrame:
        """Fetch responses for ``tasks`` as ``response_pages`` rows. Materialize the result: every action refetches.

        ``tasks`` must have ``audit_id``, ``entity_id``, ``source_type``, ``response_format``, ``request_url``
        and ``credential``. Pages are yielded one at a time, so a whole extract never has to fit in memory.
        A request may start from a delta URL returned by an earlier response. If its origin differs from
        that of the task's ``initial_url``, the request is sent without the credential.
        """
        expected_pages = (
            F.zeroifnull("expected_pages")
            if "expected_pages" in tasks.columns
            else F.lit(0)
        )
        lanes_by_size = F.least(
            F.ceil(expected_pages / self.pages_per_lane), F.lit(self.max_offset_lanes)
        )
        is_offset_paged = F.col("source_type") == OFFSET_PAGING
        num_lanes = F.when(
            is_offset_paged, F.greatest(lanes_by_size, F.lit(self.offset_lanes))
        ).otherwise(1)
        lane_tasks = tasks.select(
            *(
                "audit_id",
                "entity_id",
                "source_type",
                "response_format",
                "request_url",
                "credential",
            ),
            (
                F.col("page_size")
                if "page_size" in tasks.columns
                else F.lit(self.page_size)
            ).alias("page_size"),
            F.col(
                "initial_url" if "initial_url" in tasks.columns else "request_url"
            ).alias("initial_url"),
            num_lanes.alias("lanes"),
            F.explode(F.sequence(F.lit(1), num_lanes)).alias("first_page_no"),
        )
        response_pages = _repartition_requests(lane_tasks).mapInArrow(
            self._fetch_chains, from_arrow_schema(_RESPONSE_SCHEMA, True)
        )
        return response_pages.select(
            (F.monotonically_increasing_id() + first_page_id).alias("page_id"), "*"
        )

    def metadata(self, endpoints: DataFrame) -> DataFrame:
        """Fetch ``service_metadata`` rows for endpoints with ``entity_id``, ``metadata_url`` and ``credential``.

        Failed requests and responses that are not complete metadata documents are skipped.
        """
        schema = pa.schema(
            [
                _RESPONSE_SCHEMA.field(name)
                for name in ("entity_id", "fetched_at", "body")
            ]
        )

        def fetch_metadata(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                request = Request(
                    row["entity_id"], 1, row["metadata_url"], "*/*", row["credential"]
                )
                status, body = self.transport(request)
                if status == 200 and is_metadata(body):
                    yield pa.RecordBatch.from_pylist(
                        [{**row, "fetched_at": _utc_now(), "body": body}], schema
                    )

        valid_endpoints = endpoints.where(F.isnotnull("metadata_url")).select(
            "entity_id", "metadata_url", "credential"
        )
        return _repartition_requests(valid_endpoints).mapInArrow(
            fetch_metadata, from_arrow_schema(schema, True)
        )

    def _fetch_chains(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        reader = PageReader()
        for task in (row for batch in batches for row in batch.to_pylist()):
            if task["initial_url"] and not _is_same_origin(
                task["request_url"], task["initial_url"]
            ):
                task["credential"] = None
            paginate = (
                self._follow_offsets
                if task["source_type"] == OFFSET_PAGING
                else self._follow_links
            )
            for response in paginate(task, reader):
                yield pa.RecordBatch.from_pylist([response], _RESPONSE_SCHEMA)

    def _follow_offsets(self, task: dict, reader: PageReader) -> Iterator[dict]:
        previous_page = None
        for page_no in count(task["first_page_no"], task["lanes"]):
            url = _with_paging_params(
                task["request_url"],
                task["page_size"],
                (page_no - 1) * task["page_size"],
            )
            page = yield from self._fetch_page(task, page_no, url, reader)
            # A service that ignores $skip would return the same page forever. Stop and let the extract fail instead.
            if not page or not page.records or page == previous_page:
                return
            previous_page = page

    def _follow_links(self, task: dict, reader: PageReader) -> Iterator[dict]:
        url, visited = task["request_url"], set()
        while url is not None and url not in visited:
            visited.add(url)
            page = yield from self._fetch_page(task, len(visited), url, reader)
            has_next_page = (
                task["source_type"] == LINK_PAGING
                and page
                and page.records
                and page.link
            )
            url = _resolve_same_origin_link(url, page.link) if has_next_page else None

    def _fetch_page(
        self, task: dict, page_no: int, url: str, reader: PageReader
    ) -> Generator[dict, None, Page | None]:
        """Yield one response row per attempt and return the parsed page, or ``None`` if no attempt succeeds."""
        wire_format = task["response_format"]
        accept = "*/*" if wire_format == ATOM else "application/json"
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            status, body = self.transport(
                Request(task["entity_id"], page_no, url, accept, task["credential"])
            )
            yield {
                **task,
                "page_no": page_no,
                "url": url,
                "http_status": status,
                "fetched_at": _utc_now(),
                "body": body,
            }
            if wire_format not in FORMATS or status not in (200, *_TRANSIENT_STATUSES):
                break
            if status == 200 and (page := reader.read(wire_format, body or "")):
                return page
        return None


def _repartition_requests(requests: DataFrame) -> DataFrame:
    """Repartition to the default parallelism, because request rows are small but expensive to process."""
    return requests.repartition(
        requests.sparkSession.sparkContext.defaultParallelism
    ).sortWithinPartitions("entity_id")


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _with_paging_params(url: str, top: int, skip: int) -> str:
    base_url, _, query = url.partition("#")[0].partition("?")
    other_params = [
        param
        for param in query.split("&")
        if param and unquote(param.partition("=")[0]) not in ("$top", "$skip")
    ]
    return f"{base_url}?" + "&".join([*other_params, f"$top={top}", f"$skip={skip}"])


def _resolve_same_origin_link(url: str, link: str) -> str | None:
    """Resolve ``link`` against ``url``, returning ``None`` if it is invalid or cross-origin.

    This prevents a response from directing the entity's credential to another host.
    """
    try:
        resolved_url = urljoin(url, link)
    except ValueError:
        return None
    return resolved_url if _is_same_origin(resolved_url, url) else None


def _is_same_origin(*urls: str) -> bool:
    """Return whether the URLs have the same scheme, host and port after normalization."""
    try:
        parsed_urls = map(urlsplit, urls)
        return (
            len(
                {
                    (
                        url.scheme,
                        url.hostname,
                        url.port or _DEFAULT_PORTS.get(url.scheme),
                    )
                    for url in parsed_urls
                }
            )
            == 1
        )
    except ValueError:
        return False


cloudpickle.register_pickle_by_value(sys.modules[__name__])
