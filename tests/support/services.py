"""Stubs for live services. Hosts and responses are synthetic, and no network connections are opened."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping

from feedmirror.sources.http import Fetcher


def make_linked_page(
    *records: dict, link: str | None = None, token: str | None = None
) -> str:
    """Build an OData v2 JSON response body."""
    return json.dumps({"d": {"results": records, "__next": link, "__delta": token}})


def make_stub_fetcher(responses: Mapping[str, str | list], **options: int) -> Fetcher:
    """Build a fetcher with stubbed responses by URL. A list gives the status and body for successive attempts."""
    attempts = Counter()

    def transport(request):
        attempts[request.url] += 1
        stub = responses.get(request.url, [(404, "not found")])
        return (
            (200, stub)
            if isinstance(stub, str)
            else stub[min(attempts[request.url], len(stub)) - 1]
        )

    return Fetcher(transport, backoff_seconds=0, **options)
