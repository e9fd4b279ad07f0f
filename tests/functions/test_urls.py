"""Tests for relative URL resolution, query strings and well-known endpoints."""

from __future__ import annotations

from functools import partial

from feedmirror.functions import urls
from tests.support.frames import evaluate

# Examples from RFC 3986, section 5.4, for the base URL http://a/b/c/d;p?q.
RESOLUTION_EXAMPLES = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q#s",
    "g;x?y#s": "http://a/b/c/g;x?y#s",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "..": "http://a/b/",
    "../g": "http://a/b/g",
    "../..": "http://a/",
    "../../../../g": "http://a/g",
    "/./g": "http://a/g",
    "/../g": "http://a/g",
    "g.": "http://a/b/c/g.",
    "..g": "http://a/b/c/..g",
    "./g/.": "http://a/b/c/g/",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/../x": "http://a/b/c/g#s/../x",
}


def test_resolves_relative_urls_per_rfc_3986(spark):
    cases = {
        ("http://a/b/c/d;p?q", link): target
        for link, target in RESOLUTION_EXAMPLES.items()
    }
    cases["http://a", "g?token='a b'"] = "http://a/g?token='a b'"
    assert evaluate(spark, urls.resolved, cases) == cases


def test_merged_parameters_keep_first_position_and_last_value(spark):
    cases = {
        ("h://x/p?a=1&b&a=2#f", "c=3&b=4"): "h://x/p?a=2&b=4&c=3#f",
        (
            "h://x/p",
            "$filter=Größe gt 1*~",
        ): "h://x/p?%24filter=Gr%C3%B6%C3%9Fe+gt+1%2A~",
        ("h://x/p?a=%zz%41+", "b==&&"): "h://x/p?a=%25zzA+&b=%3D",
    }
    assert evaluate(spark, urls.with_parameters, cases) == cases


def test_query_parameter_returns_last_decoded_value(spark):
    cases = {"h://x?$top=1&%24top=%32": "2", "h://x?$top": "", "h://x#?$top=1": None}
    assert evaluate(spark, partial(urls.query_parameter, name="$top"), cases) == cases


def test_derives_metadata_url_and_first_path_segment(spark):
    metadata_cases = {
        "h://x/s/Data": "h://x/s/$metadata",
        "h://x/s/Data?a": None,
        "h://x/MyData": None,
    }
    segment_cases = {
        "h://x//a%20b/c": "a%20b",
        "h://x?a=/b": None,
        "x/a": None,
        "h://x/": None,
    }
    assert evaluate(spark, urls.metadata_url, metadata_cases) == metadata_cases
    assert evaluate(spark, urls.first_segment, segment_cases) == segment_cases
