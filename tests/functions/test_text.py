"""Tests for cleaning manually maintained text, names and paths."""

from __future__ import annotations

import sys
from functools import partial

import pytest
import regex
from pyspark.sql import functions as F

from feedmirror.functions import names, paths, text
from tests.support.frames import evaluate

SANITISED = {
    "SITE_-_MISSES": "SITE_MISSES",
    "a b-c": "ab_c",
    "Row_x0020_Num": "Row_Num",
    "ä.": "",
    "_ _": "_",
}

CASES = {
    "cleaned": (
        text.cleaned,
        {"\u2028 a b\t": "a b", " \u00a0": None, "\u200b": "\u200b", None: None},
    ),
    "blank": (text.is_blank, {None: True, "": True, "\n\u3000": True, " . ": False}),
    "flag": (
        partial(text.to_flag, default=True),
        {None: True, " yEs ": True, "on": False, "": False, "yeſ": False},
    ),
    "long": (
        partial(text.to_long, default=1),
        {" +7 ": 7, "-0": 0, "1.5": 1, "9" * 19: 1, "٣": 1, None: 1},
    ),
    "split_keys": (
        text.split_keys,
        {"A;B, C": ["A", "B, C"], " A,,B ": ["A", "B"], " , ": [], None: []},
    ),
    "join_keys": (
        lambda keys: text.join_keys(F.split(keys, ";")),
        {" A ; ;B": "A,B", " ": None},
    ),
    "clipped": (
        text.clipped,
        {"\U0001f600" * 4001: "\U0001f600" * 4000, " ": " ", "": None},
    ),
    "preview": (
        text.preview,
        {
            " a\n\u00a0b ": "a b",
            "x" * 180: "x" * 180,
            "x" * 181: "x" * 180 + "...",
            None: "",
        },
    ),
    "sanitised": (names.sanitised, SANITISED),
    "unescaped": (
        names.unescaped,
        {
            "a_x0020_b": "a b",
            "_x005F_x0020_": "_x0020_",
            '\\_x0041_"': '\\A"',
            "_xD83D__xde00_": "\U0001f600",
        },
    ),
    "qualified_name": (
        names.qualified_name,
        {("d", "a-b", "t"): "d.a_b.t", ("d", "ä", "t"): None},
    ),
    "rendered": (paths.rendered, {("{guid}/{audit_id}{x}", "7", "g"): "g/7{x}"}),
    "blob_path": (
        paths.blob_path,
        {
            (" raw ", " /a/b/ ", "//f"): "raw/a/b/f",
            ("raw", None, "f"): "raw/f",
            (" ", "a", "f"): None,
        },
    ),
    "enclosing_folders": (
        paths.enclosing_folders,
        {"a/b/c": ["a/", "a/b/"], "a//": ["a/", "a//"], "a": []},
    ),
}


@pytest.mark.parametrize(("function", "cases"), CASES.values(), ids=CASES)
def test_column_function_returns_expected_values(spark, function, cases):
    assert evaluate(spark, function, cases) == cases


def test_white_space_matches_unicode_property():
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    assert regex.findall(r"\p{White_Space}", all_chars) == list(text.WHITE_SPACE)


def test_schema_names_and_data_values_are_sanitised_consistently():
    assert {name: names.sanitise_name(name) for name in SANITISED} == SANITISED
