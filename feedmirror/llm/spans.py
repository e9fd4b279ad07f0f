"""Find, extract and replace text spans using Spark built-in functions.

A span is a struct with zero-based ``start`` and exclusive ``end`` offsets in code points. Spark scans a string
linearly to reach an offset, which takes quadratic time for many spans in a long text. To avoid this, offsets are
computed from prefix sums of lengths, and substrings are sliced from a fixed-width UTF-32 copy of the text.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmirror.functions.columns import bind_once

SubstringFn = Callable[[Column, Column], Column]

# The decoder strips one leading byte order mark. Prepending this one preserves any that belong to the text.
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers in log n doubling steps."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(initial))) - 1),
            initial,
            scan_step,
        )

    return bind_once(values.cast("array<int>"), scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as spans with a ``value``. ``pattern`` must not produce empty matches."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            ),
            operator.add,
        )
        return F.zip_with(
            matches,
            ends,
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans)


def bind_substring_fn(text: Column, body: Callable[[SubstringFn], Column]) -> Column:
    """Call ``body`` with a ``(start, end)`` function that slices ``text`` in time proportional to the slice length."""

    def apply_body(utf32_bytes: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            clamped_start = F.greatest(start, F.lit(0))
            slice_bytes = F.substr(
                utf32_bytes,
                4 * clamped_start + 1,
                4 * F.greatest(end - clamped_start, F.lit(0)),
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), slice_bytes), "UTF-32")

        return body(substring)

    return bind_once(F.encode(text, "UTF-32"), apply_body)


def replaced(
    text: Column, spans: Column, replacement_fn: Callable[[Column, Column], Column]
) -> Column:
    """Replace ``spans`` in ``text``. Spans must be sorted by start and may overlap.

    ``replacement_fn`` receives a span and the number of its code points not covered by earlier spans. Spans
    that are fully covered by earlier ones are skipped.
    """

    def rebuild_text(substring: SubstringFn, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            uncovered_length = span["end"] - F.greatest(span["start"], previous_end)
            return F.when(
                uncovered_length > 0,
                F.concat(
                    substring(previous_end, span["start"]),
                    replacement_fn(span, uncovered_length),
                ),
            )

        suffix = substring(F.coalesce(F.array_max(max_ends), F.lit(0)), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    ends = prefix_scan(F.transform(spans, lambda span: span["end"]), F.greatest)
    return bind_substring_fn(
        text,
        lambda substring: bind_once(
            ends, lambda max_ends: rebuild_text(substring, max_ends)
        ),
    )
