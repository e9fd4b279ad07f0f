"""Verify that approximate profiling results are within their stated error bounds of the exact values."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest

from feedmirror.plans import profiling
from feedmirror.plans.views_sql import TYPED_VIEW
from tests.support.compare import assert_schema


def _approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_profile_distinct_approx(spark, data):
    result = profiling.profile_distinct_approx(spark, data.path)
    assert_schema(
        result,
        "column_name string, total_rows bigint, null_count bigint, distinct_estimate bigint",
    )
    columns = data.sql("FROM stock_landing").to_arrow_table().to_pydict()
    assert {name: metrics for name, *metrics in result.collect()} == {
        name: [
            len(values),
            values.count(None),
            _approx_count(len(set(values) - {None})),
        ]
        for name, values in columns.items()
    }


def test_numeric_summary_approx(spark, data):
    result = profiling.numeric_summary_approx(spark, data.path)
    assert_schema(
        result,
        """audit_id bigint, column_name string, value_count bigint, min_value double, p25 double, p50 double,
           p75 double, max_value double""",
    )
    values_by_run_and_column = {}
    for row in data.sql(TYPED_VIEW).to_arrow_table().to_pylist():
        for name in ("quantity", "pallets", "weight_kg"):
            values = values_by_run_and_column.setdefault((row["audit_id"], name), [])
            if row[name] is not None and not math.isnan(row[name]):
                values.append(float(row[name]))
    summaries = result.collect()
    assert sorted(summary[:2] for summary in summaries) == sorted(
        values_by_run_and_column
    )
    for run, name, count, *quantiles in summaries:
        values = sorted(values_by_run_and_column[run, name])
        assert count == len(values)
        if not values:
            assert quantiles == [None] * 5
            continue
        assert quantiles == sorted(quantiles) and (quantiles[0], quantiles[-1]) == (
            values[0],
            values[-1],
        )
        for probability, estimate in zip(
            (0.25, 0.5, 0.75), quantiles[1:4], strict=True
        ):
            assert bisect_left(values, estimate) <= (probability + 0.01) * count + 1
            assert bisect_right(values, estimate) >= (probability - 0.01) * count - 1


def test_distinct_keys_by_run_approx(spark, data):
    result = profiling.distinct_keys_by_run_approx(spark, data.path)
    assert_schema(
        result, "audit_id bigint, row_count bigint, run_keys bigint, keys_so_far bigint"
    )
    runs = data.sql(
        "SELECT audit_id, list([material_no, plant]) FROM stock_landing GROUP BY 1 ORDER BY 1"
    ).fetchall()
    expected, cumulative_keys = [], set()
    for run, rows in runs:
        keys = {tuple(key) for key in rows if None not in key}
        cumulative_keys |= keys
        expected.append(
            (
                run,
                len(rows),
                _approx_count(len(keys)),
                _approx_count(len(cumulative_keys)),
            )
        )
    assert sorted(map(tuple, result.collect())) == expected
