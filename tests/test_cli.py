"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from feedmirror import cli
from tests.support.compare import assert_rows


def test_runs_job_with_job_specific_options(spark, awkward, tmp_path):
    result_dir = str(tmp_path / "result")
    cli.main(
        [
            "table_query_spec",
            "--data-dir",
            awkward.path,
            "--skip",
            "1",
            "--top",
            "2",
            "--result-dir",
            result_dir,
        ]
    )
    assert_rows(spark.read.parquet(result_dir).select("row_position"), [(2,), (3,)])


def test_parses_options_using_job_parameter_types():
    parse = cli.build_parser().parse_args
    assert parse(
        ["select_since", "--data-dir", "d", "--start-date", "2025-03-01"]
    ).start_date == date(2025, 3, 1)
    assert parse(["replication_run", "--data-dir", "d"]).fetcher is None
    assert (
        parse(
            ["replication_run", "--data-dir", "d", "--credentials", "f"]
        ).fetcher.transport.headers_for.path
        == "f"
    )
    with pytest.raises(SystemExit):
        parse(["export_entity", "--data-dir", "d", "--output-dir", "o"])


def test_readme_lists_all_jobs():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.discover_jobs() if f"`{name}`" not in readme] == []
