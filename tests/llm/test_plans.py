"""Query plan constraints for running corpus jobs on a cluster: which jobs use Python workers and what they shuffle."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from feedmirror.llm import jobs
from tests.support.frames import settings


@pytest.fixture
def plans_of(spark, corpus, monkeypatch, capsys):
    """Return a function that captures the physical plans of a job's result and its intermediate Parquet writes."""
    write_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        write_parquet(writer, *args, **kwargs)

    def capture_plans(job) -> str:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            job(spark, corpus.path).explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return capture_plans


@pytest.mark.parametrize(
    ("job", "uses_python", "text_shuffles"),
    [
        (jobs.exact_copies, False, 1),
        (jobs.source_mix, False, 0),
        (jobs.benchmark_leaks, True, 1),
        (jobs.languages, True, 0),
        (jobs.shuffled_shards, True, 1),
        (jobs.token_stream, True, 1),
    ],
)
def test_text_is_shuffled_at_most_once(plans_of, job, uses_python, text_shuffles):
    plans = plans_of(job)
    assert bool(re.search("EvalPython|InArrow|InPandas", plans)) == uses_python
    assert (
        len(re.findall(r"\) Exchange\nInput .*\b(?:text|content|document)#", plans))
        == text_shuffles
    )
    assert not re.search("Cartesian|NestedLoop", plans)


def test_pii_redaction_uses_no_python_udfs(plans_of):
    assert not re.search(
        "EvalPython|InArrow|InPandas|Cartesian|NestedLoop", plans_of(jobs.personal_data)
    )
