"""Test helpers for evaluating column expressions and inspecting executed query plans."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession


def evaluate(
    spark: SparkSession, column_fn: Callable[..., Column], inputs: Iterable
) -> dict:
    """Map each input, a string or tuple of strings, to the result of the column function."""
    inputs = list(inputs)
    rows = [item if isinstance(item, tuple) else (item,) for item in inputs]
    df = spark.createDataFrame(
        rows, ", ".join(f"text_{index} string" for index in range(len(rows[0])))
    )
    result_rows = df.select(column_fn(*(df[name] for name in df.columns))).collect()
    return {item: value for item, (value,) in zip(inputs, result_rows, strict=True)}


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain()
    return explain_output.getvalue().partition("+- == Initial Plan ==")[0]


class ShuffleMetrics(NamedTuple):
    """Schema and row counts for one shuffle exchange."""

    schema: str
    rows_written: int
    rows_read: int


def collect_shuffle_metrics(df: DataFrame) -> list[ShuffleMetrics]:
    """Run the query and return metrics for each shuffle exchange in its final plan."""
    df.collect()
    metrics = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            counts = (
                node.metrics().apply(name).value()
                for name in ("shuffleRecordsWritten", "recordsRead")
            )
            metrics.append(ShuffleMetrics(node.schema().catalogString(), *counts))
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return metrics


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session config within a ``with`` block and restore it on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
