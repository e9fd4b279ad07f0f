"""Test blockwise row numbers and running aggregates against window functions, and chains against sequential traversal."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedmirror.operators.chains import trace_to_roots, traverse_from_min_node
from feedmirror.operators.ordered import (
    RunningAggregate,
    with_running_aggregates,
    with_row_number,
)
from tests.support.compare import assert_rows
from tests.support.frames import settings


@pytest.fixture(autouse=True)
def many_blocks(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def rows(spark):
    """Build a DataFrame with two large groups (one with a null key), many small groups, and sparse sort keys."""
    return spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 50 WHEN 1 THEN id % 101 END AS g",
        "xxhash64(id) AS turn",
        "if(id % 7 = 0, NULL, id) AS amount",
    )


@pytest.mark.parametrize("group", [["g"], []])
def test_row_number_matches_window_function(rows, group):
    expected = rows.withColumn(
        "n", F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("turn")))
    )
    assert_rows(with_row_number(rows, group, [F.desc("turn")], "n"), expected.collect())


@pytest.mark.parametrize("group", [["g"], []])
def test_running_aggregates_match_window_functions(rows, group):
    window = Window.partitionBy(*group).orderBy("turn")
    expected = rows.select(
        "*", F.sum("amount").over(window), F.lag("turn").over(window)
    )
    aggregates = {
        "total": RunningAggregate(F.sum, F.col("amount")),
        "before": RunningAggregate(F.max, F.col("turn"), inclusive=False),
    }
    assert_rows(
        with_running_aggregates(rows, group, ["turn"], **aggregates), expected.collect()
    )


def test_traversal_stops_at_chain_end_or_cycle(spark):
    rng = random.Random(1)
    shuffled_nodes = [0, *rng.sample(range(1, 70), 69)]
    graphs = [
        {node: node + 1 for node in range(2000)} | {2000: None},
        {node: node + 1 for node in range(500)} | {500: 250},
        dict(
            zip(shuffled_nodes, [*shuffled_nodes[1:], shuffled_nodes[30]], strict=True)
        ),
        *(
            {node: rng.choice([(node + 1) % 9, rng.randrange(9)]) for node in range(9)}
            for _ in range(60)
        ),
    ]
    expected = []
    for graph_id, edges in enumerate(graphs):
        visited = [0]
        while edges[visited[-1]] not in (None, *visited):
            visited.append(edges[visited[-1]])
        expected += [
            (graph_id, node, edges[node], hop) for hop, node in enumerate(visited, 1)
        ]
    nodes = [
        (graph_id, *edge)
        for graph_id, edges in enumerate(graphs)
        for edge in edges.items()
    ]
    assert_rows(
        traverse_from_min_node(
            spark.createDataFrame(nodes, "g int, node int, next int"), ["g"]
        ),
        expected,
    )


def test_every_node_is_traced_to_its_root(spark):
    rng = random.Random(2)
    nodes = []
    paths = {None: []}
    for node in range(300):
        parent = None if node in (0, 200) else max(0, node - rng.randint(1, 3))
        nodes.append((1, node, parent, node))
        paths[node] = [*paths[parent], node]
    expected = [
        (*row, paths[row[1]][0], len(paths[row[1]]) - 1, sum(paths[row[1]]))
        for row in nodes
    ]
    forest = spark.createDataFrame(nodes, "g int, node int, parent int, weight int")
    assert_rows(trace_to_roots(forest, ["g"]), expected)
