"""Traverse chains of any length using pointer doubling.

Each iteration doubles the distance that a row's pointer covers, so a chain of n edges takes about log2(n)
joins and is never collected into one task. Every iteration is staged to keep query plans short and retries cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmirror.operators.keyed import lookup
from feedmirror.operators.ordered import RunningAggregate, with_running_aggregates
from feedmirror.storage import checkpointed, stage, stage_counting


def traverse_from_min_node(nodes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Traverse each group from its lowest node until the chain ends or revisits a node.

    ``nodes`` has the ``group_cols``, an integer ``node`` and ``next`` (a node in the same group, or
    null). Return the visited rows with a 1-based ``hop``.

    Most edges point to the next consecutive node. These segments are first contracted to one node each, so
    the number of iterations depends on the non-consecutive edges rather than the chain length.
    """
    nodes = checkpointed(nodes)
    node = F.col("node").cast("bigint")
    incoming_edges = nodes.groupBy(*group_cols, F.col("next").alias("_target")).agg(
        F.bool_and(node + 1 == F.col("next")).alias("_only_from_below")
    )
    flagged_nodes = nodes.join(
        incoming_edges.withColumnRenamed("_target", "node"),
        [*group_cols, "node"],
        "left",
    )
    segment_head = F.when(~F.col("_only_from_below").eqNullSafe(True), node)
    segment_nodes = with_running_aggregates(
        flagged_nodes,
        group_cols,
        ["node"],
        _head=RunningAggregate(F.max, segment_head),
        _lowest=RunningAggregate(F.min, node),
    )
    segment_nodes = checkpointed(segment_nodes)
    segments = segment_nodes.groupBy(*group_cols, "_head").agg(
        F.max_by("next", "node").cast("bigint").alias("next"),
        F.count("*").alias("length"),
        (F.min("_lowest") == F.col("_head")).alias("is_start"),
    )
    distances = _distances_from_start(
        segments.withColumnRenamed("_head", "node"), group_cols
    )
    visited = segment_nodes.join(
        distances.withColumnRenamed("node", "_head"), [*group_cols, "_head"]
    )
    return visited.select(
        *nodes.columns, (F.col("distance") + node - F.col("_head") + 1).alias("hop")
    )


def _distances_from_start(nodes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the ``distance`` to each node reachable from the ``is_start`` node, weighting edges by ``length``."""
    initial_distance = F.when(F.col("is_start"), F.lit(0).cast("bigint"))
    state = stage(
        nodes.select(
            *group_cols, "node", "next", "length", initial_distance.alias("distance")
        )
    )
    newly_reached_count = None
    while newly_reached_count != 0:
        candidate_distances = (
            state.filter(F.isnotnull("distance") & F.isnotnull("next"))
            .groupBy(*group_cols, F.col("next").alias("node"))
            .agg(F.min(F.col("distance") + F.col("length")).alias("arrival"))
        )
        successors = state.select(
            *group_cols,
            F.col("node").alias("next"),
            F.col("next").alias("after_next"),
            F.col("length").alias("further"),
        )
        next_state = (
            state.join(candidate_distances, [*group_cols, "node"], "left")
            .transform(lookup, successors, [*group_cols, "next"], "left")
            .select(
                *group_cols,
                "node",
                F.col("after_next").alias("next"),
                (F.col("length") + F.col("further")).alias("length"),
                F.coalesce("distance", "arrival").alias("distance"),
                (F.isnull("distance") & F.isnotnull("arrival")).alias("is_new"),
            )
        )
        state, newly_reached_count = stage_counting(next_state, F.col("is_new"))
    return state.filter(F.isnotnull("distance")).select(*group_cols, "node", "distance")


def trace_to_roots(nodes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Find the root of every node in a forest.

    ``nodes`` has the ``group_cols``, ``node``, ``parent`` (a node in the same group, or null; there
    must be no cycles) and ``weight``. Adds ``root``, ``depth`` and ``total``, the sum of the weights from
    the root to the node, inclusive.
    """
    is_unresolved = F.isnotnull("_pointer")
    initial_values = {
        "_pointer": F.col("parent"),
        "root": F.col("node"),
        "depth": F.lit(0),
        "total": F.col("weight"),
    }
    state, unresolved_count = stage_counting(
        nodes.withColumns(initial_values), is_unresolved
    )
    resolved = state.filter(~is_unresolved)
    while unresolved_count:
        pending = state.filter(is_unresolved)
        ancestors = resolved.unionByName(pending).select(
            *group_cols,
            F.col("node").alias("_pointer"),
            F.struct("_pointer", "root", "depth", "total").alias("_above"),
        )
        next_state = lookup(pending, ancestors, [*group_cols, "_pointer"]).withColumns(
            {
                "_pointer": F.col("_above._pointer"),
                "root": F.col("_above.root"),
                "depth": F.col("depth") + 1 + F.col("_above.depth"),
                "total": F.col("total") + F.col("_above.total"),
            }
        )
        state, unresolved_count = stage_counting(
            next_state.drop("_above"), is_unresolved
        )
        resolved = resolved.unionByName(state.filter(~is_unresolved))
    return resolved.drop("_pointer")
