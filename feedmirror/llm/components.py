"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmirror.llm.batches import map_batches
from feedmirror.storage import in_few_files, stage_counting, stage_unordered

EDGE_SCHEMA = "node bigint, root bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Given ``(node, root)`` edges, return each node with the smallest node in its component as ``root``.

    The smallest node has no row of its own. Each iteration repartitions by node, contracts the edges within
    each partition, and applies pointer jumping to halve long chains. Edges always point to the smaller node,
    which avoids partition skew from high-degree nodes. Every iteration is materialised.
    """
    edges = _contract_edges(edges)
    while True:
        edges = stage_unordered(_contract_edges(edges.repartition("node")))
        parents = edges.select(
            F.col("node").alias("root"), F.col("root").alias("higher")
        )
        endpoints = parents.unionByName(edges.select("root"), allowMissingColumns=True)
        degrees = endpoints.groupBy("root").agg(
            F.min("higher").alias("higher"), F.count("*").alias("links")
        )
        # Converged when every component is a star: no node with a parent appears in any other edge.
        updates, num_updates = stage_counting(
            in_few_files(degrees.filter("higher IS NOT NULL AND links > 1")),
            F.lit(True),
        )
        if not num_updates:
            return edges
        edges = edges.join(updates, "root", "left").select(
            "node", F.coalesce("higher", "root").alias("root")
        )


def _contract_edges(edges: DataFrame) -> DataFrame:
    return map_batches(edges.select("node", "root"), _contract_partition, EDGE_SCHEMA)


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into one star graph per local component."""
    edge_arrays = [
        np.column_stack([column.to_numpy() for column in batch.columns])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoint_indices = np.unique(
        np.concatenate(edge_arrays), return_inverse=True
    )
    endpoint_indices = endpoint_indices.reshape(-1, 2)
    roots = np.arange(len(nodes))
    while len(endpoint_indices):
        np.minimum.at(roots, endpoint_indices.max(axis=1), endpoint_indices.min(axis=1))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoint_indices = roots[endpoint_indices]
        endpoint_indices = endpoint_indices[
            endpoint_indices[:, 0] != endpoint_indices[:, 1]
        ]
    has_parent = roots != np.arange(len(nodes))
    yield pa.record_batch({"node": nodes[has_parent], "root": nodes[roots[has_parent]]})
