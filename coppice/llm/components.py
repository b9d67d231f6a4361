"""Connected components for graphs of any size and topology.

Alternates rounds of large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014) with partition-local edge contraction in batches of bounded size.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least

from coppice.llm.frames import Batches, skew_join
from coppice.session import materialise

EDGE_SCHEMA = "node long, root long"


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to a star forest, with one edge from each non-root node to the minimum node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parent != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[parent[is_leaf]]})


def _contract_edges(batch_links: int, batches: Batches) -> Batches:
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        n_edges += len(batch)
        if n_edges >= batch_links:
            yield build_star_edges(*np.hstack(buffer))
            buffer, n_edges = [], 0
    if buffer:
        yield build_star_edges(*np.hstack(buffer))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    return (
        endpoints.groupBy("id")
        .agg(expr("any(points) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _with_min_root(edges: DataFrame) -> DataFrame:
    return skew_join(
        edges, edges.groupBy("node").agg(F.min("root").alias("least")), ["node"]
    )


def _run_star_round(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours, then its smaller ones, to the minimum node in its neighbourhood."""
    adjacency = _with_min_root(
        edges.selectExpr("stack(2, node, root, root, node) AS (node, root)")
    )
    large_star = adjacency.filter("root > node").select(
        col("root").alias("node"), least("node", "least").alias("root")
    )
    small_star = _with_min_root(large_star.distinct()).selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )
    return small_star.distinct()


def connected_components(edges: DataFrame, batch_links: int = 500_000) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component.

    ``edges`` has two non-null long columns in either order; self-loops and duplicates are allowed. Each task
    buffers about ``batch_links`` edges at a time, and every round is checkpointed.
    """
    while True:
        edges = materialise(edges)
        n_partitions = max(1, math.ceil(edges.count() / batch_links))
        edges = materialise(
            edges.coalesce(n_partitions).mapInArrow(
                partial(_contract_edges, batch_links), EDGE_SCHEMA
            )
        )
        if _is_star_forest(edges):
            return edges
        edges = _run_star_round(edges)
