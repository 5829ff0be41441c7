"""Connected components of an edge table, using alternating star contractions (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, least

from chatterscope.llm.frames import Materializer

EDGE_SCHEMA = "node long, parent long"

# Number of edges that a task buffers before contracting them.
_MAX_CONTRACTION_EDGES = 1_000_000


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each index pair in place. ``roots`` maps each index to the smallest index in its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the root of its set."""
    non_root = nodes != nodes[roots]
    return pa.record_batch({"node": nodes[non_root], "parent": nodes[roots[non_root]]})


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    roots = np.arange(len(nodes))
    union_sets(roots, endpoints[: len(edges)], endpoints[len(edges) :])
    return build_star_edges(nodes, roots)


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges in chunks, linking each node to the smallest node reachable within its chunk."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_CONTRACTION_EDGES:
            yield _contract_to_stars(buffer)
            buffer = []
    if buffer:
        yield _contract_to_stars(buffer)


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Label each ``node`` in the undirected ``edges`` with its ``component``, the smallest node that it can reach.

    Each iteration merges a node's parents and then redirects every edge to its parent's smallest parent. The edge
    count never grows, and edges are partitioned by their larger endpoint, so the centre of a huge component does not
    cause skew. Iteration stops when only stars remain, after O(log^2 n) iterations at worst.
    """
    edges = edges.select(
        greatest("node", "parent").alias("node"),
        least("node", "parent").alias("parent"),
    )
    while True:
        # Deduplicate first, as many tasks emit the same edge for a high-degree node.
        forest = materialize(
            edges.distinct()
            .repartition("node")
            .mapInArrow(_contract_partition, EDGE_SCHEMA)
        )
        # A parent counts as its own parent, so any node with two distinct parents is not yet part of a star.
        labels = materialize(
            forest.select(explode(array("node", "parent")).alias("node"), "parent")
            .groupBy("node")
            .agg(
                F.min("parent").alias("component"),
                (F.min("parent") != F.max("parent")).alias("unsettled"),
            )
        )
        if labels.where("unsettled").isEmpty():
            return labels.select("node", "component")
        parent_labels = labels.select(col("node").alias("parent"), "component")
        edges = forest.join(parent_labels, "parent").select(
            "node", col("component").alias("parent")
        )
