"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tallygrove.llm.tables import materialise

_EDGE_SCHEMA = "node BIGINT, other BIGINT"


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node for each node from 0 to ``n_nodes - 1``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch's edges with one edge from each non-root node to its local root."""
    for batch in batches:
        nodes, endpoints = np.unique(np.concatenate(batch.columns), return_inverse=True)
        roots = nodes[find_local_roots(len(nodes), *endpoints.reshape(2, -1))]
        yield pa.record_batch(
            {"node": nodes[roots < nodes], "other": roots[roots < nodes]}
        )


def with_component(
    df: DataFrame, labels: DataFrame, node_column: str, output_column: str
) -> DataFrame:
    """Add the component of each row's node. Unlabelled nodes are singleton components.

    ``labels`` must be materialised so that adaptive query execution can split skewed join keys.
    """
    lookup_df = labels.selectExpr("node AS _labelled", "component AS _label")
    joined_df = df.join(lookup_df, col(node_column) == col("_labelled"), "left")
    return joined_df.withColumn(output_column, coalesce("_label", node_column)).drop(
        "_labelled", "_label"
    )


def _find_tree_roots(edges: DataFrame) -> DataFrame:
    """Set each node's parent to its smallest neighbour, then find the roots by pointer jumping."""
    labels = materialise(edges.groupBy("node").agg(F.min("other").alias("component")))
    while True:
        parents = labels.selectExpr("node", "component AS parent")
        labels = materialise(with_component(parents, labels, "parent", "component"))
        if labels.filter("component <> parent").isEmpty():
            return labels.drop("parent")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable from it.

    Root nodes, where the two are equal, are omitted. ``edges`` must have two non-null integer
    columns; edges are undirected and may be duplicated. Each pass contracts trees of connected
    nodes to their roots, and every two passes at least halve the number of nodes that still have
    edges. A node's neighbours are only aggregated, never collected into a list.
    """
    labels = edges.sparkSession.range(0).selectExpr("id AS node", "id AS component")
    edges = edges.toDF("node", "other")
    is_first_pass = True
    while True:
        non_loop_edges = edges.selectExpr("bigint(node)", "bigint(other)").filter(
            "node <> other"
        )
        edges = materialise(non_loop_edges.mapInArrow(_contract_to_stars, _EDGE_SCHEMA))
        if edges.isEmpty():
            return labels
        roots = _find_tree_roots(edges)
        relabelled = with_component(labels, roots, "component", "component")
        labels = roots if is_first_pass else materialise(relabelled.unionByName(roots))
        is_first_pass = False
        for endpoint in edges.columns:
            edges = with_component(edges, roots, endpoint, endpoint)


def assign_component_ids(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``component`` and ``component_id``, the component's minimum ``first_id``, to nodes."""
    labelled_df = materialise(with_component(nodes, labels, "node", "component"))
    component_ids = materialise(
        labelled_df.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    return labelled_df.join(component_ids, "component")
