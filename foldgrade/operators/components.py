"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldgrade.functions.graphs import component_roots
from foldgrade.session import materialize_table

# Each edge takes 16 bytes.
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map the endpoints ``a`` and ``b`` of all edges to a ``component``, identified by one of its nodes.

    Uses randomized contraction (Boegeholz, Brand and Todor 2020): each node is merged into the minimum of itself
    and its neighbours in a pseudo-random order, which shrinks the graph by a constant factor for any topology.
    Contraction repeats until the remaining edge count is small enough for a single task.
    """
    contractions = []
    edges = materialize_table(edges.select("a", "b"))
    while edges.count() > edges_per_task:
        representatives = materialize_table(
            edges.selectExpr(
                "explode(array(a, b)) AS node", "explode(array(a, b)) AS neighbour"
            )
            .groupBy("node")
            .agg(
                F.expr(
                    f"min_by(neighbour, xxhash64({len(contractions)}, neighbour)) AS component"
                )
            )
        )
        contractions.append(representatives)
        contracted_edges = replace_nodes_with_components(
            replace_nodes_with_components(edges, "a", representatives),
            "b",
            representatives,
        ).filter("a != b")
        edges = materialize_table(
            contracted_edges.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        )
    components = materialize_table(
        edges.groupBy().applyInArrow(
            _compute_components_locally, "node BIGINT, component BIGINT"
        )
    )
    for representatives in reversed(contractions):
        components = materialize_table(
            replace_nodes_with_components(representatives, "component", components)
        )
    return components


def replace_nodes_with_components(
    df: DataFrame, column: str, components: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its component. An isolated node is its own component."""
    lookup = components.selectExpr(f"node AS {column}", "component AS joined_to")
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, F.expr(f"coalesce(joined_to, {column})")).drop(
        "joined_to"
    )


def _compute_components_locally(edges: pa.Table) -> pa.Table:
    endpoints = np.array([edges["a"].to_numpy(), edges["b"].to_numpy()])
    nodes, node_idx = np.unique(endpoints, return_inverse=True)
    roots = component_roots(len(nodes), *node_idx.reshape(2, -1))
    return pa.table({"node": nodes, "component": nodes[roots]})
