"""Distributed connected components for graphs that need not fit on a single machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.skew import join_skewed
from tillroll.storage import stage_as_parquet


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` connected to another node to its component's representative, ``leader``.

    ``input_edges`` has the columns ``left`` and ``right``. Each iteration contracts every node into
    its minimum neighbour under a new random ordering, which shrinks even a path graph by a constant
    factor (Bögeholz, Brand and Todor, 2020). To handle skew, the edges of high-degree nodes are
    partially aggregated before shuffles and salted in joins.
    """
    edges = _distinct_edges(input_edges)
    mappings = []
    while edges.count():
        adjacency = edges.selectExpr(
            "stack(4, left, left, left, right, right, left, right, right)"
        )
        sort_key = F.struct(F.xxhash64(F.lit(len(mappings)), "neighbour"), "neighbour")
        min_neighbour = F.min_by("neighbour", sort_key).alias("leader")
        mapping = stage_as_parquet(
            adjacency.toDF("node", "neighbour").groupBy("node").agg(min_neighbour)
        )
        mappings.append(mapping)
        for endpoint in ("left", "right"):
            edges = join_skewed(
                edges, mapping.toDF(endpoint, "leader"), [endpoint], ["left", "right"]
            )
            edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges = _distinct_edges(edges)

    # Compose the mappings in reverse so each join is only as large as that iteration's graph.
    leaders = mappings.pop() if mappings else edges.toDF("node", "leader")
    for mapping in reversed(mappings):
        joined = join_skewed(
            mapping, leaders.toDF("leader", "final"), ["leader"], ["node"], "left"
        )
        leaders = stage_as_parquet(
            joined.select("node", F.coalesce("final", "leader").alias("leader"))
        )
    return leaders


def spanning_forest_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce an edge list within a task to at most one edge per node, preserving connectivity."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    return np.column_stack([nodes[non_roots], nodes[parent[non_roots]]])


def _distinct_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where("left != right")
    return stage_as_parquet(
        non_loop_edges.selectExpr(
            "least(left, right) AS left", "greatest(left, right) AS right"
        ).distinct()
    )
