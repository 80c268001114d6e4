"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

The number of steps is logarithmic even for long chains, and no task collects a node's adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, least

from holdfast.llm.frames import salted_join, salt_bitmask, stored


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _summarize_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return the `lowest` ID among each node and its neighbours, plus flags for the convergence check.

    A node violates the star structure if it has both smaller and larger neighbours (`chains`) or
    more than one smaller neighbour (`forks`).
    """
    n_smaller = count_if(col("other") < col("node"))
    n_larger = count_if(col("other") > col("node"))
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            least("node", F.min("other")).alias("lowest"),
            ((n_smaller > 0) & (n_larger > 0)).alias("chains"),
            (n_smaller > 1).alias("forks"),
            salt_bitmask("other"),
        )
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    larger_neighbours = salted_join(
        edges.toDF("other", "node"), nodes, ["node"], ["other"]
    )
    return larger_neighbours.selectExpr("other AS node", "lowest AS other")


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    smaller_neighbours = salted_join(edges, nodes, ["node"], ["other"])
    return smaller_neighbours.selectExpr(
        "if(other = lowest, node, other) AS node", "lowest AS other"
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with the minimum ID in its `component`, ignoring self-loops."""
    edges = (
        edge_list.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
    )
    step = _large_star
    while True:
        edges = stored(edges.distinct())
        nodes = stored(_summarize_neighbourhoods(edges))
        has_chains, has_forks = nodes.agg(bool_or("chains"), bool_or("forks")).first()
        if not (has_chains or has_forks):
            return nodes.selectExpr("node", "lowest AS component")
        step = (
            _small_star
            if has_forks and (step is _large_star or not has_chains)
            else _large_star
        )
        edges = step(edges, nodes)
