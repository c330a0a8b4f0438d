"""Connected components of an undirected graph held as an edge DataFrame.

Alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014), which converge in O(log^2 n) rounds.
Each step is a grouped minimum (combined map-side, so a node with very many
neighbours is never gathered in one task) joined back to the edges. Every round's
edges are checkpointed to the shared folder, which cuts the lineage so a lost
executor only recomputes one round. Rounds go on until the edges stop changing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinigrid.session import checkpointed


def _downward(edges: DataFrame) -> DataFrame:
    """Every edge once, from its larger node ``a`` to its smaller node ``b``; no loops."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter(
        F.col("a") != F.col("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    mins = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return _downward(both.filter(F.col("b") > F.col("a")).join(mins, "a").select(
        F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    mins = edges.groupBy("a").agg(F.min("b").alias("m"))
    linked = edges.join(mins, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _downward(linked.unionByName(mins.select("a", F.col("m").alias("b"))))


def _state(edges: DataFrame) -> tuple:
    """Differs between two different sets of edges."""
    h = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("a"), F.bit_xor(h), F.sum(F.shiftright(h, 32))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node of its component.

    Node values must be comparable (strings compare in binary order) and not null; an
    edge from a node to itself only names the node. Returns ``node, component``.
    """
    edges = checkpointed(edges.select("a", "b").distinct())
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    stars, seen = _downward(edges), None
    while (state := _state(stars)) != seen:
        seen = state
        stars = checkpointed(_small_star(_large_star(stars)))
    # Now every node but the smallest of a component links to the smallest, and to no other.
    links = stars.select(F.col("a").alias("node"), "b")
    return nodes.join(links, "node", "left").select("node", F.coalesce("b", "node").alias("component"))
