"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.staging import staged


def _directed(edges: DataFrame) -> DataFrame:
    """Each edge once, from the larger id (``a``) to the smaller (``b``)."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    """The smallest smaller neighbour ``m`` of each node, by ``key``: the node's
    bits inverted.  Joined by a key that the minima are not grouped by, both sides
    are shuffled plainly, so Spark can split the edges of a node with very many."""
    return edges.groupBy("a").agg(F.min("b").alias("m")).select(F.bitwise_not("a").alias("key"), "m")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    # A node without smaller neighbours is the smallest of its own surroundings.
    return edges.join(_smallest_neighbours(edges), F.bitwise_not("b") == F.col("key"), "left").select(
        "a", F.coalesce("m", "b").alias("b")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    linked = edges.join(_smallest_neighbours(edges), F.bitwise_not("a") == F.col("key"))
    return linked.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a <> b")


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) for every id of ``edges``
    (``a``, ``b``, both long) but the smallest ids themselves.

    Alternates two steps that pull edges towards the smallest ids, until every
    id has one edge, to the smallest id of its component.  Only minima are
    grouped, which combines before the shuffle, so a node with very many edges
    is no burden.
    """
    edges = staged(_directed(edges), "component-edges")
    while True:
        ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("larger")).union(edges.select("b", F.lit(0)))
        unsettled = ends.groupBy("id").agg(F.sum("larger").alias("larger"), F.count(F.lit(1)).alias("n")).where("larger > 1 OR larger = 1 AND n > 1")
        if not unsettled.count():
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        edges = staged(_small_star(_large_star(edges)).distinct(), "component-edges")
