"""A Merkle manifest of a dataset: one digest for all rows, and a short proof per row.

Each row is a leaf.  The leaves of one group form a tree, in which every ``FANOUT``
nodes in a row have a common parent, and the groups' roots form the leaves of a last
tree.  Its root changes with any row, and a group's own root tells which group did.

A tree grows level by level as a pivot: conditional aggregates spread the children of
each parent into one column per slot.  Concatenated, the columns hash to the parent;
without a child's own column they are its siblings, which is all that a proof needs.
Levels shrink by ``FANOUT``, so proofs are handed down from the top at little cost, and
no group is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.ordering import key_of, running_total
from tickvault.llm.staging import staged

FANOUT = 8


def digest(*parts: Column | str) -> Column:
    """Lower-case hex SHA-256 of the parts in a row."""
    return F.sha2(F.concat_ws("", *parts), 256)


def leaf_digest(*values: Column | str) -> Column:
    """Digest of a row's values.  Each counts with its length in bytes, so no two rows
    read alike, and null differs from empty text."""

    def encoded(value):
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(encoded, values))


def folded(leaf: str, path: str) -> Column:
    """The root that ``leaf`` leads to by its ``path`` of siblings."""

    def parent(below: Column, step: Column) -> Column:
        return digest(step["left"], below, step["right"])

    return F.aggregate(path, F.col(leaf), parent)


def siblings(path: str) -> Column:
    """All digests of ``path`` in a row, from the leaf's own level upwards."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def _grown(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels of parents above ``leaves`` (``tree``, ``place``, ``n`` nodes on this
    level of the tree, ``node``), and the ``root`` of each tree at its ``height``.

    ``node`` is a struct that begins with ``digest``; its other fields come along with
    the leaves only.
    """
    columns = [f"slot{k}" for k in range(FANOUT)]
    most = leaves.agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]
    levels, nodes, height = [], leaves, 0
    roots = leaves.where("n = 1").select("tree", F.lit(height).alias("height"), F.col("node.digest").alias("root"))
    while most > 1:
        slot = F.pmod("place", F.lit(FANOUT))
        children = [F.max(F.when(slot == k, F.col("node"))).alias(c) for k, c in enumerate(columns)]
        parents = (
            nodes.where("n > 1")
            .groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place"), F.ceil(F.col("n") / FANOUT).alias("n"))
            .agg(*children)
            .withColumn("digest", digest(*[f"{c}.digest" for c in columns]))
        )
        levels.append(staged(parents, "tree-level"))
        nodes = levels[-1].select("tree", "place", "n", F.struct("digest").alias("node"))
        height, most = height + 1, -(-most // FANOUT)
        roots = roots.union(nodes.where("n = 1").select("tree", F.lit(height), "node.digest"))
    return levels, staged(roots, "tree-roots")


def _paths(levels: list[DataFrame], leaves: DataFrame, crowns: DataFrame) -> DataFrame:
    """``node``, ``path`` and ``subroot`` of every leaf.

    ``crowns`` says how each tree goes on above its root: ``tree``, ``height``,
    ``subroot`` and the ``path`` from there.  Paths are handed down level by level.
    """
    columns = [f"slot{k}" for k in range(FANOUT)]
    above = None
    for height in range(len(levels), 0, -1):
        tops = crowns.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("place"), "subroot", "path")
        above = tops if above is None else above.select("tree", "place", "subroot", "path").union(tops)
        if height < len(levels):
            above = staged(above, "tree-paths")
        slots = []
        for k, own in enumerate(columns):
            left, right = (F.concat_ws("", *[f"{c}.digest" for c in others]) for others in (columns[:k], columns[k + 1 :]))
            slots.append(F.struct(F.lit(k).alias("slot"), F.col(own).alias("node"), left.alias("left"), right.alias("right")))
        above = (
            levels[height - 1]
            .join(above, ["tree", "place"])
            .select("tree", "place", "subroot", "path", F.explode(F.array(*slots)).alias("child"))
            .where("child.node IS NOT NULL")
            .select(
                "tree",
                (F.col("place") * FANOUT + F.col("child.slot")).alias("place"),
                "subroot",
                F.concat(F.array(F.struct("child.left", "child.right")), "path").alias("path"),
                "child.node",
            )
        )
    alone = leaves.where("n = 1").join(crowns.where("height = 0"), "tree").select("node", "path", "subroot")
    return alone if above is None else above.select("node", "path", "subroot").union(alone)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` (``tree``, ``node`` and order columns) as leaves, numbered in each tree."""
    numbered = running_total(rows.withColumn("one", F.lit(1)), ["tree"], order, "one")
    sizes = staged(rows.groupBy("tree").agg(F.count(F.lit(1)).alias("n")), "tree-sizes")
    return staged(numbered.join(sizes, "tree").select("tree", F.col("before").alias("place"), "n", "node"), "tree-leaves")


def manifest(
    rows: DataFrame, leaf: Column, group_column: str = "lang", order_column: str = "doc_id", carried: dict[str, Column] | None = None
) -> DataFrame:
    """One row per row of ``rows``: the order column, ``leaf`` (the row's digest),
    ``subroot`` of its group, ``root`` of all, and the ``path`` of siblings between.

    Groups are ordered by code point with null first, rows by the order column with null
    first; rows equal there are ordered by digest.  ``carried`` names small values of
    each row that come along.  A lone row is its group's root, a lone group the root of
    all, and an empty table gives an empty manifest.
    """
    carried = carried or {}
    own = {"digest": leaf, "__order": F.col(order_column), **{f"__{name}": value for name, value in carried.items()}}
    nodes = staged(rows.select(key_of(group_column).alias("tree"), F.struct(*[v.alias(k) for k, v in own.items()]).alias("node")), "leaves")
    leaves = _placed(nodes.select("*", F.col("node.__order").alias("first"), F.col("node.digest").alias("then")), ["first", "then"])
    levels, subroots = _grown(leaves)

    groups = subroots.select(F.lit("").alias("tree"), F.struct(F.col("root").alias("digest"), F.col("tree").alias("of"), "height").alias("node"))
    groups = _placed(groups.withColumn("first", F.col("node.of")), ["first"])
    upper, top = _grown(groups)
    root = top.first()
    crown = top.select("tree", "height", F.col("root").alias("subroot"), F.expr("CAST(array() AS array<struct<left: string, right: string>>)").alias("path"))
    crowns = _paths(upper, groups, crown).select(
        F.col("node.of").alias("tree"), "node.height", F.col("node.digest").alias("subroot"), "path"
    )
    return _paths(levels, leaves, staged(crowns, "tree-crowns")).select(
        F.col("node.__order").alias(order_column),
        F.col("node.digest").alias("leaf"),
        "subroot",
        F.lit(root and root["root"]).cast("string").alias("root"),
        "path",
        *[F.col(f"node.__{name}").alias(name) for name in carried],
    )
