"""Near copies by a chosen-path set similarity join.

1. Documents with the same words are one node from the start.
2. Each remaining document gets a signature of minwise hashes.  In every tree,
   documents branch by chosen positions of the signature: documents that agree
   there go on together.  Nodes that have become small are compared
   exhaustively by signature, large ones branch again.  Independent trees repeat
   this, so two similar documents are missed only if all trees part them.
3. What was found loosely similar forms clusters.  Within a cluster, full shingle
   sets decide; documents already connected are not compared again.
4. A cluster too large for one task is cut into blocks, several times and along
   other signature positions each time.  Its most central documents join every
   block and tie the blocks together.
5. Blocks can part two similar documents of a large cluster.  Its documents that
   are not all connected by then meet once more by their rarest shingles: two
   similar documents always share one of those, so none of these pairs is missed.

No group is gathered whole, and documents already connected are not paired.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.components import connected_components
from tickvault.llm.shingles import shingle_set, words_of
from tickvault.llm.staging import staged
from tickvault.llm.tokens import release_encoders

POSITIONS = 64  # minwise hashes per signature
TREES = 10
STEPS = (range(0, 2), range(2, 6))  # depths that documents branch through before the sizes of nodes are looked at
SMALL_NODE = 64
BLOCK_ROWS = 512
LOOSE = 0.18  # a signature may fall this far below the wanted similarity
CENTRAL = 24  # positions that decide which documents are central
CUTS = 4
SLOTS = 1 << 20  # counters that tell common shingles from rare ones
SLICES = 64
PREFIX_ROWS = 200_000

_MULTIPLIERS = np.random.default_rng(20240607).integers(1, 1 << 63, POSITIONS, np.uint64) * np.uint64(2) + np.uint64(1)
SIGNED_SCHEMA = "doc_id long, n_shingles long, words_key binary, signature array<int>, low binary"


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of the set under each of ``POSITIONS`` hash functions."""
    least = np.full(POSITIONS, np.iinfo(np.uint64).max, np.uint64)
    for a in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[a : a + 4096, None] * _MULTIPLIERS).min(axis=0))
    return (least >> np.uint64(8)).astype(np.uint32).view(np.int32)


def _sign(docs: DataFrame, shingle_words: int) -> DataFrame:
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release_encoders()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = words_of(text)
                shingles = shingle_set(words, shingle_words)
                least = signature(shingles)
                # The lowest byte of each position is enough to estimate similarity.
                rows.append((len(shingles), xxhash.xxh3_128_digest(b" ".join(words)), least, least.astype(np.uint8).tobytes()))
            if rows:
                columns = dict(zip(("n_shingles", "words_key", "signature", "low"), zip(*rows)))
                yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), **columns})

    return docs.mapInPandas(sign, SIGNED_SCHEMA)


def _mixed(*values: np.ndarray) -> np.ndarray:
    out = np.uint64(0x243F6A8885A308D3)
    for value in values:
        out = (out ^ np.asarray(value).astype(np.int64).view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        out = out ^ (out >> np.uint64(29))
    return out


def _branch(rows: DataFrame, depths: range) -> DataFrame:
    """Nodes below each row's node (``node``, ``doc_id``), from all of ``depths``.  A
    node chooses one signature position, and every fourth node a second one, so that
    similar documents keep meeting on average while they branch."""

    def branch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            signatures, ids = np.stack(batch["signature"].to_numpy()), batch["doc_id"].to_numpy()
            everyone = np.arange(len(ids))
            for tree in range(TREES) if depths[0] == 0 else [None]:
                held = [(everyone, np.full(len(ids), tree) if depths[0] == 0 else batch["node"].to_numpy())]
                for depth in depths:
                    children = []
                    for rows_of, node in held:
                        for pick in range(2):
                            if depth == 0:
                                chosen = np.full(len(node), tree + TREES * pick, np.uint64)
                                goes = np.full(len(node), pick == 0)
                            else:
                                chosen = _mixed(node, np.full(len(node), pick))
                                goes = np.full(len(node), True) if pick == 0 else _mixed(node) % np.uint64(4) == 0
                            position = (chosen % np.uint64(POSITIONS)).astype(np.int64)
                            child = _mixed(node, position, signatures[rows_of, position]).view(np.int64)
                            children.append((rows_of[goes], child[goes]))
                    held = [tuple(np.concatenate(x) for x in zip(*children))]
                    yield pd.DataFrame({"node": held[0][1], "doc_id": ids[held[0][0]], "last": depth == depths[-1]})

    return rows.mapInPandas(branch, "node long, doc_id long, last boolean")


def _loose_links(members: DataFrame, least_equal: int) -> DataFrame:
    """Compare all members of each small node and link those whose signatures
    agree in ``least_equal`` positions: one link per document and node."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for ids, parts in zip(batch["ids"], batch["signatures"]):
                own = np.frombuffer(b"".join(parts), np.uint8).reshape(len(ids), POSITIONS)
                alike = (own[:, None, :] == own[None, :, :]).sum(axis=2, dtype=np.uint8) >= least_equal
                if np.count_nonzero(alike) == len(ids):
                    continue
                ids, least = np.asarray(ids), None
                reached = ids
                while least is None or (reached != least).any():
                    least, reached = reached, np.where(alike, reached, np.iinfo(np.int64).max).min(axis=1)
                far = ids != reached
                found.append((ids[far], reached[far]))
            if found:
                a, b = (np.concatenate(x) for x in zip(*found))
                yield pd.DataFrame({"a": a, "b": b})

    gathered = members.groupBy("node").agg(F.collect_list("doc_id").alias("ids"), F.collect_list("low").alias("signatures"))
    return gathered.mapInPandas(compare, "a long, b long")


def _candidate_links(signed: DataFrame, similarity: float) -> DataFrame:
    """Loose links (``a``, ``b``) between documents of ``signed`` (``doc_id``,
    ``signature``, ``low``: the signature's lowest bytes)."""
    least_equal, small, rest = int((similarity - LOOSE) * POSITIONS), None, None
    level = signed.select("doc_id", "signature")
    for depths in STEPS:
        nodes = staged(_branch(level, depths), "path-nodes")
        measures = F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("least"), F.max("last").alias("deepest")
        sizes = staged(nodes.groupBy("node").agg(*measures).where("n > 1"), "path-sizes")
        compared = nodes.join(sizes.where(f"n <= {SMALL_NODE}"), "node").select("node", "doc_id")
        small = compared if small is None else small.union(compared)
        crowded = sizes.where(f"n > {SMALL_NODE} AND deepest")
        if crowded.isEmpty():
            rest = None
            break
        large = nodes.join(crowded, "node").select("node", "doc_id", "least")
        rest = large.select(F.col("doc_id").alias("a"), F.col("least").alias("b"))
        level = large.join(signed.select("doc_id", "signature"), "doc_id").select("node", "doc_id", "signature")
    links = _loose_links(small.join(signed.select("doc_id", "low"), "doc_id"), least_equal)
    return links if rest is None else links.union(rest)


def _blocks(signed: DataFrame, clusters: DataFrame, sizes: DataFrame) -> DataFrame:
    """Blocks of clusters (``block``, ``doc_id``, ``central``) of bounded size."""
    whole = clusters.join(sizes.where(f"count <= {BLOCK_ROWS}"), "cluster").select(
        F.col("cluster").alias("block"), "doc_id", F.lit(False).alias("central")
    )
    if sizes.where(f"count > {BLOCK_ROWS}").isEmpty():
        return whole
    members = staged(
        clusters.join(sizes.where(f"count > {BLOCK_ROWS}"), "cluster")
        .join(signed.select("doc_id", "signature"), "doc_id")
        .select("cluster", "doc_id", F.slice("signature", 1, CENTRAL).alias("signature")),
        "large-clusters",
    )
    usual = (
        members.select("cluster", F.posexplode("signature").alias("position", "value"))
        .groupBy("cluster", "position", "value")
        .count()
        .groupBy("cluster", "position")
        .agg(F.max_by("value", F.struct("count", "value")).alias("value"))
        .groupBy("cluster")
        .agg(F.array_sort(F.collect_list(F.struct("position", "value"))).getField("value").alias("usual"))
    )
    agreeing = F.expr("size(filter(zip_with(signature, usual, (x, y) -> x = y), same -> same))")
    central = staged(
        members.join(staged(usual, "usual-signatures"), "cluster")
        .groupBy("cluster", F.pmod("doc_id", F.lit(8)).alias("part"))
        .agg(F.max_by("doc_id", F.struct(agreeing, -F.col("doc_id"))).alias("doc_id")),
        "central-documents",
    )
    paths = F.array(*[F.xxhash64("cluster", F.lit(k), F.slice("signature", 1 + 3 * k, 3)) for k in range(CUTS)])
    cut = members.select("cluster", "doc_id", F.explode(paths).alias("path"))
    more = (F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("more")
    parts = staged(cut.groupBy("path").agg(F.min("cluster").alias("cluster"), more), "cluster-paths")
    dealt = cut.join(parts.select("path", "more"), "path").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("more") + 1))
    every = parts.select("cluster", "path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("more").cast("long"))).alias("part"))
    tied = every.join(central.select("cluster", "doc_id"), "cluster")
    block = F.xxhash64("path", F.col("part").cast("long")).alias("block")
    return whole.union(dealt.select(block, "doc_id", F.lit(False))).union(tied.select(block, "doc_id", F.lit(True)))


def linked_in_block(ids: np.ndarray, sets: list[np.ndarray], first: np.ndarray, similarity: float) -> np.ndarray:
    """For each document the smallest id it is connected with by pairs of at
    least ``similarity``.  Documents marked ``first`` are compared first;
    documents already connected are not compared."""
    sizes = np.array([len(s) for s in sets])
    values, bounds = np.unique(np.concatenate(sets), return_inverse=True)[1], np.r_[0, np.cumsum(sizes)]
    group, percent = np.arange(len(ids)), round(similarity * 100)
    marks = np.zeros(values.max(initial=0) + 1, np.int64)
    for k in np.lexsort((ids, ~first)):
        others = (group != group[k]) & (100 * np.minimum(sizes, sizes[k]) >= percent * np.maximum(sizes, sizes[k]))
        if not others.any():
            continue
        own = values[bounds[k] : bounds[k + 1]]
        marks[own] = 1
        if others.sum() * 4 > len(ids):
            shared = np.add.reduceat(marks[values], bounds[:-1])
        else:
            shared = np.zeros(len(ids), np.int64)
            for j in np.flatnonzero(others):
                shared[j] = marks[values[bounds[j] : bounds[j + 1]]].sum()
        marks[own] = 0
        linked = others & (100 * shared >= percent * (sizes + sizes[k] - shared))
        group[np.isin(group, group[linked])] = group[k]
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, group, ids)
    return least[group]


def _confirmed_links(texts: DataFrame, blocks: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """Links (``a``, ``b``) confirmed on full shingle sets, one per document and
    block at most."""

    def confirm(batch: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, block in batch.groupby("block"):
            block = block.sort_values("central", ascending=False).drop_duplicates("doc_id")
            ids = block["doc_id"].to_numpy()
            sets = [shingle_set(words_of(text), shingle_words) for text in block["text"]]
            least = linked_in_block(ids, sets, block["central"].to_numpy(), similarity)
            found.append(pd.DataFrame({"a": ids, "b": least})[ids != least])
        return pd.concat(found)

    together = F.pmod(F.xxhash64("block"), F.lit(max(1, blocks.count() // BLOCK_ROWS)))
    return (
        texts.join(blocks.hint("shuffle_hash"), "doc_id")  # blocks grow with the corpus; texts need no sorting
        .groupBy(together.alias("together"))
        .applyInPandas(confirm, "a long, b long")
    )


def _commonness(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """How many shingles of ``texts`` fall into each of ``SLOTS`` slots."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(counts, shingle_set(words_of(text), shingle_words) % np.uint64(SLOTS), 1)
        if counts.any():
            yield pd.DataFrame({"slice": range(SLICES), "counts": [part.tobytes() for part in np.split(counts, SLICES)]})

    def add(batch: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(part, np.int64) for part in batch["counts"])
        return pd.DataFrame({"slice": batch["slice"].iloc[:1], "counts": [total.tobytes()]})

    schema = "slice long, counts binary"
    slices = texts.select("text").mapInPandas(count, schema).groupBy("slice").applyInPandas(add, schema).collect()
    return np.concatenate([np.frombuffer(row.counts, np.int64) for row in sorted(slices)])


def rarest_shingles(shingles: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """The shingles of a set, rarest first, of which every set that is alike by
    ``percent`` holds at least one among its own."""
    order = np.lexsort((shingles, common[shingles % np.uint64(SLOTS)]))
    return shingles[order[: len(shingles) - -(-percent * len(shingles) // 100) + 1]]


def _rare_rows(texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The rarest shingles of ``texts`` (``doc_id``, ``component``, ``text``), each
    with its ``place`` in the order of the document's ``n`` shingles."""
    common = _commonness(texts, shingle_words)

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held, rows = [], 0
            for k, (doc_id, component, text) in enumerate(batch[["doc_id", "component", "text"]].itertuples(index=False), 1):
                shingles = shingle_set(words_of(text), shingle_words)
                rare = rarest_shingles(shingles, common, percent).view(np.int64)
                held.append((rare, np.arange(1, len(rare) + 1), *(np.full(len(rare), x) for x in (doc_id, component, len(shingles)))))
                rows += len(rare)
                if rows >= PREFIX_ROWS or k == len(batch):
                    yield pd.DataFrame(dict(zip(("shingle", "place", "doc_id", "component", "n"), map(np.concatenate, zip(*held)))))
                    held, rows = [], 0

    return texts.mapInPandas(choose, "shingle long, place int, doc_id long, component long, n int")


def _parted_pairs(rare: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of documents in different components that share a rare
    shingle and can still be alike by ``percent``.

    ``a`` has no more shingles than ``b``, so the shared one stands further ahead
    in ``a``.  The components of each shingle are paired first and only then their
    documents, so those of one component never meet.  A large component is dealt
    into blocks."""
    holders = rare.groupBy("shingle", "component").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("parts"))
    shared = holders.groupBy("shingle").agg(F.min("component").alias("first"), F.max("component").alias("last")).where("first < last")
    holders = staged(holders.join(shared.select("shingle"), "shingle"), "shingle-components")
    meeting = holders.select("shingle", F.col("component").alias("own"), "parts").join(
        holders.select("shingle", F.col("component").alias("other"), F.col("parts").alias("other_parts")), "shingle"
    ).where("own <> other")
    ahead = F.col("place") <= F.col("n") - F.ceil(2 * percent * F.col("n") / (100 + percent)) + 1
    a = (
        rare.where(ahead)
        .join(meeting.withColumnRenamed("own", "component"), ["shingle", "component"])
        .select("shingle", "place", "doc_id", "n", "other", F.explode(F.sequence(F.lit(0), F.col("other_parts") - 1)).alias("part"))
        .alias("a")
    )
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int").alias("part")
    b = rare.join(holders, ["shingle", "component"]).select("shingle", "place", "doc_id", "n", F.col("component").alias("other"), part).alias("b")
    most = "1 + least(a.n - a.place, b.n - b.place)"  # shingles they can share, if this is the rarest
    return (
        a.join(
            b,
            F.expr(
                "a.shingle = b.shingle AND a.other = b.other AND a.part = b.part"
                " AND (a.n < b.n OR a.n = b.n AND a.doc_id < b.doc_id)"
                f" AND {100 + percent} * ({most}) >= {percent} * (a.n + b.n)"
            ),
        )
        .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"))
        .distinct()
    )


def _parted_links(
    texts: DataFrame, clusters: DataFrame, sizes: DataFrame, confirmed: DataFrame, shingle_words: int, similarity: float
) -> DataFrame | None:
    """Links (``a``, ``b``) that blocks of large clusters missed, confirmed on full
    shingle sets; None if all large clusters are connected."""
    percent = round(similarity * 100)
    large = sizes.where(f"count > {BLOCK_ROWS}").select("cluster")
    if large.isEmpty():
        return None
    members = clusters.join(large, "cluster").join(confirmed, F.col("doc_id") == confirmed.id, "left").select(
        "cluster", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    parted = staged(
        members.groupBy("cluster")
        .agg(F.min("component").alias("first"), F.max("component").alias("last"))
        .where("first < last")
        .select("cluster"),
        "parted-clusters",
    )
    if parted.isEmpty():
        return None
    members = staged(members.join(parted, "cluster").select("doc_id", "component"), "parted-documents")
    rare = staged(_rare_rows(texts.join(members, "doc_id"), shingle_words, percent), "rare-shingles")
    pairs = staged(_parted_pairs(rare, percent), "parted-pairs")

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingle_set(words_of(text), shingle_words).view(np.int64) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": found})

    paired = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    known = staged(texts.join(paired, "doc_id").mapInPandas(sets, "doc_id long, shingles array<long>"), "paired-shingles")
    own, other = (known.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"of_{x}")) for x in "ab")
    return (
        pairs.join(own, "a")
        .join(other, "b")
        .withColumn("shared", F.size(F.array_intersect("of_a", "of_b")))
        .where(f"100 * shared >= {percent} * (size(of_a) + size(of_b) - shared)")
        .select("a", "b")
    )


def near_copies(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Groups of documents connected by Jaccard similarity of word shingles.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id it is connected with, its own included) and ``kept`` (true
    for that one).  Documents without words are linked with nothing.  A row with
    a null id has a null component and is kept.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    signed = staged(_sign(texts, shingle_words), "signatures")
    groups = staged(
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("words_key")
        .agg(F.min("doc_id").alias("doc_id"), F.any_value("signature").alias("signature"), F.any_value("low").alias("low")),
        "distinct-texts",
    )
    loose = connected_components(_candidate_links(groups, similarity))
    loose = loose.select(F.col("component").alias("cluster"), F.col("id").alias("doc_id"))
    # The smallest id of a component has no row of its own there.
    sizes = staged(loose.groupBy("cluster").agg((F.count(F.lit(1)) + 1).alias("count")), "cluster-sizes")
    clusters = loose.union(sizes.select("cluster", "cluster"))
    blocks = staged(_blocks(groups, clusters, sizes), "blocks")
    confirmed = connected_components(_confirmed_links(texts, blocks, shingle_words, similarity))
    parted = _parted_links(texts, clusters, sizes, confirmed, shingle_words, similarity)
    if parted is not None:
        confirmed = connected_components(confirmed.select(F.col("id").alias("a"), F.col("component").alias("b")).union(parted))
    of_words = groups.join(confirmed, groups.doc_id == confirmed.id, "left").select(
        "words_key", F.coalesce("component", "doc_id").alias("component")
    )
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id"))
    return (
        signed.drop("signature", "low")
        .join(staged(of_words, "text-components"), "words_key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
