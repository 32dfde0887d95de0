"""Mixing, manifests and clustering against plain versions, on odd rows."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickvault.llm import clustering, manifest, mixing, near_copies
from tickvault.llm.staging import for_workers

VECTORS = "vec_id long, embedding array<float>, cluster string"


def plain_targets(sizes, weights, total, most):
    """Shares by weight; sources above their limit stop there and the rest shares again."""
    full = {}
    while True:
        rest = {s: w for s, w in weights.items() if s not in full}
        left = total - sum(full.values())
        shares = {s: left * w / sum(rest.values()) for s, w in rest.items()}
        above = {s: most * sizes[s] for s in rest if shares[s] > most * sizes[s]}
        if not above:
            return full | shares
        full |= above


@pytest.fixture(scope="module")
def sourced(spark):
    """Three hundred made-up documents of uneven length; one source holds a third."""
    draw = random.Random(7)
    rows = [(k, " ".join(["w"] * int(draw.paretovariate(0.9) * 5)), draw.choice(["a"] * 9 + ["b", "É", "z", "B", None] * 3 + ["tiny"])) for k in range(300)]
    rows += [(900, None, "b"), (901, " \n", "blank"), (902, "x y", None), (None, "x y z", "b"), (5, rows[5][1], rows[5][2])]
    return spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, source string, size double").repartition(5)


def test_mix_meets_its_targets(sourced):
    weights = mixing.repeating_weights(sourced)
    rows = sourced.collect()
    sizes = Counter()
    for r in rows:
        sizes[r.source] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    ordered = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    want = {s: k % 3 + 1 for k, s in enumerate(ordered)}
    assert {r.source: r.weight for r in weights.collect()} == want
    got = mixing.planned(sourced, mixing.mixing_plan(sourced, weights)).collect()
    assert Counter(tuple(r.document) for r in got) == Counter(map(tuple, rows))
    targets, taken = plain_targets(sizes, want, sum(sizes.values()), 3), Counter()
    for r in got:
        assert r.source_size == sizes[r.document.source] and math.isclose(r.target, targets[r.document.source], abs_tol=1e-6)
        assert 0 <= r.repeats <= 3 and r.size == len((r.document.text or "").split())
        taken[r.document.source] += r.size * r.repeats
    shortest = {s: min(r.size for r in got if r.document.source == s and r.size) for s in taken if sizes[s]}
    assert all(abs(taken[s] - targets[s]) <= max(10, shortest[s]) for s in shortest), (taken, targets)
    again = mixing.planned(sourced.repartition(2), mixing.mixing_plan(sourced.repartition(9), weights))
    assert Counter((tuple(r.document), r.repeats) for r in again.collect()) == Counter((tuple(r.document), r.repeats) for r in got)
    mix = mixing.repeated(again)
    assert mix.columns == sourced.columns and mix.count() == sum(r.repeats for r in got)


def test_mix_of_odd_documents(documents, no_documents):
    weights = mixing.repeating_weights(documents, source_column="lang")
    plan = mixing.mixing_plan(documents, weights, source_column="lang")
    assert mixing.planned(documents, plan, source_column="lang").count() == documents.count()
    plan = mixing.mixing_plan(no_documents, mixing.repeating_weights(no_documents, source_column="lang"), source_column="lang")
    assert plan.count() == mixing.planned(no_documents, plan, source_column="lang").count() == 0


def test_targets_with_every_source_at_its_limit(spark):
    sources = spark.createDataFrame([(10, 1), (0, 2), (5, 3)], "size long, weight int")
    assert [r.target for r in mixing.water_filled(sources, 1000, 3).orderBy("size").collect()] == [0, 15, 30]
    assert [r.target for r in mixing.water_filled(sources, 24, 3).orderBy("size").collect()] == [0, 15, 9]


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """Root of a tree, and the steps (left, right) of each leaf."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            run = nodes[place // 8 * 8 : place // 8 * 8 + 8]
            steps[k].append(("".join(run[: place % 8]), "".join(run[place % 8 + 1 :])))
            at[k] = place // 8
        nodes = [H(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0], steps


def check_manifest(rows, leaf, got):
    groups = defaultdict(list)
    for r in rows:
        groups[r.lang].append((r.doc_id is not None, r.doc_id or 0, leaf(r)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([x[2] for x in sorted(groups[g])]) for g in names}
    root, upper = plain_tree([trees[g][0] for g in names])
    want = Counter()
    for g, above in zip(names, upper):
        for (known, doc_id, digest), below in zip(sorted(groups[g]), trees[g][1]):
            want[doc_id if known else None, digest, trees[g][0], root, tuple(below + above)] += 1
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.path))) for r in got) == want


def encoded(*values):
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def test_manifest_of_odd_documents(documents, no_documents):
    rows = manifest.manifest(documents, manifest.leaf_digest("doc_id", "lang", "text"))
    check_manifest(documents.collect(), lambda r: encoded(r.doc_id, r.lang, r.text), rows.collect())
    assert manifest.manifest(no_documents, manifest.leaf_digest("doc_id")).count() == 0


def test_manifest_finds_altered_rows(spark):
    rows = spark.range(700).select(F.col("id").alias("doc_id"), F.when(F.col("id") > 520, F.lit("é")).when(F.col("id") > 3, F.lit("a")).when(F.col("id") > 0, F.lit("Z")).alias("lang"))
    found = manifest.manifest(rows, manifest.leaf_digest("doc_id"), carried={"altered": F.when(F.col("doc_id") % 5 == 0, manifest.leaf_digest(F.lit("x")))})
    found = found.withColumn("seen", F.coalesce("altered", "leaf")).withColumn("sound", manifest.folded("seen", "path") == F.col("root"))
    assert {(r.doc_id, r.sound) for r in found.collect()} == {(k, k % 5 != 0) for k in range(700)}
    check_manifest(rows.collect(), lambda r: encoded(r.doc_id), found.collect())
    step = found.select("path", F.sha2(manifest.siblings("path"), 256).alias("proof")).first()
    assert step.proof == H(*(left + right for left, right in step.path))


def plain_clusters(vectors, clusters, rounds):
    kept = {i: [math.floor(64 * x) for x in v] for i, v in vectors if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    centroids = [kept[i] for i in first]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for i, v in kept.items()}

    for _ in range(rounds):
        of, groups = assign(), defaultdict(list)
        for i, (_, k) in of.items():
            groups[k].append(kept[i])
        for k, own in groups.items():
            centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    return {i: (k, d) for i, (d, k) in assign().items()}, centroids


def test_clusters_equal_plain_ones(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 64))
    vectors = [(k, (centres[k % 12] + draw.normal(size=64) * 0.3).astype(np.float32).tolist()) for k in range(600)]
    vectors += [(1000 + k, vectors[0][1]) for k in range(50)]
    odd = [None, [], [1.0] * 63, [1.0] * 65, [None] + [1.0] * 63, [float("nan")] + [0.0] * 63, [float("inf")] * 64, [0.0] * 64, [-0.001] * 64, [9000.5] * 64]
    vectors += [(2000 + k, v) for k, v in enumerate(odd)]
    table = for_workers(spark.createDataFrame([(*v, "x") for v in vectors], VECTORS).repartition(4))
    got, centroids = clustering.clustered(table)
    want, plain = plain_clusters(vectors, 16, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in got.collect()} == want
    assert centroids.tolist() == plain
    few, centroids = clustering.clustered(table.where("vec_id < 3"))
    assert len(centroids) == 3 and sum(r.distance for r in few.collect()) == 0
    assert clustering.clustered(table.where("vec_id = 2000"))[0].count() == 0


def test_pivots_rule_out_centroids():
    draw = np.random.default_rng(5)
    centroids = draw.integers(-500, 500, (64, 64))
    vectors = centroids[draw.integers(0, 64, 2000)] + draw.integers(-5, 5, (2000, 64))
    pivots = clustering.chosen_pivots(centroids)
    number, distance, compared = clustering.nearest(vectors, clustering.to_pivots(vectors, pivots), centroids, clustering.to_pivots(centroids, pivots))
    every = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert compared < every.size / 4


def test_connected_documents_are_not_paired(spark):
    """Six thousand connected documents share a shingle with each other and with a few
    more; only the few are paired with them."""
    of = F.when(F.col("id") < 6000, 0).otherwise(F.col("id"))
    rare = spark.range(6005).select(
        F.explode(F.expr("array(7L, 8L)")).alias("shingle"),
        F.col("id").alias("doc_id"),
        of.cast("long").alias("component"),
        (F.col("id") % 3 + 20).cast("int").alias("n"),
    ).withColumn("place", (F.col("shingle") - 6).cast("int"))
    found = {(r.a, r.b) for r in near_copies._parted_pairs(rare, 80).collect()}
    size = {k: (k % 3 + 20, k) for k in range(6005)}
    others = range(6000, 6005)
    want = {tuple(sorted((a, b), key=size.get)) for a in others for b in range(6005) if a != b}
    assert found == want
