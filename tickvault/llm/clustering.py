"""Centroid clustering of integer vectors with a table of pivot distances.

Each vector's distances to a few fixed pivots are computed and stored once.  By the
triangle inequality, the difference between a vector's and a centroid's distance to a
pivot is a lower bound of their own distance.  In every round these bounds rule out
most centroids, and only the others are compared with the vector, exactly and in whole
numbers, so the result is the same as without pivots.

The stored table never moves: tasks add up their own vectors by cluster, and only those
sums are exchanged.  Centroids and pivots are few and small, and go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.staging import staged

PIVOTS = 8
MOST = 1 << 27  # squared distances of 64 whole numbers below this fit 64 bits
ROWS_TOGETHER = 4096
STORED_SCHEMA = "vec_id long, vector binary, pivots binary"


def kept(vector: str, dimensions: int, scale: int) -> Column:
    """Whether a vector has the wanted length and only numbers that can be compared."""
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < MOST, F.lit(False)))
    return F.coalesce((F.size(vector) == dimensions) & sound, F.lit(False))


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between matching rows of whole numbers."""
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


def chosen_pivots(centroids: np.ndarray) -> np.ndarray:
    """Up to ``PIVOTS`` distinct vectors, each the farthest from those before."""
    chosen = centroids[:1]
    for _ in range(min(PIVOTS, len(centroids)) - 1):
        least = np.min([squared(centroids, np.broadcast_to(p, centroids.shape)) for p in chosen], axis=0)
        if not least.max():
            break
        chosen = np.vstack([chosen, centroids[least.argmax()]])
    return chosen


def to_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([squared(vectors, np.broadcast_to(p, vectors.shape)) for p in pivots], axis=1).astype(np.float64))


def nearest(vectors: np.ndarray, of_vectors: np.ndarray, centroids: np.ndarray, of_centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """For each vector the number of its nearest centroid (the smallest of equals) and
    the squared distance, with the number of distances computed.

    ``of_vectors`` and ``of_centroids`` are the distances to the pivots."""
    bounds = np.zeros((len(vectors), len(centroids)))
    for k in range(of_vectors.shape[1]):
        np.maximum(bounds, np.abs(of_vectors[:, k, None] - of_centroids[None, :, k]), out=bounds)
    order = bounds.argsort(axis=1, kind="stable")
    number = np.full(len(vectors), len(centroids))
    least = np.full(len(vectors), np.iinfo(np.int64).max)
    slack, left, compared = 1e-6 + 1e-12 * of_vectors.max(initial=0), np.arange(len(vectors)), 0  # for rounded roots
    for k in range(len(centroids)):
        candidate = order[left, k]
        may_win = bounds[left, candidate] <= np.sqrt(least[left].astype(np.float64)) * (1 + 1e-12) + slack
        left, candidate = left[may_win], candidate[may_win]  # later bounds are no smaller
        if not len(left):
            break
        found = squared(vectors[left], centroids[candidate])
        better = (found < least[left]) | (found == least[left]) & (candidate < number[left])
        least[left[better]], number[left[better]] = found[better], candidate[better]
        compared += len(left)
    return number, least, compared


def _read(batch: pd.DataFrame, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    vectors = np.frombuffer(b"".join(batch["vector"]), "<i4").reshape(len(batch), dimensions).astype(np.int64)
    return vectors, np.frombuffer(b"".join(batch["pivots"]), "<f8").reshape(len(batch), -1)


def _pieces(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    for start in range(0, len(batch), ROWS_TOGETHER):
        yield batch.iloc[start : start + ROWS_TOGETHER]


def _sums(stored: DataFrame, dimensions: int, centroids: np.ndarray, of_centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """Number and componentwise sum of the vectors nearest to each centroid."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((len(centroids), dimensions + 1), np.int64)
        for batch in batches:
            for piece in _pieces(batch):
                vectors, of_vectors = _read(piece, dimensions)
                number, _, _ = nearest(vectors, of_vectors, centroids, of_centroids)
                np.add.at(totals, number, np.c_[vectors, np.ones(len(piece), np.int64)])
        full = np.flatnonzero(totals[:, -1])
        if len(full):
            yield pd.DataFrame({"cluster": full, "totals": list(totals[full])})

    parts = stored.mapInPandas(add, "cluster int, totals array<long>").select("cluster", F.posexplode("totals").alias("place", "total"))
    sums: dict[int, list[int]] = {}
    for cluster, _, total in sorted(parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect()):
        sums.setdefault(cluster, []).append(int(total))
    return {cluster: (own[-1], own[:-1]) for cluster, own in sums.items()}


def clustered(
    vectors: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    dimensions: int = 64,
    scale: int = 64,
    seed: int = 1,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` of every kept vector, and the
    final centroids.

    Components become the whole numbers ``floor(scale * x)``.  Vectors of another length
    or with a component that is null, not finite or beyond ``MOST`` are left out.  The
    first centroids are the ``clusters`` vectors of smallest seeded hash of the id, fewer
    if there are fewer vectors.  Each round moves every centroid to the rounded-down mean
    of its vectors; one without vectors stays.  Equal distances go to the smaller number.
    """
    named = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector")).where(
        kept("vector", dimensions, scale)
    )
    whole = named.select("vec_id", F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector"))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = whole.orderBy(draw, "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(len(first), dimensions)
    if not first:
        return whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    pivots = chosen_pivots(centroids)

    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for piece in _pieces(batch):
                if len(piece):
                    own = np.stack(piece["vector"].to_numpy()).astype(np.int64)
                    yield pd.DataFrame(
                        {
                            "vec_id": piece["vec_id"].astype("Int64"),
                            "vector": [row.tobytes() for row in own.astype("<i4")],
                            "pivots": [row.tobytes() for row in to_pivots(own, pivots)],
                        }
                    )

    stored = staged(whole.mapInPandas(store, STORED_SCHEMA), "pivot-table")
    for _ in range(rounds):
        for cluster, (count, total) in _sums(stored, dimensions, centroids, to_pivots(centroids, pivots)).items():
            centroids[cluster] = [x // count for x in total]
    of_centroids = to_pivots(centroids, pivots)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for piece in _pieces(batch):
                number, distance, _ = nearest(*_read(piece, dimensions), centroids, of_centroids)
                yield pd.DataFrame({"vec_id": piece["vec_id"].astype("Int64"), "cluster": number, "distance": distance})

    return staged(stored.mapInPandas(assign, "vec_id long, cluster int, distance long"), "assigned-vectors"), centroids
