"""A quality classifier: histogram gradient-boosted trees over text statistics.

Statistics of a whole text (letters, case, symbols, repetition, word and line
lengths) are binned once.  Trees grow on histograms of gradients per bin and are
flattened into arrays, so a batch of texts goes down all trees by plain array
indexing.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000
TREES, DEPTH, BINS, RATE, RIDGE, LEAST_WEIGHT = 120, 4, 32, 0.15, 1.0, 2.0
N_STATISTICS = 16
_SIGNS = np.array([c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,"])


def text_statistics(text: str | None) -> tuple[float, ...]:
    """Numbers that describe a whole text; an empty or null text gives zeros."""
    if not text:
        return (0.0,) * N_STATISTICS
    raw = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words, lines = raw.split(), raw.split(b"\n")
    upper, lower = counts[65:91].sum(), counts[97:123].sum()
    n, n_words = len(raw), max(1, len(words))
    return (
        float(np.log1p(n)),
        n / n_words,
        n_words / len(lines),
        float(np.log1p(max(map(len, words), default=0))),
        (upper + lower + counts[128:].sum()) / n,
        upper / max(1, upper + lower),
        counts[48:58].sum() / n,
        (counts[9:14].sum() + counts[32]) / n,
        counts[46] / n_words,
        counts[44] / n_words,
        counts[_SIGNS].sum() / n_words,
        counts[_SIGNS].max() / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        len(set(words)) / n_words,
        len(set(zip(words, words[1:]))) / n_words,
        len(set(lines)) / len(lines),
    )


class BoostedTrees:
    """Binary classifier over binned numbers.

    Every tree is a complete binary tree in three arrays: the feature and the
    last bin that goes left for each inner node, and a value for each leaf.
    """

    def __init__(self, rows: np.ndarray, labels: np.ndarray, trees: int = TREES):
        self.base = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        self.features = np.zeros((0, (1 << DEPTH) - 1), np.int64)
        self.bins, self.leaves = self.features.copy(), np.zeros((0, 1 << DEPTH))
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) if len(c) else c for c in rows.T]
        if labels.min(initial=1) == labels.max(initial=0):
            return  # one class or none: the base rate is all there is to learn
        binned, raw = self._binned(rows), np.full(len(rows), self.base)
        grown = []
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-raw))
            tree, leaf = self._grow(binned, chance - labels, chance * (1 - chance))
            grown.append(tree)
            raw += tree[2][leaf]
        self.features, self.bins, self.leaves = (np.stack(x) for x in zip(*grown))

    def _binned(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c) for e, c in zip(self.edges, rows.T)], axis=1)

    def _grow(self, binned: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[tuple, np.ndarray]:
        features, bins = np.zeros((1 << DEPTH) - 1, np.int64), np.full((1 << DEPTH) - 1, BINS)
        node = np.zeros(len(binned), np.int64)
        for depth in range(DEPTH):
            width, best = 1 << depth, None
            for f in range(binned.shape[1]):
                cell = node * BINS + binned[:, f]
                g = np.bincount(cell, slope, width * BINS).reshape(width, BINS).cumsum(axis=1)
                h = np.bincount(cell, curve, width * BINS).reshape(width, BINS).cumsum(axis=1)
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + RIDGE) + (g_all - g) ** 2 / (h_all - h + RIDGE) - g_all**2 / (h_all + RIDGE)
                gain[(h < LEAST_WEIGHT) | (h_all - h < LEAST_WEIGHT)] = 0
                cut = gain.argmax(axis=1)
                top = gain[np.arange(width), cut]
                if best is None:
                    best, of, at = top.copy(), np.full(width, f), cut
                better = top > best
                best[better], of[better], at[better] = top[better], f, cut[better]
            at = np.where(best > 1e-6, at, BINS)  # no useful cut: all go left
            features[width - 1 : 2 * width - 1], bins[width - 1 : 2 * width - 1] = of, at
            node = 2 * node + (binned[np.arange(len(node)), of[node]] > at[node])
        g, h = np.bincount(node, slope, 1 << DEPTH), np.bincount(node, curve, 1 << DEPTH)
        return (features, bins, -RATE * g / (h + RIDGE)), node

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row."""
        if not len(rows):
            return np.zeros(0)
        binned, each = self._binned(rows), np.arange(len(rows))
        raw = np.full(len(rows), self.base)
        for features, bins, leaves in zip(self.features, self.bins, self.leaves):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (binned[each, features[node]] > bins[node])
            raw += leaves[node - (1 << DEPTH) + 1]
        return 1 / (1 + np.exp(-raw))


def _statistics(texts: pd.Series) -> np.ndarray:
    return np.array([text_statistics(t) for t in texts], float).reshape(-1, N_STATISTICS)


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> BoostedTrees:
    """Fit on ``labels`` (``doc_id``, ``quality`` 0 or 1) of ``docs``.

    At most ``sample_rows`` labelled documents, chosen by a hash of the id, are
    used; only their statistics reach the driver.  Null labels are left out.
    """

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_statistics(texts)))

    chosen = (
        labels.select("doc_id", "quality")
        .where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(sample_rows)
    )
    known = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "quality", statistics("text").alias("statistics"))
        .toPandas()
        .sort_values(["doc_id", "quality"])
    )
    rows = np.array(known["statistics"].tolist(), float).reshape(-1, N_STATISTICS)
    return BoostedTrees(rows, known["quality"].to_numpy(float))


def quality_score(model: BoostedTrees, text: Column) -> Column:
    """Chance that a whole text is of good quality; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(_statistics(texts)))

    return score(text)
