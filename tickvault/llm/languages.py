"""Language identification by rank-order profiles.

A profile lists the most frequent letter n-grams (one to three letters, word
bounds included) of a language.  A text is ranked the same way, and the language
whose profile has the least out-of-place distance wins: the sum, over the text's
n-grams, of how far their rank is from the rank in the profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.llm.tokens import release_encoders

PROFILE_SIZE = 400
COUNTED_TOGETHER = 256  # texts whose n-grams a task holds before it adds them up
UNKNOWN = "und"
_SYMBOL_BITS = 10
_BOUND = 1  # symbol of a word bound; 0 stands for no letter at all


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """Symbol of each code point: letters fold to lower case and share 1022
    symbols, all else is a word bound."""
    table = np.full(0x110000, _BOUND, np.uint32)
    for code in range(0x30000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = 2 + ord(lower[0]) % ((1 << _SYMBOL_BITS) - 2)
    return table


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the distinct n-grams of a whole text, and their counts."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), "<u4")
    symbols = np.r_[np.uint32(_BOUND), _symbols()[codes], np.uint32(_BOUND)]
    symbols = symbols[np.r_[True, (symbols[1:] != _BOUND) | (symbols[:-1] != _BOUND)]]
    if len(symbols) < 3:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    pairs = (symbols[:-1] << _SYMBOL_BITS) | symbols[1:]
    triples = (pairs[:-1] << _SYMBOL_BITS) | symbols[2:]
    codes = np.concatenate([symbols[symbols != _BOUND], pairs, triples])
    codes.sort()
    first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
    return codes[first], np.diff(np.r_[first, len(codes)])


def ranked(codes: np.ndarray, counts: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent n-grams, most frequent first; ties by code."""
    if len(codes) > size:
        frequent = counts >= np.partition(counts, -size)[-size]
        codes, counts = codes[frequent], counts[frequent]
    return codes[np.lexsort((codes, -counts))][:size]


class Profiles:
    """Ranked n-grams of each language."""

    def __init__(self, by_language: dict[str, np.ndarray]):
        self.languages = sorted(by_language)
        self.codes = np.unique(np.concatenate([by_language[k] for k in self.languages] or [np.zeros(0, np.uint32)]))
        self.ranks = np.full((len(self.codes) + 1, len(self.languages)), PROFILE_SIZE, np.int64)
        for k, language in enumerate(self.languages):
            own = by_language[language]
            self.ranks[np.searchsorted(self.codes, own), k] = np.arange(len(own))

    def distances(self, text: str | None) -> np.ndarray | None:
        """Out-of-place distance to each language as a share of the largest
        possible one; None when the text has no letter."""
        own = ranked(*ngrams(text))
        if not len(own) or not self.languages:
            return None
        at = np.searchsorted(self.codes, own)
        at[(at == len(self.codes)) | (self.codes[np.minimum(at, len(self.codes) - 1)] != own)] = len(self.codes)
        ranks, places = self.ranks[at], np.arange(len(own))[:, None]
        away = np.where(ranks == PROFILE_SIZE, PROFILE_SIZE, np.abs(ranks - places))
        return away.sum(axis=0) / (PROFILE_SIZE * len(own))

    def identify(self, text: str | None) -> tuple[str, float]:
        """Language and a score from 0 to 1: how much closer the text is to it
        than to the next language, 1 when there is no distance at all."""
        distances = self.distances(text)
        if distances is None:
            return UNKNOWN, 0.0
        best = int(distances.argmin())
        others = np.delete(distances, best)
        return self.languages[best], float(1 - distances[best] / others.min()) if len(others) and others.min() else 1.0


def learn_profiles(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> Profiles:
    """Profiles from every row of ``docs`` with a language.

    Tasks count n-grams of whole texts, Spark adds the counts up, and only the
    finished profiles (``PROFILE_SIZE`` n-grams per language) reach the driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release_encoders()
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                for a in range(0, len(texts), COUNTED_TOGETHER):
                    parts = [held.get(language, (np.zeros(0, np.uint32), np.zeros(0, np.int64)))]
                    parts += map(ngrams, texts.iloc[a : a + COUNTED_TOGETHER])
                    codes, counts = (np.concatenate(x) for x in zip(*parts))
                    codes, where = np.unique(codes, return_inverse=True)
                    held[language] = codes, np.bincount(where, counts, len(codes)).astype(np.int64)
        for language, (codes, counts) in held.items():
            yield pd.DataFrame({"lang": language, "code": codes.astype(np.int64), "n": counts})

    texts = docs.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text")).where("lang IS NOT NULL")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    top = (
        texts.mapInPandas(count, "lang string, code long, n long")
        .groupBy("lang", "code")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", place)
        .where(f"place <= {PROFILE_SIZE}")
        .orderBy("lang", "place")
        .toPandas()
    )
    return Profiles({language: own["code"].to_numpy().astype(np.uint32) for language, own in top.groupby("lang")})


def identified(profiles: Profiles, text: Column) -> Column:
    """Struct column ``lang_pred``, ``score`` of a whole text.  A null text or one
    without a letter is ``und`` with score 0."""

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.identify(t) for t in texts], columns=["lang_pred", "score"])

    return identify(text)
