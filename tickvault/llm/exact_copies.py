"""Exact copies, found by counting quotient filters and byte verification.

Every text has a 64-bit fingerprint.  Its upper part (the quotient) names a slot of a
filter; only the lower part (the remainder) is stored, in the order of the slots, so the
place of a remainder gives back its quotient.  Each task builds filters of its own rows;
filters merge without loss by their sorted remainders, adding the counts of equal ones.
Only fingerprints that occur more than once can belong to copies; their texts are then
compared byte by byte.

Texts are equal when they are identical after each run of ASCII white space has
become one space.  Null counts as the empty text, and empty texts are copies of
each other.  Rows that share an id are counted like any others.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.staging import staged

ROWS_PER_SLICE = 250_000
FILTER_SCHEMA = "slice long, entries long, marks binary, remainders binary, repeats binary"
REPEAT = np.dtype([("entry", "<u4"), ("count", "<u8")])


def normalised(text: str) -> Column:
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), "[ \\t-\\r]+", " ")


def merge_sorted(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints in ascending order with their summed counts."""
    order = np.argsort(fingerprints, kind="stable")
    fingerprints, counts = fingerprints[order], counts[order]
    first = np.flatnonzero(np.r_[True, fingerprints[1:] != fingerprints[:-1]]) if len(order) else order
    return fingerprints[first], np.add.reduceat(counts, first) if len(first) else counts


class QuotientFilter(NamedTuple):
    """Fingerprints of one slice, which is named by their first ``slice_bits`` bits.

    ``marks`` has a set bit for every slot, followed by an unset one for each of its
    entries.  ``remainders`` has the entries' lower bits, without gaps.  There are about
    as many slots as entries, so an entry takes two bits more than its remainder.
    ``repeats`` has the counts above one.
    """

    slice: int
    entries: int
    marks: bytes
    remainders: bytes
    repeats: bytes

    @staticmethod
    def widths(entries: int, slice_bits: int) -> tuple[int, int]:
        """Bits of a quotient and of a remainder."""
        quotient = max(1, entries.bit_length() - 1)
        return quotient, 64 - slice_bits - quotient

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray, slice_bits: int) -> "QuotientFilter":
        """A filter of distinct fingerprints of one slice in ascending order."""
        quotient_bits, width = cls.widths(len(fingerprints), slice_bits)
        slots = np.arange(1 << quotient_bits)
        quotients = (fingerprints >> np.uint64(width)) & np.uint64(len(slots) - 1)
        marks = np.zeros(len(slots) + len(fingerprints), np.uint8)
        marks[slots + np.searchsorted(quotients, slots.astype(np.uint64))] = 1
        bits = np.unpackbits(fingerprints.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)[:, 64 - width :]
        again = np.flatnonzero(counts > 1)
        repeats = np.zeros(len(again), REPEAT)
        repeats["entry"], repeats["count"] = again, counts[again]
        first = int(fingerprints[0]) >> (64 - slice_bits)
        return cls(first, len(fingerprints), np.packbits(marks).tobytes(), np.packbits(bits).tobytes(), repeats.tobytes())

    def read(self, slice_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """The fingerprints in ascending order, and their counts."""
        quotient_bits, width = self.widths(self.entries, slice_bits)
        marks = np.unpackbits(np.frombuffer(self.marks, np.uint8), count=(1 << quotient_bits) + self.entries)
        quotients = (np.cumsum(marks)[marks == 0] - 1).astype(np.uint64)
        bits = np.zeros((self.entries, 64), np.uint8)
        bits[:, 64 - width :] = np.unpackbits(np.frombuffer(self.remainders, np.uint8), count=self.entries * width).reshape(-1, width)
        remainders = np.packbits(bits, axis=1).view(">u8").ravel().astype(np.uint64)
        counts, repeats = np.ones(self.entries, np.int64), np.frombuffer(self.repeats, REPEAT)
        counts[repeats["entry"]] = repeats["count"]
        upper = np.uint64(self.slice << (64 - slice_bits) if slice_bits else 0)
        return upper | (quotients << np.uint64(width)) | remainders, counts


def filters_of(fingerprints: np.ndarray, slice_bits: int) -> Iterator[QuotientFilter]:
    """Filters of any fingerprints, one for each slice that has some."""
    keys, counts = merge_sorted(fingerprints, np.ones(len(fingerprints), np.int64))
    slices = keys >> np.uint64(64 - slice_bits) if slice_bits else np.zeros(len(keys), np.uint64)
    cuts = np.flatnonzero(np.r_[True, slices[1:] != slices[:-1], True]) if len(keys) else []
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield QuotientFilter.of(keys[a:b], counts[a:b], slice_bits)


def merged(filters: list[QuotientFilter], slice_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and counts of all filters of one slice together."""
    keys, counts = zip(*(own.read(slice_bits) for own in filters))
    return merge_sorted(np.concatenate(keys), np.concatenate(counts))


def repeated_fingerprints(fingerprints: DataFrame, rows: int) -> DataFrame:
    """Values of the one long column that occur in more than one row."""
    slice_bits = (rows // ROWS_PER_SLICE).bit_length()

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = [batch.iloc[:, 0].to_numpy(np.int64).view(np.uint64) for batch in batches]
        if own:
            yield pd.DataFrame(filters_of(np.concatenate(own), slice_bits), columns=QuotientFilter._fields)

    def merge(batch: pd.DataFrame) -> pd.DataFrame:
        stored = batch[list(QuotientFilter._fields)].itertuples(index=False, name=None)
        keys, counts = merged([QuotientFilter(*row) for row in stored], slice_bits)
        return pd.DataFrame({"fingerprint": keys[counts > 1].view(np.int64)})

    return fingerprints.mapInPandas(build, FILTER_SCHEMA).groupBy("slice").applyInPandas(merge, "fingerprint long")


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (the smallest id among
    equal texts), ``group_size``, ``kept`` and ``text_sha256`` of the normalised
    text.  An empty table gives an empty result."""
    texts = docs.select(F.col(id_column).alias("doc_id"), normalised(text_column).alias("body"))
    marked = staged(
        texts.select("doc_id", F.xxhash64("body").alias("fingerprint"), F.sha2("body", 256).alias("text_sha256")),
        "text-fingerprints",
    )
    repeated = staged(repeated_fingerprints(marked.select("fingerprint"), marked.count()), "repeated-fingerprints")
    groups = (
        texts.withColumn("fingerprint", F.xxhash64("body"))
        .join(repeated, "fingerprint", "left_semi")
        .groupBy("body")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    return marked.join(staged(groups, "copy-groups"), "text_sha256", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("doc_id"), F.col("keep_id").isNull()).alias("kept"),
        "text_sha256",
    )


def without_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept.

    Rows that repeat both id and text leave one; where an id stands on several texts,
    each text is judged on its own.  A row with a null id always
    stays, since no decision can name it.
    """
    found = staged(exact_copies(docs, id_column, text_column).withColumnRenamed("doc_id", id_column), "exact-copies")
    repeated = staged(found.groupBy(id_column).count().where(f"count > 1 AND {id_column} IS NOT NULL").select(id_column), "repeated-ids")
    rest = docs.join(found.where("NOT kept").select(id_column).distinct(), id_column, "left_anti")
    if repeated.isEmpty():
        return rest.select(docs.columns)
    digest = "__text_digest"
    kept = found.where("kept").select(id_column, F.col("text_sha256").alias(digest)).distinct()
    again = docs.join(repeated, id_column, "left_semi").withColumn(digest, F.sha2(normalised(text_column), 256))
    once = again.join(kept, [id_column, digest], "left_semi").dropDuplicates([id_column, digest]).select(docs.columns)
    return rest.join(repeated, id_column, "left_anti").select(docs.columns).union(once)
