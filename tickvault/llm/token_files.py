"""Token ids in bit-plane files.

A token dataset is a folder with two kinds of rows, written by Spark so that
any shared store works and a lost task leaves no half-written file:

* ``kind=block``: up to ``BLOCK_IDS`` ids of one shard.  The ids are transposed
  into planes (all lowest bytes, then all second bytes, ... or the same by bit)
  and each plane is compressed with zstandard.  ``first`` and ``n_ids`` are the
  chunk index: a reader finds an id's block without opening others.
* ``kind=document``: where a document's ids start in its shard, and how many.

Shards follow ascending document id, and so do the documents in a shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvault.llm.tokens import word_encoder

BLOCK_IDS = 1 << 16
ROW_SCHEMA = "kind string, shard int, doc_id long, first long, n_ids long, planes array<binary>"


def to_planes(ids: np.ndarray, by_bit: bool = False) -> list[bytes]:
    """Compressed planes of unsigned 32-bit ids, lowest first."""
    import zstandard

    parts = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if by_bit:
        parts = np.packbits(np.unpackbits(parts, axis=1, bitorder="little"), axis=0)
    pack = zstandard.ZstdCompressor(level=3).compress
    return [pack(np.ascontiguousarray(plane).tobytes()) for plane in parts.T]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    import zstandard

    unpack = zstandard.ZstdDecompressor().decompress
    parts = np.stack([np.frombuffer(unpack(plane), np.uint8) for plane in planes], axis=1)
    if len(planes) == 32:
        parts = np.packbits(np.unpackbits(parts, axis=0, count=n_ids), axis=1, bitorder="little")
    return np.ascontiguousarray(parts).view("<u4").ravel()


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int | None = None, by_bit: bool = False
) -> None:
    """Encode every whole text of ``docs`` (``doc_id``, ``text``) and write the
    ids to ``path``; ``end_id`` closes each document.

    A null text is empty.  Documents without ids keep their row.
    """
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, encode = TaskContext.get().partitionId(), word_encoder(tokenizer).encode
        held, n_held, first, block = [], 0, 0, 0

        def rows(kind, ids, firsts, counts, planes):
            return pd.DataFrame(
                {"kind": kind, "shard": shard, "doc_id": ids, "first": firsts, "n_ids": counts, "planes": planes}
            )

        def blocks(last: bool) -> Iterator[pd.DataFrame]:
            nonlocal held, n_held, block
            if n_held >= BLOCK_IDS or last and n_held:
                ids = np.frombuffer(b"".join(held), "<u4")
                for a in range(0, len(ids) if last else len(ids) - BLOCK_IDS + 1, BLOCK_IDS):
                    part = ids[a : a + BLOCK_IDS]
                    yield rows("block", [None], [block], [len(part)], [to_planes(part, by_bit)])
                    block += len(part)
                rest = ids[len(ids) // BLOCK_IDS * BLOCK_IDS :] if not last else ids[:0]
                held, n_held = [rest.tobytes()], len(rest)

        for batch in batches:
            firsts, counts = [], []
            for text in batch["text"]:
                ids = encode(text) + end
                firsts.append(first)
                counts.append(len(ids) // 4)
                held.append(ids)
                first, n_held = first + counts[-1], n_held + counts[-1]
                yield from blocks(False)
            yield rows("document", batch["doc_id"].astype("Int64"), firsts, counts, None)
        yield from blocks(True)

    (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInPandas(write, ROW_SCHEMA)
        .write.partitionBy("kind")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token dataset: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids`` checked out as ``ids_crc32``
    (unsigned, over little-endian 32-bit ids).

    Blocks are decoded one at a time, so memory does not grow with a shard or
    with the longest document.
    """
    table = spark.read.schema(ROW_SCHEMA).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (
        table.where("kind = 'block'")
        .groupBy("shard")
        .agg(F.sum("n_ids").alias("n"))
        .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    )

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, ids, base, open_doc = None, np.zeros(0, "<u4"), 0, None
        for batch in batches:
            done = []
            for kind, of, doc_id, first, n, planes in batch[
                ["kind", "shard", "doc_id", "first", "n_ids", "planes"]
            ].itertuples(index=False):
                if kind == "block":
                    ids, base, shard = from_planes(list(planes), int(n)), int(first), of
                    if open_doc:
                        doc, start, total, crc, left = open_doc
                        part = ids[:left]
                        open_doc = (doc, start, total, zlib.crc32(part.tobytes(), crc), left - len(part))
                else:
                    part = ids[int(first) - base : int(first) - base + int(n)] if n else ids[:0]
                    open_doc = (doc_id, int(first), int(n), zlib.crc32(part.tobytes()), int(n) - len(part))
                if open_doc and open_doc[4] == 0:
                    done.append((of, *open_doc[:4]))
                    open_doc = None
            yield pd.DataFrame(done, columns=["shard", "doc_id", "first", "n_tokens", "ids_crc32"]).astype(
                {"doc_id": "Int64"}
            )

    documents = (
        table.repartition("shard")
        .sortWithinPartitions("shard", "first", "kind", "n_ids")
        .mapInPandas(read, "shard int, doc_id long, first long, n_tokens long, ids_crc32 long")
    )
    return documents.join(F.broadcast(shards), "shard", "left").select(
        "doc_id", (F.coalesce("base", F.lit(0)) + F.col("first")).alias("start"), "n_tokens", "ids_crc32"
    )
