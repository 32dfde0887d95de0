"""Best-two-fit packing of documents into fixed-size training sequences.

A piece's place depends on nothing but its length, so the plan is made from the
histogram of lengths: at most ``capacity`` numbers, however many documents there
are.  A sequence is filled greedily with the longest pieces that still fit; then
its smallest piece gives way to two unpacked ones that fit the widened gap more
tightly.  The same filling is repeated as often as the histogram allows.  Spark
then hands every piece its rank among pieces of its length, and rank and plan
give sequence and offset.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.llm.staging import small_batches, staged
from tickvault.llm.tokens import word_encoder

RANKED_TOGETHER = 1000
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def fill_one(free: np.ndarray) -> Counter:
    """Lengths of one sequence, chosen from ``free[length]`` unpacked pieces."""
    left, gap, taken = free.copy(), len(free) - 1, Counter()
    lengths = np.arange(len(free))

    def longest_within():
        return np.maximum.accumulate(np.where(left > 0, lengths, 0))

    while best := int(longest_within()[gap]):
        n = min(int(left[best]), gap // best)
        taken[best] += n
        left[best] -= n
        gap -= n * best
    while gap:
        smallest = min(taken)
        room, within = gap + smallest, longest_within()
        first = np.flatnonzero(left[: room + 1])
        second = within[room - first]
        alone = (second == first) & (left[first] < 2)
        second[alone] = within[first[alone] - 1]
        sums = np.where(second > 0, first + second, 0)
        if not len(sums) or sums.max() <= smallest:
            break
        pair = int(sums.argmax())
        taken = taken - Counter([smallest]) + Counter([int(first[pair]), int(second[pair])])
        left[smallest] += 1
        left[first[pair]] -= 1
        left[second[pair]] -= 1
        gap = room - int(sums[pair])
    return taken


def plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where pieces go: for each length, runs of ranks that share a filling.

    The piece of rank ``r`` in a run from ``rank`` on lies in sequence
    ``sequence + (r - rank) // each`` at ``offset + (r - rank) % each * length``.
    """
    free = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        free[length] = n
    given, sequence, runs = np.zeros_like(free), 0, []
    while free.any():
        taken = fill_one(free)
        copies, offset = min(int(free[length]) // n for length, n in taken.items()), 0
        for length, n in sorted(taken.items(), reverse=True):
            runs.append((length, int(given[length]), n, sequence, offset))
            given[length] += n * copies
            free[length] -= n * copies
            offset += n * length
        sequence += copies
    return pd.DataFrame(runs, columns=["length", "rank", "each", "sequence", "offset"]).sort_values(["length", "rank"])


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Whole texts as token ids closed by ``end_id``; only documents over
    ``capacity`` are cut.  A null text is empty and has the end id alone."""
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_encoder(tokenizer).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = encode(text) + end
                for k, a in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[a : a + 4 * capacity]
                    rows.append((doc_id, k, a // 4, len(part) // 4, part))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(encode, PIECE_SCHEMA)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.

    ``pieces`` is a stored table with ``doc_id``, ``piece`` and ``length`` from 1
    to ``capacity``; its other columns are kept.  Pieces of a common length are
    ranked in several groups, so no task holds them all.
    """
    counts = {int(n): int(c) for n, c in pieces.groupBy("length").count().collect()}
    if not counts:
        return pieces.selectExpr("*", "0L AS sequence_id", "0L AS offset")
    runs = plan(counts, capacity)
    groups = F.array(*[F.lit(1 + counts.get(n, 0) // RANKED_TOGETHER) for n in range(capacity + 1)])
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.get(groups, F.col("length").cast("int"))).alias("rank_group")
    dealt = pieces.select("*", group)
    before = Window.partitionBy("length").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        dealt.groupBy("length", "rank_group")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("length", "rank_group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    )
    within = Window.partitionBy("length", "rank_group").orderBy("doc_id", "piece")
    ranked = (
        dealt.withColumn("rank", F.row_number().over(within) - 1)
        .join(bases, ["length", "rank_group"])
        .withColumn("rank", (F.col("rank") + F.col("base")).cast("long"))
        .drop("rank_group", "base")
    )
    keys = (runs["length"].to_numpy() << 48) + runs["rank"].to_numpy()
    each, sequence, offset, rank = (runs[c].to_numpy() for c in ("each", "sequence", "offset", "rank"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length, own = batch["length"].to_numpy(), batch["rank"].to_numpy()
            run = np.searchsorted(keys, (length << 48) + own, "right") - 1
            step = own - rank[run]
            yield batch.drop(columns="rank").assign(
                sequence_id=sequence[run] + step // each[run], offset=offset[run] + step % each[run] * length
            )

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.drop("rank").schema.fields)
    return ranked.mapInPandas(place, f"{kept}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id``, ``piece``, ``start`` (ids of the document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``sequence_id`` and ``offset``.
    """
    with small_batches(docs.sparkSession):
        pieces = staged(token_pieces(docs, tokenizer, end_id, capacity), "token-pieces")
    return pack(pieces, capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``n_tokens``, ``ids``
    and the ids of their documents in order.  A sequence has a bounded length, so
    gathering its pieces is bounded as well."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.expr("aggregate(parts, 0L, (n, p) -> n + p.length)").alias("n_tokens"),
            F.expr("aggregate(parts, X'', (b, p) -> b || p.ids)").alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
        )
    )
