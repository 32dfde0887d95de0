"""Benchmark items inside training documents, by minwise containment search.

Test items are short and documents long, so their similarity says little; what
counts is how much of an item a document contains.  Items are divided into classes by
size, and each class sets how many hashes of an item's sketch a candidate must hold:
one for the smallest, more for larger ones.  The sketch has that many shingle hashes
more than a document may lack, so every document that contains the item is a
candidate.  It takes the shingles that the fewest items have, then the smallest hashes,
so a phrase that many items open with makes no candidates.  Candidates are then
verified on the item's full set of shingles.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.staging import staged


def _words(text: str) -> Column:
    """Lower-case runs of letters and digits."""
    plain = F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), "[^\\p{L}\\p{N}]+", " ")
    return F.filter(F.split(F.trim(plain), " "), lambda w: w != "")


def _shingles(words: str, size: int, hashed: bool) -> Column:
    """Distinct runs of ``size`` words; fewer words make one run, none make none."""

    def run(first):
        parts = [F.get(F.col(words), first + k) for k in range(size)]
        return F.xxhash64(*parts) if hashed else F.concat_ws(" ", *parts)

    last = F.greatest(F.size(words) - size, F.lit(0))
    runs = F.array_distinct(F.transform(F.sequence(F.lit(0), last), run))
    return F.when(F.size(words) > 0, runs).otherwise(F.slice(runs, 1, 0))


def contaminated(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, containment: float = 0.8
) -> DataFrame:
    """Pairs of a document and a test item it contains.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Returns ``doc_id``, ``item_id``, ``n_shingles`` (of the item), ``n_shared`` and
    ``containment``, for every pair of at least ``containment``.  Case,
    punctuation and white space don't count.  Texts without words match nothing,
    and an item shorter than a shingle matches only a document of the same words.
    Rows that share an id count once per text.
    """
    known = (
        items.select("item_id", _words("text").alias("words"))
        .select("item_id", _shingles("words", shingle_words, False).alias("shingles"), _shingles("words", shingle_words, True).alias("hashes"))
        .where("size(shingles) > 0")
        .distinct()
        .withColumn("n_shingles", F.size("shingles"))
    )
    percent = round(containment * 100)
    may_lack = F.floor((100 - percent) * F.col("n_shingles") / 100).cast("int")
    size_class = F.floor(F.log2("n_shingles")).cast("int")
    known = staged(
        known.withColumn("item", F.xxhash64("item_id", "shingles"))
        .withColumn("needed", F.greatest(F.lit(1), size_class - 1))
        .withColumn("sketch_size", F.least("n_shingles", may_lack + F.col("needed"))),
        "benchmark-items",
    )
    hashes = known.select("item", "needed", "sketch_size", F.explode("hashes").alias("hash"))
    rarest = F.array_sort(F.collect_list(F.struct("count", "hash")))["hash"]
    sketches = staged(
        hashes.join(hashes.groupBy("hash").count(), "hash")
        .groupBy("item", "needed", "sketch_size")
        .agg(rarest.alias("hashes"))
        .select("item", "needed", F.explode(F.slice("hashes", F.lit(1), F.col("sketch_size"))).alias("hash")),
        "benchmark-sketches",
    )
    texts = docs.select("doc_id", F.col("text").alias("body")).withColumn("body", F.coalesce("body", F.lit("")))
    held = texts.select("doc_id", _words("body").alias("words")).select(
        "doc_id", F.explode(_shingles("words", shingle_words, True)).alias("hash")
    )
    candidates = staged(
        held.join(sketches, "hash")
        .groupBy("doc_id", "item", "needed")
        .agg(F.count(F.lit(1)).alias("held"))
        .where("held >= needed")
        .select("doc_id", "item"),
        "contamination-candidates",
    )
    suspects = candidates.groupBy("doc_id").agg(F.collect_set("item").alias("items"))
    shared = F.size(F.array_intersect("shingles", "own"))
    return (
        texts.join(suspects, texts.doc_id.eqNullSafe(suspects.doc_id))
        .select(texts.doc_id, "items", _words("body").alias("words"))
        .select("doc_id", "items", _shingles("words", shingle_words, False).alias("own"))
        .select("doc_id", "own", F.explode("items").alias("item"))
        .join(known.select("item", "item_id", "shingles", "n_shingles"), "item")
        .select("doc_id", "item_id", "n_shingles", shared.alias("n_shared"))
        .withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
        .where(F.col("n_shared") * 100 >= F.col("n_shingles") * percent)
        .distinct()
    )
