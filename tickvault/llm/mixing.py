"""Mixing sources to target weights by capped water-filling.

Every source wants its weight's share of the mix, but none may be repeated more than
``max_epochs`` times.  Sources whose share is larger stop there, and what they can't
give is shared among the others in proportion to their weights, until no source is
above its limit.

A target is met by repeating a source as a whole and adding a part of its documents
once more.  That part is drawn by a seeded hash, long documents first: each size
class takes the same share of its words and makes up for what the longer ones took
too much or too little.  So the draw is fair to every length and still ends within
about one short document of the target.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.ordering import key_of, running_total
from tickvault.llm.staging import staged
from tickvault.operators.sizing import checked_broadcast


def word_count(text: str) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def water_filled(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """``sources`` (``size``, ``weight``) with ``target``: shares of ``total`` in
    proportion to weight, at most ``max_epochs`` times the size.

    Each step clamps the sources that the common level lifts above their limit and
    raises the level for the rest.  If all are clamped, the mix stays below ``total``.
    """
    limit = F.col("size") * F.lit(float(max_epochs))
    level, clamped = 0, None
    while True:
        full = limit <= F.lit(float(level)) * F.col("weight")
        given, open_weight, now = sources.agg(
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0)), F.count(F.when(full, 1))
        ).first()
        if not open_weight or now == clamped:
            return sources.withColumn("target", F.when(full, limit).otherwise(F.lit(float(level)) * F.col("weight")))
        level, clamped = (total - given) / float(open_weight), now


def mixing_plan(
    docs: DataFrame,
    weights: DataFrame,
    max_epochs: float = 3,
    total: float | None = None,
    seed: int = 1,
    source_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """How often to take the documents of each source, for :func:`repeated`.

    ``weights`` has the source column and a positive ``weight``; a source without a
    row is left out of the mix.  ``total`` is the wanted number of words, by default
    that of ``docs``.  The plan has a row per source and size class: ``source_size``,
    ``target``, ``whole`` repetitions of all documents, and ``last_draw``, up to which
    documents come once more.
    """
    drawn = staged(_drawn(docs, seed, source_column, id_column, text_column).select("source_key", "size_class", "size", "draw"), "drawn-documents")
    classes = staged(drawn.groupBy("source_key", "size_class").agg(F.sum("size").alias("class_size")), "class-sizes")
    sizes = classes.groupBy("source_key").agg(F.sum("class_size").alias("size"))
    sources = staged(sizes.join(weights.select(key_of(source_column).alias("source_key"), "weight"), "source_key"), "source-sizes")
    if total is None:
        total = classes.agg(F.coalesce(F.sum("class_size"), F.lit(0))).first()[0]
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    state = staged(
        water_filled(sources, total, max_epochs)
        .withColumnRenamed("size", "source_size")
        .withColumn("whole", whole)
        # Words still to draw, and words of the classes still to draw them from.
        .withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("rest", F.col("source_size")),
        "source-targets",
    )
    placed = staged(running_total(drawn, ["source_key", "size_class"], ["draw", "size"], "size"), "ordered-draws")
    n_sources = sources.count()
    plan, kept = None, ["source_key", "source_size", "target", "whole"]
    for size_class in range(classes.agg(F.coalesce(F.max("size_class"), F.lit(-1))).first()[0], -1, -1):
        own = classes.where(F.col("size_class") == size_class).select("source_key", "class_size")
        shares = state.join(own, "source_key").select("source_key", F.expr("missing * class_size / greatest(rest, 1)").alias("share"))
        shares = checked_broadcast(shares, n_sources)  # so that a large source is not gathered in one task
        taken = (
            placed.where(F.col("size_class") == size_class)
            .join(shares, "source_key")
            .where("before + size / 2 < share")
            .groupBy("source_key")
            .agg(F.sum("size").alias("taken"), F.max("draw").alias("last_draw"))
        )
        state = staged(
            state.join(own, "source_key", "left").join(taken, "source_key", "left"), "source-draws"
        )
        chosen = state.where("class_size IS NOT NULL").select(*kept, F.lit(size_class).alias("size_class"), "last_draw")
        plan = chosen if plan is None else plan.union(chosen)
        state = state.select(
            *kept, F.expr("missing - coalesce(taken, 0)").alias("missing"), F.expr("rest - coalesce(class_size, 0)").alias("rest")
        )
    if plan is None:
        plan = state.select(*kept, F.lit(0).alias("size_class"), F.lit(None).cast("long").alias("last_draw"))
    return staged(plan, "mixing-plan")


def _drawn(docs: DataFrame, seed: int, source_column: str, id_column: str, text_column: str) -> DataFrame:
    """``docs`` with their size, size class (a new one at every eightfold length) and
    seeded draw."""
    sized = docs.withColumns(
        {"source_key": key_of(source_column), "size": word_count(text_column), "draw": F.xxhash64(F.lit(seed), id_column, text_column)}
    )
    return sized.withColumn("size_class", F.floor(F.log2(F.col("size") + 1) / 3).cast("int"))


def planned(docs: DataFrame, plan: DataFrame, seed: int = 1, source_column: str = "source", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``document`` (a struct of all columns of ``docs``) with ``size``, its source's
    ``source_size`` and ``target``, and ``repeats``: how often the mix takes it.

    ``seed`` and columns are those of the plan.  Null and blank texts have size 0 and
    null is a source like any other.
    """
    whole_row = docs.select(F.struct(*docs.columns).alias("document"))
    whole_row = whole_row.select("document", *[F.col(f"document.{c}").alias(c) for c in dict.fromkeys([source_column, id_column, text_column])])
    again = F.coalesce((F.col("draw") <= F.col("last_draw")).cast("int"), F.lit(0))
    return (
        _drawn(whole_row, seed, source_column, id_column, text_column)
        .select("document", "source_key", "size", "size_class", "draw")
        .join(plan, ["source_key", "size_class"])
        .select("document", "size", "source_size", "target", (F.col("whole") + again).alias("repeats"))
    )


def repeated(documents: DataFrame) -> DataFrame:
    """The mix itself: each document of :func:`planned` as often as it is taken, with
    the columns it came with."""
    times = F.explode(F.expr("array_repeat(0, repeats)"))
    return documents.select("document", times.alias("copy")).select("document.*")


def repeating_weights(docs: DataFrame, cycle: int = 3, source_column: str = "source") -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating, for the sources in order of code point,
    null last."""
    sources = staged(docs.select(source_column).distinct(), "sources")
    ranked = sources.select(source_column, F.lit("").alias("all"), F.col(source_column).isNull().alias("last"), key_of(source_column).alias("key"), F.lit(1).alias("one"))
    place = running_total(ranked, ["all"], ["last", "key"], "one")
    return place.select(source_column, (F.col("before") % cycle + 1).cast("int").alias("weight"))
