"""From raw documents to packed training sequences.

``STAGES`` names the steps in order.  Each takes a session, the documents its
predecessor kept and the folder of exported tables, and returns the documents it
keeps with their columns unchanged; the last one returns training sequences.
Every stage's result is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm import contamination, exact_copies, languages, near_copies, packing
from tickvault.llm.staging import for_workers, staged
from tickvault.llm.tokens import tokenizer_path
from tickvault.sources.tables import table_path


def _without(docs: DataFrame, dropped: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is among those that ``dropped`` finds.

    Where ids repeat or several are null, rows are numbered for the search, so that each
    is judged by its own text."""
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        found = dropped(docs).select("doc_id").distinct()
        return docs.join(found, "doc_id", "left_anti").select(docs.columns)
    row = "__row_number"
    numbered = staged(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    found = dropped(numbered.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row)).distinct()
    return numbered.join(found, row, "left_anti").select(docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language: null texts and texts without a letter.

    Profiles come from the rows with a language; without any such row there is
    nothing to compare with, and all documents stay.
    """
    profiles = languages.learn_profiles(for_workers(docs))
    if not profiles.languages:
        return docs
    return docs.where(languages.identified(profiles, F.col("text"))["lang_pred"] != languages.UNKNOWN)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of exact copies."""
    return exact_copies.without_copies(for_workers(docs))


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word runs."""
    return _without(for_workers(docs), lambda rows: near_copies.near_copies(rows).where("NOT kept"))


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the ``benchmark`` table."""
    items = spark.read.parquet(table_path(folder, "benchmark"))
    return _without(docs, lambda rows: contamination.contaminated(rows, items))


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of at most 2048 tokens."""
    return packing.sequences(packing.pack_documents(for_workers(docs), tokenizer_path("word_bpe_49k.json")))


STAGES = [
    ("language identification", known_languages),
    ("exact deduplication", distinct_texts),
    ("near deduplication", distinct_contents),
    ("benchmark decontamination", unseen_benchmarks),
    ("sequence packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
