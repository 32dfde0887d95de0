"""The operators applied to whole exported tables.

Each function takes a Spark session and a folder of exported tables and returns
one row per document, page, piece or match, for every row of its table.
Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm import (
    attribution,
    clustering,
    contamination,
    exact_copies,
    languages,
    manifest,
    mixing,
    near_copies,
    packing,
    pages,
    personal_data,
    quality,
    token_files,
)
from tickvault.llm.staging import for_workers
from tickvault.llm.tokens import tokenizer_path
from tickvault.sources.tables import table_path
from tickvault.sources.workspace import new_run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return for_workers(spark.read.parquet(table_path(folder, name)))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the copy that stays, its group's size and its digest."""
    return exact_copies.exact_copies(_table(spark, folder, "documents"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as bit-plane files and read every
    document back from them."""
    path = new_run_folder(spark, "token-files")
    documents = _table(spark, folder, "documents")
    token_files.write_token_files(documents, path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def document_line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, each document encoded once."""
    return attribution.section_tokens(_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their word pairs."""
    return near_copies.near_copies(_table(spark, folder, "documents"), shingle_words=2, similarity=0.8)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, with profiles learned from three quarters of
    them; ``held_out`` marks the rest."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    documents = _table(spark, folder, "documents").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    profiles = languages.learn_profiles(documents.where("NOT held_out"))
    found = languages.identified(profiles, F.col("text"))
    return documents.select("doc_id", "held_out", found.alias("found")).select("doc_id", "held_out", "found.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from labels of four fifths of them;
    ``held_out`` marks the rest."""

    def held_out(doc_id):
        return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))

    documents = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    score = quality.quality_score(quality.learn_quality(documents, labels), F.col("text"))
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return pages.main_texts(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain at least 80% of a benchmark item's five-word runs."""
    return contamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the strict spans,
    and all spans as ``kind:start:end``."""

    def listed(spans: str):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return personal_data.personal_data(_table(spark, folder, "documents")).select(
        "doc_id", *map(count, personal_data.KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector, with the inertia and a digest of its centroid."""
    assigned, centroids = clustering.clustered(_table(spark, folder, "embeddings"))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    named = spark.createDataFrame(list(enumerate(digests)), "cluster int, centroid_sha256 string")
    inertias = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = assigned.agg(F.sum("distance").alias("inertia"))
    of_cluster = F.broadcast(inertias.join(named, "cluster").crossJoin(total))  # one row per centroid
    return assigned.join(of_cluster, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    documents = _table(spark, folder, "documents").select("doc_id", "source", "text")
    plan = mixing.mixing_plan(documents, mixing.repeating_weights(documents))
    return mixing.planned(documents, plan).select(
        "document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken")
    )


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle manifest of all documents.  A third of them is checked with altered
    text, which must fail unless the text has no capital letter to lose."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    values = ["doc_id", "source", "lang", "n_chars"]
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    altered = F.when(tampered, manifest.leaf_digest(*values, F.translate("text", capitals, capitals.lower())))
    rows = manifest.manifest(
        _table(spark, folder, "documents"), manifest.leaf_digest(*values, "text"), carried={"altered": altered}
    ).withColumn("found", F.coalesce("altered", "leaf"))
    return rows.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(manifest.siblings("path"), 256).alias("proof_sha256"),
        manifest.folded("found", "path").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
