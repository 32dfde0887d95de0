"""Classifiers: held-out accuracy on exported tables, and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from tickvault.llm import languages, quality, queries


def test_language_of_unseen_documents(spark, tiny):
    found = queries.document_languages(spark, tiny)
    truth = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "lang")
    unseen = found.join(truth, "doc_id").where("held_out AND lang IS NOT NULL")
    assert unseen.where("lang = lang_pred").count() >= 0.95 * unseen.count() > 0
    assert found.where("score < 0 OR score > 1").isEmpty()


def test_languages_of_odd_texts(documents, no_documents):
    profiles = languages.learn_profiles(documents)
    assert profiles.languages == ["en"]
    rows = documents.select("text", languages.identified(profiles, F.col("text")).alias("f")).collect()
    assert all((r.f.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) for r in rows)
    assert languages.learn_profiles(no_documents).identify("text") == ("und", 0.0)


def test_quality_of_unseen_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    unseen = queries.document_quality(spark, folder).join(labels, "doc_id").where("held_out AND quality IS NOT NULL")
    assert unseen.where("predicted = quality").count() >= 0.9 * unseen.count() > 0


def test_quality_of_odd_texts(spark, documents, no_documents):
    labels = spark.createDataFrame([(k, k % 2) for k in range(12)] + [(None, 1), (4, None), (1, 1)], "doc_id long, quality int")
    model = quality.learn_quality(documents, labels)
    scores = [r[0] for r in documents.select(quality.quality_score(model, F.col("text"))).collect()]
    assert len(scores) == documents.count() and all(0 <= s <= 1 for s in scores)
    assert quality.learn_quality(no_documents, labels).scores(np.zeros((1, quality.N_STATISTICS))).tolist() == [0.5]


def test_trees_learn_an_interaction():
    rows = np.random.default_rng(3).random((3000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.3)).astype(float)
    model = quality.BoostedTrees(rows[:2000], labels[:2000])
    assert ((model.scores(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.95
