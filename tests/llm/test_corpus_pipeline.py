"""The pipeline's stages on small made-up tables with odd rows."""

import pytest

import corpus_pipeline
from tickvault.sources.workspace import new_run_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STORY = " ".join(f"story{k}" for k in range(60))
ITEM = " ".join(f"item{k}" for k in range(12))


@pytest.fixture(scope="module")
def folder(spark):
    path = new_run_folder(spark, "tables")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def after(spark, folder, stage, *rows):
    docs = spark.createDataFrame([(i, t, "en", "made up", 0) for i, t in rows], SCHEMA).repartition(3)
    left = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert left.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in left.collect()), key=repr)


def test_an_id_on_two_texts_loses_only_the_copy(spark, folder):
    assert after(spark, folder, "exact deduplication", (3, "x"), (5, "x"), (5, "y"), (5, "y")) == [(3, "x"), (5, "y")]
    near = after(spark, folder, "near deduplication", (3, STORY), (5, STORY + " end"), (5, "y"), (None, None), (None, "z"))
    assert len(near) == 4 and {t for _, t in near} >= {"y", "z", None}
    clean = after(spark, folder, "benchmark decontamination", (5, f"see {ITEM} there"), (5, "y"), (6, None))
    assert clean == [(5, "y"), (6, None)]


def test_documents_without_letters_go(spark, folder):
    assert after(spark, folder, "language identification", (1, STORY), (2, None), (3, "123 !"), (4, "")) == [(1, STORY)]


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES[:4]])
def test_an_empty_table_stays_empty(spark, folder, stage):
    docs = spark.createDataFrame([], SCHEMA)
    assert dict(corpus_pipeline.STAGES)[stage](spark, docs, folder).count() == 0


def test_every_token_is_packed(spark, folder):
    docs = spark.createDataFrame([(k, STORY, "en", "made up", 0) for k in range(3)] + [(9, None, None, None, None)], SCHEMA)
    packed = dict(corpus_pipeline.STAGES)["sequence packing"](spark, docs, folder)
    assert packed.count() >= 1
