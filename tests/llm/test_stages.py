"""Pipeline stages on odd rows and clashing columns, and the whole pipeline."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from civicstream.llm import stages
from civicstream.sources.landed import read_table

#: Names that the stages and operators use themselves.
CLASHING = ["row", "digest", "kept_id", "kept_text", "text_sha256", "quality_score", "component_id", "item_id", "id", "of", "count", "kept"]


@pytest.fixture(scope="module")
def documents(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    item = read_table(spark, small_dir, "benchmark").first().text
    made_up = [(None, "No id."), (None, "No id."), (9001, None), (9002, ""), (9003, f"Before. {item} After."), (9003, f"Before. {item} After.")]
    docs = docs.select("doc_id", "text").unionByName(spark.createDataFrame(made_up, "doc_id long, text string"))
    return docs.withColumns({name: F.lit(f"own {name}") for name in CLASHING})


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_rows_stay_as_they_are(spark, small_dir, documents, name, stage):
    kept = stage(spark, documents, small_dir)
    assert kept.columns == documents.columns
    rows, before = kept.collect(), set(map(tuple, documents.collect()))
    assert 0 < len(rows) and set(map(tuple, rows)) <= before
    assert all(r[c] == f"own {c}" for r in rows for c in CLASHING)
    ids = [r.doc_id for r in rows]
    if name == "exact_copies":
        texts = [r.text or "" for r in rows]
        assert len(texts) == len(set(texts)) and set(texts) == {t[1] or "" for t in before}
        assert 9002 in ids and 9001 not in ids and ids.count(9003) == 1
    if name == "benchmark":
        assert 9003 not in ids and None in ids and 9001 in ids


def test_encoding(spark, small_dir, documents):
    rows = stages.encode(spark, documents, small_dir)
    assert rows.count() == documents.count() and "ids" in rows.columns


def test_pipeline(spark, small_dir):
    assert "TOKENIZER_DIR" in os.environ
    rows = corpus_pipeline.run(spark, small_dir).collect()
    documents = {r.doc_id for r in read_table(spark, small_dir, "documents").collect()}
    assert 0 < len(rows) == len({r.doc_id for r in rows}) and {r.doc_id for r in rows} < documents


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_no_rows(spark, small_dir, name, stage):
    assert stage(spark, spark.createDataFrame([], "doc_id long, text string"), small_dir).count() == 0
