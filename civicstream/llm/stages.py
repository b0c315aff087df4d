"""Stages of a corpus pipeline: functions of (spark, docs, data_dir).

All but ``encode`` return the rows they keep with the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstream.llm.decontamination import benchmark_matches
from civicstream.llm.exact_dedup import duplicate_groups
from civicstream.llm.labels import labelled_sample
from civicstream.llm.quality import SAMPLE_DOCUMENTS, fit_quality, score_quality
from civicstream.llm.sentencepieces import MODEL_FILE, encode_documents
from civicstream.llm.shared import materialise
from civicstream.llm.simhash import near_duplicate_groups
from civicstream.sources.landed import read_table


def _packed(docs: DataFrame, *columns: Column) -> DataFrame:
    """Each row as one column ``row``, so that no other column can clash with those of ``docs``."""
    return docs.select(F.struct("*").alias("row"), *columns)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality score is at least one half; all labels may teach the model.

    Null and empty texts are scored like any other.
    """
    model = fit_quality(labelled_sample(docs, read_table(spark, data_dir, "labels"), "quality", SAMPLE_DOCUMENTS))
    return score_quality(_packed(docs, F.col("doc_id"), F.col("text")), model).filter("quality_score >= 0.5").select("row.*")


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts, the one with the largest doc_id; null and empty texts are equal."""
    kept = duplicate_groups(docs).filter("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_text"))
    kept = materialise(kept, "kept")
    digest = F.sha2(F.encode(F.coalesce("text", F.lit("")), "UTF-8"), 256)
    found = _packed(docs, F.col("doc_id"), digest.alias("digest")).join(kept, F.expr("doc_id <=> kept_id AND digest = kept_text"), "left_semi")
    # A row that is there more than once, id and text alike, passes the join each time.
    repeated = found.groupBy("doc_id", "digest").count().filter("count > 1").select(F.col("doc_id").alias("id"), F.col("digest").alias("of"))
    repeated = materialise(repeated, "repeated")
    if not repeated.isEmpty():
        same = F.expr("doc_id <=> id AND digest = of")
        found = found.join(repeated, same, "left_anti").unionByName(found.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "digest"]))
    return found.select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id; documents without an id stay."""
    groups = near_duplicate_groups(docs)
    gone = groups.filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(materialise(gone, "gone"), "doc_id", "left_anti").select(docs.columns)


def keep_clean_of_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any item of the benchmark. Those without an id stay, whatever they hold."""
    found = benchmark_matches(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(materialise(found, "contaminated"), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text decoded from them."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), with_decoded=False)
