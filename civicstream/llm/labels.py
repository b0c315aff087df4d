"""Labelled documents for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Most labels that every task gets; an id and its label take some 16 bytes.
BROADCAST_LABELS = 5_000_000


def remainder(divisor: int, column: str = "doc_id"):
    """The id's CRC-32, taken of its decimal text, modulo ``divisor``: a split that stays the same for a document."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % divisor


def clean_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id, label`` of every id that has one value of ``label``, 0 or 1; ids with a null label or with both are left out."""
    clean = labels.filter("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min(label).alias("label"), F.max(label).alias("other"))
    return clean.filter("label = other AND label IN (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))


def _texts(docs: DataFrame) -> DataFrame:
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), lang.cast("string").alias("lang"))


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """All documents with a clean ``label``: ``doc_id, text, lang, n_bytes, label``.

    The texts are shuffled only if there are too many labels to send to every task.
    """
    clean = clean_labels(labels, label)
    few = clean.count() <= BROADCAST_LABELS
    return _texts(docs).withColumn("n_bytes", F.octet_length("text")).join(F.broadcast(clean) if few else clean, "doc_id")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Up to ``most`` documents for either value of ``label``: ``text, lang, label``.

    The ids with the smallest hashes are taken, so the sample is the same each
    time and its size is bounded whatever the number of labels.
    """
    clean = clean_labels(labels, label).withColumn("order", F.xxhash64("doc_id"))
    picked = clean.filter("label = 1").orderBy("order", "doc_id").limit(most).unionByName(clean.filter("label = 0").orderBy("order", "doc_id").limit(most))
    return _texts(docs).join(F.broadcast(picked.drop("order")), "doc_id").select("text", "lang", "label")
