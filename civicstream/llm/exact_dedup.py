"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of fixed size. Sorting the distinct blocks gives
each an integer name; sorting the distinct pairs of adjacent names gives each
pair a name, and so on until every text has one. Equal texts get equal names
and different texts never do: no name rests on a hash alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstream.llm.shared import materialise
from civicstream.sources.landed import read_table

#: Most documents have several blocks.
BLOCK_BYTES = 1_024


def _blocks(text: Column) -> Column:
    """The UTF-8 bytes of a text in blocks; an empty text is one empty block."""
    data = F.encode(text, "UTF-8")
    last = F.greatest(F.ceil(F.octet_length(data) / BLOCK_BYTES) - 1, F.lit(0)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(data, i * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)))


def _names(distinct: DataFrame, columns: list[str]) -> DataFrame:
    """A number for each row of ``distinct``, rising in the order of ``columns``."""
    return materialise(distinct.repartitionByRange(*columns).sortWithinPartitions(*columns).withColumn("name", F.monotonically_increasing_id()), "names")


def _block_names(docs: DataFrame) -> DataFrame:
    """``digest, name`` of every distinct block.

    Distinct blocks are compared byte by byte. Later steps look names up by
    digest, so two different blocks with one digest would stop the job rather
    than make different texts equal.
    """
    blocks = docs.select(F.explode(_blocks(F.coalesce(F.col("text"), F.lit("")))).alias("block"))
    distinct = blocks.select(F.sha2("block", 256).alias("digest"), "block").distinct()
    counted = distinct.groupBy("digest").agg(F.count("*").alias("n"))
    message = F.lit("two different blocks share a digest")
    return _names(counted.filter(F.when(F.col("n") > 1, F.raise_error(message).cast("boolean")).otherwise(True)).select("digest"), ["digest"])


def text_identities(docs: DataFrame) -> DataFrame:
    """Each row's ``row_id, doc_id, text_sha256`` and its text's identity ``blocks, name``; a null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row_id"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.sha2(F.encode(text, "UTF-8"), 256).alias("text_sha256"),
        F.transform(_blocks(text), lambda b: F.sha2(b, 256)).alias("digests"),
    )
    rows = materialise(rows, "rows")
    level = rows.select("row_id", F.size("digests").alias("left"), F.posexplode("digests").alias("at", "digest"))
    level = materialise(level.join(_block_names(docs), "digest").select("row_id", "left", "at", "name"), "level")
    done = [level.filter("left = 1").select("row_id", "name")]
    level = level.filter("left > 1")
    while not level.isEmpty():
        half = F.floor(F.col("at") / 2).alias("at")
        side = lambda i: F.max(F.when(F.col("at") % 2 == i, F.col("name")))
        pairs = level.groupBy("row_id", F.ceil(F.col("left") / 2).alias("left"), half).agg(F.coalesce(side(0), F.lit(-1)).alias("a"), F.coalesce(side(1), F.lit(-1)).alias("b"))
        pairs = materialise(pairs, "pairs")
        level = materialise(pairs.join(_names(pairs.select("a", "b").distinct(), ["a", "b"]), ["a", "b"]).select("row_id", "left", "at", "name"), "level")
        done.append(level.filter("left = 1").select("row_id", "name"))
        level = level.filter("left > 1")
    names = done[0]
    for more in done[1:]:
        names = names.unionByName(more)
    # Names of different levels overlap; the number of blocks tells them apart.
    return rows.select("row_id", "doc_id", "text_sha256", F.size("digests").alias("blocks")).join(names, "row_id")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the largest doc_id is kept. Rows that repeat
    this doc_id too are told apart, so that exactly one row of a group is kept.
    A null doc_id counts as smaller than any other. Null and empty texts are equal.
    """
    found = text_identities(docs)
    groups = found.groupBy("blocks", "name").agg(F.max(F.struct("doc_id", "row_id")).alias("keep"), F.count("*").alias("group_size"))
    return found.join(groups, ["blocks", "name"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("row_id") == F.col("keep.row_id")).alias("kept"), "text_sha256"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The duplicate group of every document, and whether the document is kept."""
    return duplicate_groups(read_table(spark, data_dir, "documents"))


#: What ``exact_duplicates`` returns, for tables without repeated rows.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
