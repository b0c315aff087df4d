"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstream.llm.shared import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (``a``, ``b``: long) with its component's smallest node.

    Returns ``node, root``, also for the roots themselves. Alternates two
    steps until nothing changes: every node hands the smallest node it knows
    to its larger neighbours, then to its smaller ones. The number of edges
    never grows and the number of passes is logarithmic in the component size.
    Each pass is a partial aggregation and a join that adaptive execution can
    split, so a node with very many edges doesn't land in one task.
    """
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = materialise(large, "components")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = materialise(small.select("e.*").filter("a != b").distinct(), "components")
        # A sum over hashes tells whether the edges are those of the last pass.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
        before = now
