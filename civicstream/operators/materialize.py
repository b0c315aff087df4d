"""Materialise an intermediate result that a plan reads more than once."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def reuse(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for a plan that reads it in several branches.

    The ordered scans read their decoded input twice (the scan itself and its
    per-bucket summary); without this, Spark would decode the raw messages
    twice. With a checkpoint folder configured (``spark.checkpoint.dir``, a
    shared folder on a cluster) the result is written there, which also cuts
    the lineage so a lost executor does not replay the decoding. Without one
    (a local session) it is persisted in memory and on local disk.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    # Persist while checkpointing so the rows are computed once, not once
    # for the action and again for the checkpoint write.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
