"""Sinks: topic messages, partitioned archives, CSV reports and JSON-lines files.

Every sink is a DataFrame writer. The topic sink writes to Kafka when a
bootstrap address is given and otherwise to JSON files with the same key and
value columns, so jobs run unchanged on machines without a broker.
"""

from __future__ import annotations

import hashlib
import os
import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstream.operators.materialize import reuse


def to_message(df: DataFrame, value_cols: list[str], key_col: str | None = None, keep_nulls: bool = True) -> DataFrame:
    """``key``/``value`` message columns: the value is a JSON object of ``value_cols``."""
    opts = {"ignoreNullFields": "false"} if keep_nulls else {}
    value = F.to_json(F.struct(*[F.col(c) for c in value_cols]), opts)
    key = F.col(key_col).cast("string") if key_col else F.lit(None).cast("string")
    return df.select(key.alias("key"), value.alias("value"))


def run_name(source: str) -> str:
    """A name for runs over one input, the same each time."""
    return hashlib.sha256(source.encode()).hexdigest()[:16]


def write_topic(messages: DataFrame, topic: str, bootstrap_servers: str | None = None, path: str | None = None, mode: str = "append", part: str | None = None) -> None:
    """Publish ``key``/``value`` rows to a Kafka topic, or to JSON files under ``path`` when no broker is given.

    ``part`` names a writer's own folder of the topic's files: with mode
    ``overwrite`` a repeated run replaces its own messages and no others.
    """
    if bootstrap_servers:
        (
            messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .option("kafka.acks", "all")
            .option("kafka.enable.idempotence", "true")
            .option("kafka.compression.type", "lz4")
            .save()
        )
        return
    if path is None:
        raise ValueError("write_topic needs bootstrap_servers or path")
    messages.write.mode(mode).json(os.path.join(path, topic, f"part={part}") if part else os.path.join(path, topic))


def write_archive(df: DataFrame, path: str, partition_cols: list[str], batch_id: int | None = None) -> None:
    """Overwrite exactly the partitions present in ``df`` (dynamic partition overwrite).

    Re-running a backfill therefore replaces its partitions instead of
    appending duplicates; other partitions stay untouched.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path)


def merge_archive(df: DataFrame, path: str, partition_cols: list[str], key: list[str]) -> None:
    """Add ``df`` to a partitioned archive; rows with the same ``key`` are replaced, all others stay.

    Only the partitions that ``df`` has rows for are read and written again.
    """
    hadoop_path = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration())
    if files.exists(hadoop_path):
        old = df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
        old = old.join(df.select(partition_cols).distinct(), partition_cols, "left_semi").join(df.select(key), key, "left_anti")
        # Written elsewhere first: a table can't be read and overwritten at once.
        df = reuse(df.unionByName(old.select(df.columns)))
        df.count()
    write_archive(df, path, partition_cols)


def write_csv_report(df: DataFrame, path: str, header: list[str]) -> bool:
    """Write a small report as one CSV file with the given header; returns False (and writes nothing) when empty."""
    if df.isEmpty():
        return False
    renamed = df.toDF(*header)
    renamed.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return True


def write_json_lines(df: DataFrame, path: str) -> bool:
    """Overwrite ``path`` with one JSON object per row; writes nothing when ``df`` is empty."""
    if df.isEmpty():
        return False
    df.coalesce(1).write.mode("overwrite").json(path)
    return True


def console(df: DataFrame) -> None:
    """Print every row as a JSON object to the job log, on the executors that hold the rows."""

    def log(rows) -> None:
        for row in rows:
            print(row.line, file=sys.stderr)

    df.select(F.to_json(F.struct("*")).alias("line")).foreachPartition(log)
