"""Landed topic records: batch tables, streams and the lookup files.

A landed feed table holds one row per record read from a message topic, with
Kafka's own columns: ``partition_no``, ``msg_offset``, ``msg_key``,
``msg_value`` (bytes) and ``broker_ts``. Two overlapping exports can land the
same record twice; ``(partition_no, msg_offset)`` identifies it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstream import config

LANDED_SCHEMA = "partition_no INT, msg_offset BIGINT, msg_key BINARY, msg_value BINARY, broker_ts TIMESTAMP"
#: Records in a micro-batch of a live topic at most: a backlog takes more batches.
MAX_OFFSETS_PER_TRIGGER = 5_000_000
RECORD_KEY = ["partition_no", "msg_offset"]

ROUTE_SCHEDULE_SCHEMA = "line_no BIGINT, route_id STRING, route_name STRING, terminal STRING, scheduled_arrival_time STRING"
ZONE_PROFILE_SCHEMA = "zone STRING, zone_name STRING, population INT, number_schools INT"
TERMINAL_POSITIONS_SCHEMA = "survey_no BIGINT, route_id STRING, lat DOUBLE, lon DOUBLE"
CONSUMER_COMMITS_SCHEMA = "group_id STRING, topic STRING, partition_no INT, consumed_offset BIGINT, polled_at TIMESTAMP"


def table_path(data_dir: str, table: str) -> str:
    """Path of a landed table inside a data folder."""
    return os.path.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, table))


def distinct_records(df: DataFrame) -> DataFrame:
    """Keep one copy of each landed record.

    Copies of a record are whole-row duplicates, and every column derived
    from a record is a deterministic function of its bytes, so ``distinct``
    over the projected columns removes exactly the copies. It runs as a
    hash aggregate with map-side combining; a ``dropDuplicates`` on the key
    would need a sort-based ``first()`` for every string column.
    """
    return df.distinct()


def spread_narrow_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer tasks than the cluster has cores.

    A landed table written as one large row group is read by a single task,
    and every per-record step after it (UTF-8 checks, JSON decoding,
    validation) would run on one core. Such a scan is redistributed by the
    record key before decoding, so copies of a record meet in one partition
    and the later de-duplication needs no second shuffle. A scan that is
    already wide, as any large landing table is, is left alone: no extra
    shuffle of the raw bytes.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    # Only when at least half the cores would sit idle: below that, one more
    # pass over the raw bytes costs more than the missing parallelism.
    if df.rdd.getNumPartitions() * 2 <= target:
        return df.repartition(target, *RECORD_KEY)
    return df


def read_feed(spark: SparkSession, data_dir: str, feed: str, table: str | None = None) -> DataFrame:
    """Raw landed records of one feed, tagged with ``source_topic``; copies are not yet removed.

    ``table`` names another table with records of the same form, such as a gateway's.
    """
    df = spark.read.schema(LANDED_SCHEMA).parquet(table_path(data_dir, table or config.RAW_TABLE[feed]))
    return df.withColumn("source_topic", F.lit(feed))


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "latest") -> DataFrame:
    """A live Kafka topic as a stream with the landed-table columns.

    Needs the Spark Kafka connector on the classpath.
    """
    df = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("maxOffsetsPerTrigger", MAX_OFFSETS_PER_TRIGGER)
        .load()
    )
    return df.select(
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("broker_ts"),
        F.lit(topic).alias("source_topic"),
    )


def read_route_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The route timetable table (one row per data line of the timetable file)."""
    return spark.read.schema(ROUTE_SCHEDULE_SCHEMA).parquet(table_path(data_dir, "route_schedule"))


def read_route_schedule_csv(spark: SparkSession, path: str) -> DataFrame:
    """The timetable CSV file with its declared schema, with ``line_no`` rising in file order.

    ``line_no`` comes from ``monotonically_increasing_id``, which grows with
    the position in the file (split by split), so "the later line wins" can
    be decided on it. Fails when the file is absent.
    """
    df = (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .schema("route_id STRING, route_name STRING, terminal STRING, scheduled_arrival_time STRING")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    # A CSV field is never null: an empty one (a blank terminal) is the empty string.
    fields = ["route_id", "route_name", "terminal", "scheduled_arrival_time"]
    df = df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in fields])
    return df.withColumn("line_no", F.monotonically_increasing_id() + 2)


def read_terminal_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surveyed positions of the routes' terminals; the highest survey number is the latest."""
    return spark.read.schema(TERMINAL_POSITIONS_SCHEMA).parquet(table_path(data_dir, "terminal_positions"))


def read_zone_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone profile table with its declared schema."""
    return spark.read.schema(ZONE_PROFILE_SCHEMA).parquet(table_path(data_dir, "zone_profile"))


def read_zone_profile_csv(spark: SparkSession, path: str) -> DataFrame:
    """The zone profile CSV file with its declared schema. Fails when the file is absent."""
    return spark.read.option("header", True).schema(ZONE_PROFILE_SCHEMA).csv(path)


def read_consumer_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions reported by consumer groups."""
    return spark.read.schema(CONSUMER_COMMITS_SCHEMA).parquet(table_path(data_dir, "consumer_commits"))
