"""Ordered scans per key that stay parallel when one key holds most of the rows.

A detector that walks each device's records in order is a running fold per
key. A plain ``Window.partitionBy(key)`` would put a hot key (one junction
sending a tenth of all records) into a single task. Instead each key's
records are cut into event-time *buckets*: the scan runs per ``(key, bucket)``,
a tiny per-bucket summary is prefix-summed per key, and the carried value is
joined back. The result is exact for any bucket width; the width only decides
how much of a key one task holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstream.sources import landed

# Target number of rows of one key inside one bucket.
ROWS_PER_BUCKET = 1_000_000
MIN_BUCKET_MS = 1_000
MAX_BUCKET_MS = 3_600_000


def suggest_bucket_ms(spark: SparkSession, data_dir: str, table: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Bucket width for scans over ``table``, assuming one key may hold *all* of its records.

    Uses the table's row count (Parquet metadata) and its arrival span
    (``broker_ts`` min/max, answered from Parquet footers when aggregate
    push-down is on), so it reads no message bytes.
    """
    df = spark.read.parquet(landed.table_path(data_dir, table))
    row = df.agg(F.count(F.lit(1)).alias("n"), F.min("broker_ts").alias("lo"), F.max("broker_ts").alias("hi")).first()
    if not row or not row["n"] or row["lo"] is None:
        return MAX_BUCKET_MS
    span_ms = max(1, int((row["hi"] - row["lo"]).total_seconds() * 1000))
    buckets_needed = max(1, row["n"] // rows_per_bucket)
    width = span_ms // buckets_needed
    return int(min(MAX_BUCKET_MS, max(MIN_BUCKET_MS, width)))


def bucket_of(ts: Column, bucket_ms: int) -> Column:
    """Event-time bucket of an epoch-millisecond column (nulls go to one leading bucket)."""
    return F.floor(F.coalesce(ts, F.lit(-(2**62))) / F.lit(bucket_ms)).cast("bigint")


def running_reset_scan(df: DataFrame, keys: list[str], order: list[str], bucket: str, reset: Column) -> DataFrame:
    """Per key, in ``order``: global position ``seq`` and ``run``, the number of rows since the last reset row.

    ``run`` counts the current row too, so the row right after a reset has
    run 1; a reset row itself has run 0. ``run_id`` is the position of that
    last reset (0 before the first), which names each maximal run of
    non-reset rows.
    """
    local_w = Window.partitionBy(*keys, bucket).orderBy(*order)
    running = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (
        df.withColumn("_reset", reset)
        .withColumn("_i", F.row_number().over(local_w))
        .withColumn("_last_reset", F.max(F.when(F.col("_reset"), F.col("_i"))).over(running))
    )
    summary = local.groupBy(*keys, bucket).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(F.col("_reset"), F.col("_i"))).alias("_bucket_reset"),
    )
    prior = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    summary = (
        summary.withColumn("_before", F.coalesce(F.sum("_n").over(prior), F.lit(0)))
        .withColumn("_reset_pos", F.col("_before") + F.col("_bucket_reset"))
        .withColumn("_carry_reset", F.coalesce(F.max("_reset_pos").over(prior), F.lit(0)))
        .select(*keys, bucket, "_before", "_carry_reset")
    )
    joined = local.join(summary, [*keys, bucket])
    seq = F.col("_before") + F.col("_i")
    last_reset = F.coalesce(F.col("_before") + F.col("_last_reset"), F.col("_carry_reset"))
    return (
        joined.withColumn("seq", seq)
        .withColumn("run_id", last_reset)
        .withColumn("run", seq - last_reset)
        .drop("_reset", "_i", "_last_reset", "_before", "_carry_reset")
    )


def running_index(df: DataFrame, keys: list[str], order: list[str], bucket: str) -> DataFrame:
    """Per key, the 1-based position ``seq`` of each row in ``order``, computed bucket by bucket."""
    return running_reset_scan(df, keys, order, bucket, F.lit(False)).drop("run", "run_id")


def previous_row(df: DataFrame, keys: list[str], order: list[str], bucket: str, value: Column, out: str) -> DataFrame:
    """Per key, in ``order``, the ``value`` of the row before, or null for the first; ``value`` itself is never null.

    The first row of a bucket takes it from the key's last bucket that has rows.
    """
    df = df.withColumn("_value", value)
    last = df.groupBy(*keys, bucket).agg(F.max_by("_value", F.struct(*order)).alias("_last"))
    carried = last.select(*keys, bucket, F.lag("_last").over(Window.partitionBy(*keys).orderBy(bucket)).alias("_carried"))
    before = F.lag("_value").over(Window.partitionBy(*keys, bucket).orderBy(*order))
    return df.withColumn("_near", before).join(carried, [*keys, bucket]).withColumn(out, F.coalesce("_near", "_carried")).drop("_value", "_near", "_carried")


def last_within(df: DataFrame, keys: list[str], ts: str, horizon_ms: int, value: Column, out: str) -> DataFrame:
    """For each row, the ``value`` of the key's last row with ``ts`` in ``[ts, ts + horizon_ms]``.

    ``value`` must order rows as ``ts`` does (a struct that begins with it).
    Each row becomes a probe at ``ts + horizon_ms`` that takes the largest value
    so far, one running maximum for all probes. The probe lies in the bucket
    after the row's own, so rows are copied there; a partition holds two
    buckets of one key at most, and the work grows with its rows only.
    """
    b = F.floor(F.col(ts) / F.lit(horizon_ms)).cast("bigint")
    at = F.col(ts)
    spots = F.array(
        F.struct(b.alias("_b"), at.alias("_t"), F.lit(0).alias("_probe")),
        F.struct((b + 1).alias("_b"), at.alias("_t"), F.lit(0).alias("_probe")),
        F.struct((b + 1).alias("_b"), (at + horizon_ms).alias("_t"), F.lit(1).alias("_probe")),
    )
    w = Window.partitionBy(*keys, "_b").orderBy("_t", "_probe").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = df.withColumn("_v", value).select("*", F.inline(spots))
    return placed.withColumn(out, F.max("_v").over(w)).filter("_probe = 1").drop("_b", "_t", "_probe", "_v")


def episodes(df: DataFrame, keys: list[str], ts: str, pause_ms: int, *carried: str) -> DataFrame:
    """Join a key's rows into episodes: ``keys``, ``carried``, ``start_ts``, ``end_ts`` and the number of ``rows``.

    A row more than ``pause_ms`` after the one before it starts a new episode.
    Rows within one stretch of ``pause_ms`` always belong together, so they are
    aggregated first; the ordered pass sees one row per key and stretch, however
    many records a busy key sends. ``carried`` columns take their smallest value.
    Rows without a time are left out.
    """
    t, smallest = F.col(ts), [F.min(c).alias(c) for c in carried]
    stretch = F.struct((t < 0).alias("before_epoch"), F.expr(f"`{ts}` div {max(pause_ms, 1)}").alias("n"))
    joined = df.filter(t.isNotNull()).groupBy(*keys, stretch.alias("_stretch")).agg(
        *smallest, F.min(t).alias("start_ts"), F.max(t).alias("end_ts"), F.count(F.lit(1)).alias("rows")
    )
    w = Window.partitionBy(*keys).orderBy("start_ts")
    joined = joined.withColumn("_new", starts_anew(F.col("start_ts"), F.lag("end_ts").over(w), pause_ms).cast("int"))
    return joined.withColumn("_episode", F.sum("_new").over(w)).groupBy(*keys, "_episode").agg(
        *smallest, F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("rows").alias("rows")
    ).drop("_episode")


def starts_anew(ts: Column, previous: Column, pause_ms: int) -> Column:
    """Whether a row comes more than ``pause_ms`` after the previous one, or is the first."""
    return F.coalesce(F.try_subtract(ts, previous) > pause_ms, F.lit(True))
