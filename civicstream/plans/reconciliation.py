"""Comparison of the live ward summaries with a full recomputation.

The stream drops readings that come more than its allowance too late. Once a
day has settled, its windows are summed up again from all readings, and the
archive takes over those that the stream lacks or has without late readings.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstream import config
from civicstream.functions import json_values as jv
from civicstream.operators.materialize import reuse
from civicstream.plans import energy
from civicstream.plans.session import utc
from civicstream.sources import sinks
from civicstream.streaming import watermarked

OPEN, MISSING, CORRECTED, MATCH = "OPEN", "MISSING", "CORRECTED", "MATCH"
WINDOW_KEY = ["ward_id", "window_start"]


def compare_ward_windows(full: DataFrame, live: DataFrame, late: DataFrame, watermark_ms: int | None) -> DataFrame:
    """Each window of the recomputation next to the live one: its columns, ``live_kwh``, ``late_readings``, ``late_kwh`` and ``status``.

    ``full`` and ``live`` are ward summaries and ``late`` the readings that the
    stream dropped, with ``ward_id, event_time, kwh_reading``. A window is open
    until the stream's watermark passes its end, then missing if the stream has
    none, corrected if it lacks late readings, and a match otherwise. Without a
    watermark all windows are open.
    """
    start = F.window("event_time", config.WARD_WINDOW).start
    dropped = late.groupBy("ward_id", start.alias("window_start")).agg(F.count(F.lit(1)).alias("late_readings"), F.sum("kwh_reading").alias("late_kwh"))
    seen = live.select(*WINDOW_KEY, F.col("total_kwh").alias("live_kwh"), F.lit(True).alias("is_live"))
    both = full.join(seen, WINDOW_KEY, "left").join(dropped, WINDOW_KEY, "left")
    both = both.withColumns({"late_readings": F.coalesce("late_readings", F.lit(0)), "late_kwh": F.coalesce("late_kwh", F.lit(0.0))})
    closed = F.lit(False) if watermark_ms is None else F.col("window_end") <= jv.epoch_ms_to_timestamp(F.lit(watermark_ms))
    status = F.when(~closed, OPEN).when(F.col("is_live").isNull(), MISSING).when(F.col("late_readings") > 0, CORRECTED).otherwise(MATCH)
    return both.withColumn("status", status).drop("is_live")


def correct_archive(compared: DataFrame, archive_path: str) -> None:
    """Replace the missing and corrected windows in the stream's archive; all others stay as they are.

    A window stays in the partition of the micro-batch that closed it, and a
    missing one comes to those of the first. A repeated run changes nothing.
    """
    wanted = energy.with_archive_date(compared.filter(F.col("status").isin(MISSING, CORRECTED)).select(*energy.SUMMARY_COLUMNS))
    kept = compared.sparkSession.read.parquet(archive_path).select(F.col("ward_id").cast("string").alias("ward_id"), "window_start", F.col("batch_id").cast("bigint").alias("batch_id"))
    placed = reuse(wanted.join(kept, WINDOW_KEY, "left").withColumn("batch_id", F.coalesce("batch_id", F.lit(0).cast("bigint"))))
    if not placed.isEmpty():
        sinks.merge_archive(placed, archive_path, ["ward_id", "date", "batch_id"], WINDOW_KEY)


def reconcile_ward_energy(spark: SparkSession, data_dir: str, stream_output: str, lateness_ms: int = config.WARD_WATERMARK_MS) -> DataFrame:
    """Compare the ward stream's output with all landed readings, correct its archive, and report on every window."""
    utc(spark)
    live = spark.read.parquet(os.path.join(stream_output, "summary"))
    late = spark.read.parquet(os.path.join(stream_output, "late_readings"))
    compared = reuse(compare_ward_windows(energy.ward_energy_summary(spark, data_dir), live, late, watermarked.ward_watermark_ms(spark, stream_output, lateness_ms)))
    correct_archive(compared, os.path.join(stream_output, "archive"))
    return compared.select(*WINDOW_KEY, "total_kwh", "live_kwh", "late_readings", "late_kwh", "status")
