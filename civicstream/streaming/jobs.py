"""Structured Streaming jobs built from the batch operators.

Each ``start_*`` function wires landed-record streams to the same decoding,
validation and aggregation operators the batch jobs use, and writes every
micro-batch through ``foreachBatch`` into its own ``batch_id`` folder (and to
the topic sink), so a retried batch replaces itself instead of appending
duplicates. Progress, offsets and state live in ``checkpoint``; restarting with
the same checkpoint resumes where the last committed batch ended.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicstream import config
from civicstream.functions import json_values as jv
from civicstream.operators import dlq
from civicstream.operators import validation as val
from civicstream.plans import air, feeds, transit
from civicstream.sources import landed, sinks
from civicstream.streaming import common, offsets

VERDICT_COLUMNS = ["partition_no", "msg_offset", "source_topic", "is_valid", "error_reason"]


def validated_stream(raw: DataFrame, feed: str, extra: tuple = ()) -> DataFrame:
    """Decode and validate a landed-record stream, with the ``extra`` columns that a job reads; copies of a record stay."""
    return feeds.project(feeds.decoded_feed(raw, feed), feed, extra)


def spread_stream(raw: DataFrame, feed: str, extra: tuple = ()) -> DataFrame:
    """``validated_stream`` over all tasks, however few files or topic partitions the records come from.

    For jobs that leave copies out with ``offsets.each_once``. No watermark
    discards a record that is behind the others.
    """
    return validated_stream(raw.repartition(*landed.RECORD_KEY), feed, extra)


def start_feed_validation(
    spark: SparkSession, sources: dict[str, DataFrame], out_root: str, checkpoint: str, bootstrap_servers: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Validate the four landing topics continuously.

    Accepted records go to their clean topic (original key and JSON), rejects
    to one DLQ topic with the envelope; every record's verdict is also kept in
    ``verdicts``.
    """
    frames = [spread_stream(df, feed, ("msg_key", "raw_text", "is_object", ("device_id", val.device_key(feed)))) for feed, df in sources.items()]
    stream = frames[0]
    for f in frames[1:]:
        stream = stream.unionByName(f)

    def publish(batch: DataFrame, batch_id: int) -> None:
        common.write_batch(batch.select(*VERDICT_COLUMNS), out_root, "verdicts", batch_id)
        clean = batch.filter("is_valid").select(
            "source_topic", F.col("msg_key").cast("string").alias("key"), F.col("raw_text").alias("value")
        )
        original = dlq.original_message(F.col("raw_text"), F.col("is_object"))
        env = dlq.envelope(original, F.col("error_reason"), F.col("source_topic"), F.unix_millis("broker_ts"))
        dead = batch.filter(~F.col("is_valid")).select(F.col("device_id").alias("key"), F.to_json(env).alias("value"))
        if bootstrap_servers:
            for feed in config.FEEDS:
                sinks.write_topic(clean.filter(F.col("source_topic") == feed).drop("source_topic"), feed, bootstrap_servers)
            sinks.write_topic(dead, config.DLQ_TOPIC, bootstrap_servers)
        else:
            common.write_batch(clean, out_root, "clean", batch_id, "json")
            common.write_batch(dead, out_root, "dlq", batch_id, "json")

    once = offsets.each_once(publish, out_root, "validation")
    return stream.writeStream.foreachBatch(once).option("checkpointLocation", checkpoint).trigger(**common.trigger(interval)).start()


def start_bus_enrichment(
    spark: SparkSession, bus_raw: DataFrame, lookup: DataFrame, out_root: str, checkpoint: str, bootstrap_servers: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Enrich the accepted bus stream with the static route lookup (loaded once) and publish it keyed as its input."""
    lookup = lookup.persist()
    pings = spread_stream(bus_raw, config.BUS_GPS, ("msg_key", "raw_text", "bus_id", "route_id", "lat", "lon", "speed_kmh", "occupancy_pct", "timestamp"))

    def publish(records: DataFrame, batch_id: int) -> None:
        batch = transit.enrich(records.filter("is_valid"), lookup).persist()
        try:
            common.write_batch(batch.select(*transit.ENRICHED_COLUMNS), out_root, "enriched", batch_id)
            msgs = batch.select(F.col("msg_key").cast("string").alias("key"), transit.enriched_message_value(F.col("raw_text")).alias("value"))
            if bootstrap_servers:
                sinks.write_topic(msgs, "bus_gps_enriched", bootstrap_servers)
            else:
                common.write_batch(msgs, out_root, "bus_gps_enriched", batch_id, "json")
        finally:
            batch.unpersist()

    once = offsets.each_once(publish, out_root, "enrichment")
    return pings.writeStream.foreachBatch(once).option("checkpointLocation", checkpoint).trigger(**common.trigger(interval)).start()


def start_health_advisories(
    spark: SparkSession, air_raw: DataFrame, zones: DataFrame, out_root: str, checkpoint: str, watermark: str | None = None,
    bootstrap_servers: str | None = None, interval: str | None = None,
) -> StreamingQuery:
    """Rolling zone AQI in update mode, joined to the static zone profile, advisories above 150 published keyed by zone.

    There is no lateness limit unless ``watermark`` is given, so window state
    grows with the data's time span; advisories are never retracted. A query
    that updates its results may keep no state of Python's beside theirs, so
    Spark's own removal of duplicates keeps the key of every record.
    """
    common.use_rocksdb(spark)
    readings = validated_stream(air_raw, config.AIR_QUALITY, ("zone", "aqi", "timestamp")).dropDuplicates(landed.RECORD_KEY).filter("is_valid")
    readings = readings.filter(F.col("timestamp").isNotNull()).withColumn("event_time", jv.epoch_ms_to_timestamp(F.col("timestamp"))).filter("event_time IS NOT NULL")
    if watermark:
        readings = readings.withWatermark("event_time", watermark)
    windows = air.rolling_aqi(readings)

    def publish(batch: DataFrame, batch_id: int) -> None:
        adv = air.advisories(batch, zones)
        common.write_batch(adv, out_root, "advisories", batch_id)
        if bootstrap_servers:
            sinks.write_topic(air.advisory_messages(adv), "health_advisories", bootstrap_servers)
        else:
            common.write_batch(air.advisory_messages(adv), out_root, "health_advisories_topic", batch_id, "json")

    return (
        windows.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
        .trigger(**common.trigger(interval)).start()
    )


def latest_advisories(spark: SparkSession, out_root: str) -> DataFrame:
    """Final advisory state: the latest emitted row per zone, window and zone profile row."""
    rows = spark.read.parquet(f"{out_root}/advisories")
    w = Window.partitionBy("zone", "window_start", "zone_name", "population", "number_schools").orderBy(F.desc("batch_id"))
    return rows.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select(*air.ADVISORY_COLUMNS)


def start_dlq_report_windowed(
    spark: SparkSession, sources: dict[str, DataFrame], out_root: str, checkpoint: str, period_sec: int = config.DLQ_COLLECTION_PERIOD_SEC,
    interval: str | None = None,
) -> StreamingQuery:
    """Count rejects by arrival period and category; ``closed_dlq_periods`` reports the closed periods.

    Each micro-batch adds its own counts, so a reject counts in its period
    however far its feed lags behind the others, and no period stays in memory.
    """
    frames = [spread_stream(df, feed) for feed, df in sources.items()]
    stream = frames[0]
    for f in frames[1:]:
        stream = stream.unionByName(f)
    start = F.window("broker_ts", f"{period_sec} seconds")

    def publish(batch: DataFrame, batch_id: int) -> None:
        category = F.when(~F.col("is_valid"), dlq.categorize(F.col("error_reason")))
        counts = batch.groupBy(start.alias("w"), category.alias("category")).agg(F.count(F.lit(1)).alias("count"), F.max("broker_ts").alias("latest"))
        common.write_batch(counts.select(F.col("w.start").alias("period_start"), F.col("w.end").alias("period_end"), "category", "count", "latest"), out_root, "dlq_counts", batch_id)

    once = offsets.each_once(publish, out_root, "dlq_report")
    return stream.writeStream.foreachBatch(once).option("checkpointLocation", checkpoint).trigger(**common.trigger(interval)).start()


def closed_dlq_periods(spark: SparkSession, out_root: str) -> DataFrame:
    """Error distribution of every period that ended by the latest arrival, each once: ``period_start, category, count, percentage``."""
    counts = common.read_batches(spark, out_root, "dlq_counts")
    latest = counts.agg(F.max("latest").alias("latest_arrival"))  # a single row
    closed = counts.join(F.broadcast(latest), F.col("period_end") <= F.col("latest_arrival")).filter("category IS NOT NULL")
    closed = closed.groupBy("period_start", "category").agg(F.sum("count").alias("count"))
    total = F.sum("count").over(Window.partitionBy("period_start"))
    return closed.withColumn("percentage", F.col("count") * F.lit(100.0) / total)


def _alert_sink(out_root: str, name: str, bootstrap_servers: str | None, log_rows: bool = False):
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            common.write_batch(batch, out_root, name, batch_id)
            common.publish_incidents(batch, out_root, name, batch_id, bootstrap_servers, log_rows)
        finally:
            batch.unpersist()

    return publish


def start_gridlock(
    spark: SparkSession, traffic_raw: DataFrame, out_root: str, checkpoint: str, bootstrap_servers: str | None = None, log_rows: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Gridlock detection per junction in arrival order; alerts go to the incident stream (and the job log if asked).

    Each junction's run of slow cycles is carried from one micro-batch to the next in a small table beside the alerts.
    """
    from civicstream.streaming import detectors

    cycles = spread_stream(traffic_raw, config.TRAFFIC_SIGNALS, ("junction_id", "zone", "avg_wait_sec", "timestamp"))
    state_root = os.path.join(out_root, "state")
    publish = _alert_sink(out_root, "gridlock", bootstrap_servers, log_rows)

    def process(records: DataFrame, batch_id: int) -> None:
        carried = common.previous_state(records.sparkSession, state_root, "runs", batch_id, detectors.RUNS)
        scanned = detectors.gridlock_runs(records.filter("is_valid"), carried).persist()
        try:
            publish(detectors.gridlock_alerts(scanned), batch_id)
            common.write_batch(detectors.latest_runs(scanned, carried), state_root, "runs", batch_id)
        finally:
            scanned.unpersist()

    once = offsets.each_once(process, out_root, "gridlock")
    return cycles.writeStream.foreachBatch(once).option("checkpointLocation", checkpoint).trigger(**common.trigger(interval)).start()


def start_bunching(
    spark: SparkSession, bus_raw: DataFrame, out_root: str, checkpoint: str, bootstrap_servers: str | None = None, log_rows: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Bus bunching detection per route in arrival order; alerts go to the incident stream (and the job log if asked)."""
    from civicstream.streaming import detectors

    common.use_rocksdb(spark)
    pings = validated_stream(offsets.new_records(bus_raw), config.BUS_GPS, ("bus_id", "route_id", "lat", "lon", "timestamp")).filter("is_valid")
    alerts = detectors.bunching_stream(pings)
    return alerts.writeStream.foreachBatch(_alert_sink(out_root, "bunching", bootstrap_servers, log_rows)).option(
        "checkpointLocation", checkpoint).trigger(**common.trigger(interval)).start()


def start_aqi_emergency(
    spark: SparkSession, air_raw: DataFrame, out_root: str, checkpoint: str, bootstrap_servers: str | None = None, log_rows: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """AQI emergency timers over the accepted air stream (see ``watermarked.start_aqi_emergency``)."""
    from civicstream.streaming import watermarked

    readings = spread_stream(air_raw, config.AIR_QUALITY, ("sensor_id", "zone", "aqi_value", "aqi_text", "timestamp"))
    return watermarked.start_aqi_emergency(spark, readings, out_root, checkpoint, bootstrap_servers=bootstrap_servers, log_rows=log_rows, interval=interval)


def start_ward_energy(
    spark: SparkSession, meter_raw: DataFrame, out_root: str, checkpoint: str, bootstrap_servers: str | None = None, interval: str | None = None
) -> StreamingQuery:
    """Ward summaries over the accepted meter stream (see ``watermarked.start_ward_energy``)."""
    from civicstream.streaming import watermarked

    cols = ("meter_id", "ward_id", "kwh_reading", "voltage", "power_factor", "timestamp")
    readings = spread_stream(meter_raw, config.SMART_METERS, cols).withColumn("event_time", jv.epoch_ms_to_timestamp(F.col("timestamp")))
    return watermarked.start_ward_energy(spark, readings, out_root, checkpoint, bootstrap_servers=bootstrap_servers, interval=interval)


def start_incidents(
    spark: SparkSession, sources: dict[str, DataFrame], out_root: str, checkpoint_root: str, bootstrap_servers: str | None = None,
    log_rows: bool = False, interval: str | None = None,
) -> list[StreamingQuery]:
    """The three detectors as three queries, each with its own checkpoint, progress and state, into one incident topic.

    Separate queries keep an idle feed from holding back the others.
    """
    starts = {"gridlock": (start_gridlock, config.TRAFFIC_SIGNALS), "bunching": (start_bunching, config.BUS_GPS), "aqi": (start_aqi_emergency, config.AIR_QUALITY)}
    return [
        start(spark, sources[feed], out_root, os.path.join(checkpoint_root, name), bootstrap_servers, log_rows, interval)
        for name, (start, feed) in starts.items()
    ]


def read_incidents(spark: SparkSession, out_root: str) -> DataFrame:
    """Every incident that the detectors published to files."""
    values = spark.read.schema("value STRING").json(f"{out_root}/incidents/*/*")
    return values.select(F.from_json("value", common.INCIDENT_SCHEMA).alias("v")).select("v.*")
