"""Bus analytics: route lookup, ping enrichment, coverage and ridership profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstream import config
from civicstream.functions import geo
from civicstream.functions import json_values as jv
from civicstream.operators import detectors, sequence
from civicstream.operators.joins import join_lookup
from civicstream.operators.materialize import reuse
from civicstream.operators.sequence import starts_anew
from civicstream.plans import feeds
from civicstream.plans.session import utc
from civicstream.sources import landed

LOOKUP_FIELDS = ["route_id", "route_name", "terminal", "scheduled_arrival_time"]
ENRICHED_COLUMNS = [
    "partition_no", "msg_offset", "bus_id", "route_id", "lat", "lon", "speed_kmh", "occupancy_pct", "timestamp",
    "route_name", "terminal", "scheduled_arrival_time", "enrichment_status",
]


def strip(c: Column) -> Column:
    """Remove leading and trailing white space (any Unicode space, tab or line break); inner spaces stay."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def route_lookup(schedule: DataFrame) -> DataFrame:
    """One row per stripped route id, all fields stripped, from the row with the highest line number."""
    stripped = schedule.select("line_no", *[strip(F.col(c)).alias(c) for c in LOOKUP_FIELDS]).filter(F.col("route_id").isNotNull())
    latest = F.max_by(F.struct(*LOOKUP_FIELDS[1:]), F.col("line_no"))
    return stripped.groupBy("route_id").agg(latest.alias("r")).select("route_id", "r.*")


def route_schedule_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The route lookup table built from the timetable; the last line for a route wins."""
    return route_lookup(landed.read_route_schedule(spark, data_dir))


def enrich(pings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join pings to the lookup on the route id as sent; unknown routes get placeholder values."""
    lk = lookup.select(F.col("route_id").alias("lk_route_id"), *[F.col(c).alias(f"lk_{c}") for c in LOOKUP_FIELDS[1:]], F.lit(True).alias("lk_hit"))
    joined = join_lookup(pings, lk, pings["route_id"] == lk["lk_route_id"], "left")
    hit = F.coalesce(F.col("lk_hit"), F.lit(False))
    return joined.select(
        *[c for c in pings.columns],
        F.when(hit, F.col("lk_route_name")).otherwise(F.lit(config.UNMAPPED_ROUTE_NAME)).alias("route_name"),
        F.when(hit, F.col("lk_terminal")).otherwise(F.lit(config.UNMAPPED_TERMINAL)).alias("terminal"),
        F.when(hit, F.col("lk_scheduled_arrival_time")).otherwise(F.lit(config.UNMAPPED_ARRIVAL)).alias("scheduled_arrival_time"),
        F.when(hit, F.lit(config.ENRICH_OK)).otherwise(F.lit(config.ENRICH_UNMAPPED)).alias("enrichment_status"),
    )


def enriched_message_value(raw_text: Column) -> Column:
    """The published enriched ping: the original JSON object with the lookup fields merged over it.

    Unknown fields of the ping pass through; the four lookup fields replace same-named ones.
    Of a field that a ping repeats, the last value counts.
    """
    sent = F.from_json(raw_text, "map<string,variant>", jv.JSON_OPTIONS)
    names = F.map_keys(sent)
    last = F.filter(F.map_entries(sent), lambda e, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), e["key"]))
    original = F.when(F.size(F.array_distinct(names)) == F.size(names), sent).otherwise(F.map_from_entries(last))
    extra_keys = ["route_name", "terminal", "scheduled_arrival_time", "enrichment_status"]
    kept = F.map_filter(original, lambda k, v: ~k.isin(*extra_keys))
    added = F.from_json(F.to_json(F.struct(*[F.col(k) for k in extra_keys])), "map<string,variant>")
    return F.to_json(F.map_concat(kept, added))


def bus_pings(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    """Accepted bus pings, each record once, with their typed fields."""
    cols = ["bus_id", "route_id", "lat", "lon", "speed_kmh", "occupancy_pct", "timestamp", *extra]
    return feeds.accepted(spark, data_dir, config.BUS_GPS, cols)


def bus_route_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted ping with its route's name, terminal and scheduled arrival, or the unmapped markers."""
    utc(spark)
    pings = bus_pings(spark, data_dir).select(*ENRICHED_COLUMNS[:9])
    return enrich(pings, route_schedule_lookup(spark, data_dir)).select(*ENRICHED_COLUMNS)


def enriched_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched pings as topic messages: the input key and the merged JSON object."""
    utc(spark)
    pings = bus_pings(spark, data_dir, [("msg_key", F.col("msg_key")), ("raw_text", F.col("raw_text"))])
    out = enrich(pings, route_schedule_lookup(spark, data_dir))
    return out.select(F.col("msg_key").cast("string").alias("key"), enriched_message_value(F.col("raw_text")).alias("value"))


def route_mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reported route id: whether the timetable covers it, pings, buses and the time span."""
    e = bus_route_enrichment(spark, data_dir)
    return e.groupBy("route_id").agg(
        F.bool_or(F.col("enrichment_status") == config.ENRICH_OK).alias("mapped"),
        F.count(F.lit(1)).alias("pings"),
        F.count_distinct("bus_id").alias("buses"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def bus_occupancy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pings, occupancy and speed per route."""
    e = bus_route_enrichment(spark, data_dir)
    return e.groupBy("route_id", "route_name", jv.utc_hour_start(F.col("timestamp")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("pings"),
        F.avg("occupancy_pct").alias("avg_occupancy_pct"),
        F.max("occupancy_pct").alias("max_occupancy_pct"),
        F.avg("speed_kmh").alias("avg_speed_kmh"),
    )


def bus_duties(pings: DataFrame, max_pause_ms: int = config.EPISODE_PAUSE_MS) -> DataFrame:
    """Duties of each bus on a route: unbroken series of pings, with their length in time and space.

    A ping more than ``max_pause_ms`` after the one before it begins a new
    duty. Pings without a time are left out. The speed is null when a duty
    begins and ends at the same time.
    """
    w = Window.partitionBy("bus_id", "route_id").orderBy("timestamp", "partition_no", "msg_offset")
    step = geo.haversine_m(F.lag("lat").over(w), F.lag("lon").over(w), F.col("lat"), F.col("lon"))
    pings = pings.filter("timestamp IS NOT NULL").withColumn("_new", starts_anew(F.col("timestamp"), F.lag("timestamp").over(w), max_pause_ms))
    pings = pings.withColumn("_step", F.when(F.col("_new"), 0.0).otherwise(step)).withColumn("_duty", F.sum(F.col("_new").cast("int")).over(w))
    duties = pings.groupBy("bus_id", "route_id", "route_name", "_duty").agg(
        F.min("timestamp").alias("start_ts"), F.max("timestamp").alias("end_ts"), F.count(F.lit(1)).alias("pings"),
        F.coalesce(F.sum("_step"), F.lit(0.0)).alias("distance_m"),
    )
    speed = 3600 * F.col("distance_m") / F.nullif(F.col("end_ts") - F.col("start_ts"), F.lit(0))
    return duties.drop("_duty").withColumn("travel_speed_kmh", speed)


def bus_duty_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each bus drove on each route: duties with duration, distance and travel speed."""
    return bus_duties(bus_route_enrichment(spark, data_dir))


def terminal_lookup(positions: DataFrame) -> DataFrame:
    """``route_id, terminal_lat, terminal_lon`` from each route's latest survey; routes without a position there are left out."""
    latest = positions.groupBy("route_id").agg(F.max_by(F.struct("lat", "lon"), "survey_no").alias("p"))
    return latest.select("route_id", F.col("p.lat").alias("terminal_lat"), F.col("p.lon").alias("terminal_lon")).filter("terminal_lat IS NOT NULL AND terminal_lon IS NOT NULL")


def terminal_arrivals(pings: DataFrame, terminals: DataFrame, bucket_ms: int, radius_m: float = config.TERMINAL_RADIUS_M, max_pause_ms: int = config.EPISODE_PAUSE_MS) -> DataFrame:
    """The pings with which buses arrive at their route's terminal: ``route_id, bus_id, timestamp, partition_no, msg_offset``.

    A bus that stands there sends more pings from nearby. Those within
    ``max_pause_ms`` of the ping before aren't new arrivals.
    """
    near = geo.haversine_m(F.col("lat"), F.col("lon"), F.col("terminal_lat"), F.col("terminal_lon")) < radius_m
    p = join_lookup(pings.filter("timestamp IS NOT NULL"), terminals, "route_id", "inner").withColumn("near", F.coalesce(near, F.lit(False)))
    p = reuse(p.select("route_id", "bus_id", *detectors.ORDER, "near", sequence.bucket_of(F.col("timestamp"), bucket_ms).alias("_bucket")))
    p = sequence.previous_row(p, ["route_id", "bus_id"], detectors.ORDER, "_bucket", F.struct("timestamp", "near"), "before")
    stays = F.coalesce(F.col("before.near") & (F.col("timestamp") - F.col("before.timestamp") <= max_pause_ms), F.lit(False))
    return p.filter(F.col("near") & ~stays).select("route_id", "bus_id", *detectors.ORDER)


def arrival_gaps(arrivals: DataFrame, bucket_ms: int) -> DataFrame:
    """``route_id, timestamp, gap_sec`` of each arrival that follows another one at the same terminal on the same UTC date."""
    a = reuse(arrivals.withColumn("_bucket", sequence.bucket_of(F.col("timestamp"), bucket_ms)))
    a = sequence.previous_row(a, ["route_id"], detectors.ORDER, "_bucket", F.struct("timestamp"), "before")
    same_day = jv.utc_date(F.col("timestamp")) == jv.utc_date(F.col("before.timestamp"))
    return a.filter(same_day).select("route_id", "timestamp", ((F.col("timestamp") - F.col("before.timestamp")) / 1000).alias("gap_sec"))


def route_headway_report(spark: SparkSession, data_dir: str, bucket_ms: int | None = None) -> DataFrame:
    """How evenly buses reach each route's terminal, per hour, next to the route's bunching alerts."""
    utc(spark)
    bucket_ms = bucket_ms or sequence.suggest_bucket_ms(spark, data_dir, config.RAW_TABLE[config.BUS_GPS])
    pings = reuse(bus_pings(spark, data_dir).select("route_id", "bus_id", "lat", "lon", *detectors.ORDER))
    gaps = arrival_gaps(terminal_arrivals(pings, terminal_lookup(landed.read_terminal_positions(spark, data_dir)), bucket_ms), bucket_ms)
    bunched = detectors.bunching_alerts(detectors.pair_observations(pings)).select("route_id", "timestamp", F.lit(1).alias("alert"))
    both = gaps.unionByName(bunched, allowMissingColumns=True)
    hourly = both.groupBy("route_id", jv.utc_hour_start(F.col("timestamp")).alias("hour_start")).agg(
        F.count("gap_sec").alias("gaps"), F.min("gap_sec").alias("min_gap_sec"), F.avg("gap_sec").alias("avg_gap_sec"),
        F.max("gap_sec").alias("max_gap_sec"), F.stddev_pop("gap_sec").alias("stddev_gap_sec"), F.count("alert").alias("bunching_alerts"),
    )
    named = enrich(hourly, route_schedule_lookup(spark, data_dir))
    return named.select("route_id", "route_name", *hourly.columns[1:])


# Expected-result SQL (DuckDB dialect) of the route lookup, used by the tests.
ROUTE_SCHEDULE_LOOKUP_SQL = r"""
WITH stripped AS (
  SELECT line_no,
         regexp_replace(route_id, '^\s+|\s+$', '', 'g') AS route_id,
         regexp_replace(route_name, '^\s+|\s+$', '', 'g') AS route_name,
         regexp_replace(terminal, '^\s+|\s+$', '', 'g') AS terminal,
         regexp_replace(scheduled_arrival_time, '^\s+|\s+$', '', 'g') AS scheduled_arrival_time
  FROM route_schedule WHERE route_id IS NOT NULL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY line_no DESC) AS r FROM stripped)
SELECT route_id, route_name, terminal, scheduled_arrival_time FROM ranked WHERE r = 1
"""
