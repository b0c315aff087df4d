"""Batch forms of the three incident detectors and the incident record.

* Gridlock: per junction, every third consecutive cycle with a wait above
  180 s alerts, and the counter restarts.
* AQI emergency: each breach above 300 arms a two-minute timer; a timer emits
  the sensor's latest pending breach. In batch form, each breach selects the
  last breach within the following two minutes; the alerts are the distinct
  selections.
* Bus bunching: buses on one route are paired with each other's latest
  position; a pair that stays under 200 m alerts for each further five
  minutes.

Records are taken in ``(timestamp, partition_no, msg_offset)`` order, so
replays are repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicstream import config
from civicstream.functions import geo
from civicstream.operators import sequence
from civicstream.operators.materialize import reuse

ORDER = ["timestamp", "partition_no", "msg_offset"]
INCIDENT_COLUMNS = ["alert_type", "severity", "timestamp", "location", "message"]


def is_slow(wait: Column, threshold: float = config.GRIDLOCK_WAIT_SEC) -> Column:
    """Wait strictly above the threshold; NaN never is (Spark orders NaN above every number)."""
    return (~F.isnan(wait)) & (wait > threshold)


def gridlock_scan(traffic: DataFrame, bucket_ms: int, threshold: float = config.GRIDLOCK_WAIT_SEC, cycles: int = config.GRIDLOCK_CYCLES) -> DataFrame:
    """Add ``slow``, ``run`` (consecutive slow cycles so far), ``run_id`` and ``alert`` per traffic record."""
    df = reuse(traffic.withColumn("slow", is_slow(F.col("avg_wait_sec"), threshold)).withColumn("_bucket", sequence.bucket_of(F.col("timestamp"), bucket_ms)))
    scanned = sequence.running_reset_scan(df, ["junction_id"], ORDER, "_bucket", ~F.col("slow"))
    return scanned.withColumn("alert", F.col("slow") & (F.col("run") % cycles == 0)).drop("_bucket")


def gridlock_incident(df: DataFrame, threshold: int = config.GRIDLOCK_WAIT_SEC, cycles: int = config.GRIDLOCK_CYCLES) -> DataFrame:
    """Incident fields of gridlock alerts."""
    return df.withColumns(
        {
            "alert_type": F.lit("TRAFFIC_GRIDLOCK"),
            "severity": F.lit("CRITICAL"),
            "location": F.format_string("Junction %s (%s)", F.col("junction_id"), F.col("zone")),
            "message": F.format_string(
                f"Junction %s has exceeded {threshold} seconds average wait for {cycles} consecutive cycles.", F.col("junction_id")
            ),
        }
    )


def aqi_breaches(air: DataFrame, level: float = config.AQI_EMERGENCY_LEVEL) -> DataFrame:
    """Readings whose AQI (number or numeric text) is above ``level``."""
    v = F.col("aqi_value")
    return air.filter(v.isNotNull() & ~F.isnan(v) & (v > level) & F.col("timestamp").isNotNull())


def aqi_emergency(breaches: DataFrame, timer_ms: int = config.AQI_TIMER_MS) -> DataFrame:
    """Distinct breaches that some breach's timer emits: for each breach, the sensor's last breach within ``timer_ms``."""
    breaches = reuse(breaches)
    picked = sequence.last_within(
        breaches, ["sensor_id"], "timestamp", timer_ms, F.struct(*[F.col(c) for c in ORDER]), "_picked"
    )
    chosen = picked.select(F.col("_picked.partition_no").alias("partition_no"), F.col("_picked.msg_offset").alias("msg_offset")).distinct()
    return breaches.join(chosen, ["partition_no", "msg_offset"], "left_semi")


def aqi_incident(df: DataFrame) -> DataFrame:
    """Incident fields of AQI emergencies; ``{aqi}`` is the value as sent."""
    return df.withColumns(
        {
            "alert_type": F.lit("AQI_EMERGENCY"),
            "severity": F.lit("CRITICAL"),
            "location": F.format_string("%s / %s", F.col("zone"), F.col("sensor_id")),
            "message": F.format_string("Air quality emergency detected in %s: AQI %s.", F.col("zone"), F.col("aqi_text")),
        }
    )


def pair_observations(pings: DataFrame, max_age_ms: int = config.BUNCHING_MAX_AGE_MS) -> DataFrame:
    """Each ping paired with the latest earlier position of every other bus on its route, if at most ``max_age_ms`` older.

    Pings are cut into ``max_age_ms`` chunks: a partner can only come from
    the ping's chunk or the one before. Each ping is first matched with the
    buses active on its route in those two chunks (one row per ping and
    candidate bus, the size of the answer), then an as-of scan per
    ``(route, other bus, chunk)`` finds that bus's latest earlier position.
    No step enumerates all ping pairs of a route.
    """
    chunk = F.floor(F.col("timestamp") / F.lit(max_age_ms)).cast("bigint")
    p = reuse(pings.filter(F.col("timestamp").isNotNull() & F.col("route_id").isNotNull() & F.col("bus_id").isNotNull()).withColumn("_c", chunk))
    # A bus is a candidate partner in its own chunk and in the next one.
    both_chunks = F.explode(F.array(F.col("_c"), F.col("_c") + 1)).alias("_c")
    active = p.select("route_id", both_chunks, F.col("bus_id").alias("other_bus_id")).distinct()
    probes = p.join(active, ["route_id", "_c"]).filter(F.col("other_bus_id") != F.col("bus_id"))
    probe_rows = probes.select(
        "route_id", "other_bus_id", "_c", "timestamp", "partition_no", "msg_offset", "bus_id", "lat", "lon",
        F.lit(1).alias("_probe"),
        F.lit(None).cast("struct<ts:bigint,lat:double,lon:double>").alias("_pos"),
    )
    pos = p.select(
        "route_id", F.col("bus_id").alias("other_bus_id"), both_chunks, "timestamp", "partition_no", "msg_offset",
        F.lit(None).cast("string").alias("bus_id"), F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lon"),
        F.lit(0).alias("_probe"),
        F.struct(F.col("timestamp").alias("ts"), F.col("lat").alias("lat"), F.col("lon").alias("lon")).alias("_pos"),
    )
    w = Window.partitionBy("route_id", "other_bus_id", "_c").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = probe_rows.unionByName(pos).withColumn("_last", F.last("_pos", ignorenulls=True).over(w))
    obs = scanned.filter((F.col("_probe") == 1) & F.col("_last").isNotNull() & (F.col("timestamp") - F.col("_last.ts") <= max_age_ms))
    return obs.select(
        "partition_no",
        "msg_offset",
        "route_id",
        "bus_id",
        "other_bus_id",
        "timestamp",
        F.col("_last.ts").alias("other_timestamp"),
        geo.haversine_m(F.col("lat"), F.col("lon"), F.col("_last.lat"), F.col("_last.lon")).alias("distance_m"),
    )


def _bunching_fold(observations: str, start: str, distance_m: float, duration_ms: int) -> str:
    """SQL of a pass through sorted observations from a given start time: the start time after them and the alerting ones."""
    return f"""aggregate({observations},
        named_struct('start', cast({start} as bigint), 'alerts', slice(obs, 1, 0)),
        (acc, x) -> case
            when x.distance_m >= {distance_m} then named_struct('start', cast(null as bigint), 'alerts', acc.alerts)
            when acc.start is null then named_struct('start', x.timestamp, 'alerts', acc.alerts)
            when x.timestamp - acc.start >= {duration_ms} then named_struct('start', x.timestamp, 'alerts', array_append(acc.alerts, x))
            else acc end)"""


def bunching_alerts(
    observations: DataFrame,
    distance_m: float = config.BUNCHING_DISTANCE_M,
    duration_ms: int = config.BUNCHING_DURATION_MS,
    bucket_ms: int = sequence.MAX_BUCKET_MS,
) -> DataFrame:
    """Alerts from pair observations: per unordered pair, each further ``duration_ms`` spent under ``distance_m``.

    A far observation clears the pair's start time and an alerting one moves
    it, so observations must be taken in order. They are, but only within a
    time bucket: two buses parked side by side for days never make one long
    list. What a bucket does to the start time it is given depends only on the
    first observation that alerts. So its summary says, for each one that may
    be the first, with which start time the bucket ends, and a pair's summaries
    are chained to find where every bucket begins.
    """
    fold = lambda obs, start: _bunching_fold(obs, start, distance_m, duration_ms)
    keys = ["route_id", "_a", "_b"]
    pair = [F.least("bus_id", "other_bus_id").alias("_a"), F.greatest("bus_id", "other_bus_id").alias("_b")]
    df = observations.filter("distance_m IS NOT NULL").select("*", *pair, sequence.bucket_of(F.col("timestamp"), bucket_ms).alias("_bucket"))
    item = F.struct(*[F.col(c) for c in ORDER], "bus_id", "other_bus_id", "distance_m")
    buckets = reuse(df.groupBy(*keys, "_bucket").agg(F.array_sort(F.collect_list(item)).alias("obs"), F.min("distance_m").alias("_nearest")))

    # Up to its first far observation a bucket depends on the start time that it is given.
    far = F.array_position(F.transform("obs", lambda x: x["distance_m"] >= distance_m), True)
    parts = buckets.select(*keys, "_bucket", "obs", far.alias("far")).withColumn("head", F.expr("if(far = 0, obs, slice(obs, 1, int(far) - 1))"))
    summary = parts.select(*keys, F.struct(
        "_bucket",
        F.expr(fold("obs", "null") + ".start").alias("from_none"),
        (F.col("far") > 0).alias("clears"),
        F.expr(f"if(far > 0, {fold('slice(obs, greatest(int(far), 1), size(obs))', 'null')}.start, null)").alias("after_far"),
        F.expr(f"""transform(
            slice(head, 1, size(filter(head, x -> x.timestamp < head[0].timestamp + {duration_ms})) + 1),
            (first, i) -> named_struct('at', first.timestamp, 'ends', {fold('slice(obs, i + 2, size(obs))', 'first.timestamp')}.start))""").alias("alerting"),
    ).alias("s"))
    chained = summary.groupBy(*keys).agg(F.sort_array(F.collect_list("s")).alias("s")).filter(F.size("s") > 1)
    starts = F.expr(f"""aggregate(s,
        named_struct('start', cast(null as bigint), 'given', cast(array() as array<struct<_bucket: bigint, _start: bigint>>)),
        (acc, b) -> named_struct(
            'start', case
                when acc.start is null then b.from_none
                when exists(b.alerting, x -> x.at - acc.start >= {duration_ms}) then filter(b.alerting, x -> x.at - acc.start >= {duration_ms})[0].ends
                when b.clears then b.after_far
                else acc.start end,
            'given', if(acc.start is null, acc.given, array_append(acc.given, named_struct('_bucket', b._bucket, '_start', acc.start)))),
        acc -> acc.given)""")
    given = chained.select(*keys, F.inline(starts))
    close = buckets.filter(F.col("_nearest") < distance_m).join(given, [*keys, "_bucket"], "left")
    return close.select("route_id", F.explode(F.expr(fold("obs", "_start") + ".alerts")).alias("a")).select("route_id", "a.*")


def bunching_incident(df: DataFrame) -> DataFrame:
    """Incident fields of bunching alerts; the distance is the current one, to one decimal."""
    return df.withColumns(
        {
            "alert_type": F.lit("BUS_BUNCHING"),
            "severity": F.lit("WARNING"),
            "location": F.format_string("Route %s", F.col("route_id")),
            "message": F.format_string(
                "Bus bunching detected on route %s between %s and %s with no more than %sm separation.",
                F.col("route_id"), F.col("bus_id"), F.col("other_bus_id"), geo.one_decimal(F.col("distance_m")),
            ),
        }
    )
