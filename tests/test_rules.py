"""Boundary cases of the rules on small landed tables built by the tests.

All payloads below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from civicstream import config
from civicstream.operators import detectors
from civicstream.operators import validation as val
from civicstream.plans import feeds, transit
from tests import model

BASE_TS = dt.datetime(2026, 9, 14, tzinfo=dt.timezone.utc)
BUS = {"bus_id": "BUS-700312", "route_id": "R7044", "lat": -33.25, "lon": 151.5, "speed_kmh": 27.5, "timestamp": 1789430400000}


def landed_rows(spark, values, partition=0):
    """A landed table: one record per value (str = JSON text, bytes = raw bytes, None = tombstone)."""
    rows = []
    for i, v in enumerate(values):
        b = v.encode("utf-8") if isinstance(v, str) else v
        rows.append((partition, i, None, b, BASE_TS + dt.timedelta(seconds=i)))
    return spark.createDataFrame(rows, "partition_no int, msg_offset bigint, msg_key binary, msg_value binary, broker_ts timestamp")


def reasons(spark, feed, payloads):
    raw = landed_rows(spark, [p if isinstance(p, (str, bytes)) or p is None else json.dumps(p) for p in payloads]).withColumn("source_topic", F.lit(feed))
    out = feeds.decoded_feed(raw, feed).orderBy("msg_offset").select("error_reason").collect()
    return [r.error_reason for r in out]


def test_bus_rules(spark):
    got = reasons(spark, config.BUS_GPS, [
        BUS,
        {k: v for k, v in BUS.items()},
        {**BUS, "lat": -91.5},
        {"route_id": "R7044"},
        {**BUS, "lat": None},
        {**BUS, "lat": -91.5, "lon": 200.25, "speed_kmh": 133.5},
        {**BUS, "lat": "-33.25"},
        {**BUS, "speed_kmh": True},
        {**BUS, "bus_id": " "},
        {**BUS, "bus_id": ""},
    ])
    assert got[0] is None and got[1] is None
    assert got[2] == "Latitude -91.5 out of bounds [-90.0, 90.0]"
    assert "Missing bus_id" in got[3]
    assert got[4] == "Latitude None out of bounds [-90.0, 90.0]"
    assert got[5] == "Latitude -91.5 out of bounds [-90.0, 90.0]; Longitude 200.25 out of bounds [-180.0, 180.0]; Speed 133.5 km/h is impossible"
    assert got[6] == "Latitude -33.25 out of bounds [-90.0, 90.0]"
    assert got[7] is None
    assert got[8] is None
    assert got[9] == "Missing bus_id"


def test_air_rules(spark):
    base = {"sensor_id": "AQ-1", "zone": "Zone-A", "timestamp": 1}
    got = reasons(spark, config.AIR_QUALITY, [
        {**base, "aqi": 0}, {**base, "aqi": 500}, {**base, "aqi": 500.9}, {**base, "aqi": 501},
        {**base, "aqi": None}, {**base, "aqi": "143"}, {**base, "aqi": "high"}, {**base, "aqi": -0.5}, {**base, "aqi": 1e7},
    ])
    assert got[:3] == [None, None, None]
    assert got[3] == "AQI reading 501 is out of range [0, 500]"
    assert got[4] == "AQI reading is null/missing due to sensor timeout"
    assert got[5] is None
    assert got[6] == "AQI reading is null/missing due to sensor timeout"
    assert got[7] is None
    assert got[8] == "AQI reading 10000000.0 is out of range [0, 500]"


def test_meter_and_traffic_rules(spark):
    m = {"meter_id": "M", "ward_id": "W", "timestamp": 1, "kwh_reading": 0, "voltage": 180, "power_factor": 0}
    got = reasons(spark, config.SMART_METERS, [m, {**m, "voltage": 260, "power_factor": 1}, {**m, "kwh_reading": -10.0, "voltage": 300.0}, {**m, "voltage": "230"}])
    assert got[0] is None and got[1] is None
    assert got[2] == "kWh reading -10.0 cannot be negative; Voltage 300.0 is out of bounds [180, 260]"
    assert got[3] == "Voltage 230 is out of bounds [180, 260]"
    t = {"junction_id": "J", "zone": "Z", "timestamp": 1}
    got = reasons(spark, config.TRAFFIC_SIGNALS, [{**t, "avg_wait_sec": -1}, '{"junction_id": "J", "zone": "Z", "timestamp": 1, "avg_wait_sec": NaN}', {**t}, {**t, "avg_wait_sec": "12"}])
    assert got == ["avg_wait_sec cannot be negative", None, "Missing avg_wait_sec", None]


def test_malformed_values(spark):
    # Deliberately damaged message values, made up for the test.
    got = reasons(spark, config.BUS_GPS, [None, b"\xff\xfe{}", "", "   ", "[]", "42", "null", '{"bus_id": "B"', '"heartbeat"'])
    assert got == ["Malformed message"] * 9


def _traffic(spark, waits, junction="J1"):
    rows = [(0, i, junction, "Zone-C", float(w) if w is not None else None, None, i * 1000) for i, w in enumerate(waits)]
    return spark.createDataFrame(rows, "partition_no int, msg_offset bigint, junction_id string, zone string, avg_wait_sec double, vehicle_count bigint, timestamp bigint")


@pytest.mark.parametrize("waits,alerts", [
    ([181, 180, 181, 181], []),
    ([200] * 7, [2, 5]),
    ([200, float("nan"), 200, 200, 200], [4]),
])
def test_gridlock_cases(spark, waits, alerts):
    got = sorted(r.msg_offset for r in detectors.gridlock_scan(_traffic(spark, waits), 2_000).filter("alert").collect())
    assert got == alerts


def _breaches(spark, seconds, level=350):
    rows = [(0, i, "S1", "Zone-A", float(level), str(level), s * 1000) for i, s in enumerate(seconds)]
    return spark.createDataFrame(rows, "partition_no int, msg_offset bigint, sensor_id string, zone string, aqi_value double, aqi_text string, timestamp bigint")


@pytest.mark.parametrize("seconds,emitted", [([0], [0]), ([0, 60], [60]), ([0, 120], [120]), ([0, 60, 150, 200], [60, 150, 200])])
def test_aqi_timer_cases(spark, seconds, emitted):
    got = sorted(r.timestamp // 1000 for r in detectors.aqi_emergency(_breaches(spark, seconds)).collect())
    assert got == emitted


def test_aqi_300_is_not_a_breach(spark):
    assert detectors.aqi_breaches(_breaches(spark, [0], level=300)).count() == 0


def _obs(spark, obs):
    rows = [(0, i, "R1", a, b, t * 1000, d) for i, (a, b, t, d) in enumerate(obs)]
    return spark.createDataFrame(rows, "partition_no int, msg_offset bigint, route_id string, bus_id string, other_bus_id string, timestamp bigint, distance_m double")


def test_bunching_cases(spark):
    close = 100.0
    got = [r.timestamp // 1000 for r in detectors.bunching_alerts(_obs(spark, [("B", "A", 1, close), ("A", "B", 300, close), ("B", "A", 301, close), ("A", "B", 601, close)])).collect()]
    assert sorted(got) == [301, 601]
    got = [r.timestamp // 1000 for r in detectors.bunching_alerts(_obs(spark, [("B", "A", 1, close), ("A", "B", 450, close), ("B", "A", 601, close)])).collect()]
    assert got == [450]
    got = detectors.bunching_alerts(_obs(spark, [("B", "A", 1, close), ("A", "B", 100, 500.0), ("A", "B", 200, close), ("B", "A", 400, close)])).count()
    assert got == 0


def test_route_lookup_last_line_wins(spark):
    sched = spark.createDataFrame([(2, " R1 ", "Old", "T", "06:00"), (3, "R1", "New", "", "07:00"), (4, None, "x", "y", "z")],
                                  "line_no bigint, route_id string, route_name string, terminal string, scheduled_arrival_time string")
    lk = transit.route_lookup(sched)
    assert [tuple(r) for r in lk.collect()] == [("R1", "New", "", "07:00")]
    pings = spark.createDataFrame([("R1",), ("R9",), (None,)], "route_id string")
    got = sorted((r.route_id or "", r.enrichment_status) for r in transit.enrich(pings, lk).collect())
    assert got == [("", "UNMAPPED_ROUTE"), ("R1", "SUCCESS"), ("R9", "UNMAPPED_ROUTE")]


def test_text_after_the_object_is_malformed(spark):
    good = json.dumps(BUS)
    nested = json.dumps({**BUS, "note": {"a": "} x"}, "more": 1})
    values = [good, f"{good} trailing", good + good, f"{good},{good}", nested, f" {good}\n", "42 1", "[] x", "[]"]
    raw = landed_rows(spark, values).withColumn("source_topic", F.lit(config.BUS_GPS))
    got = [r.status for r in val.decode_records(raw, config.BUS_GPS).orderBy("msg_offset").collect()]
    assert got == ["ok", "bad_json", "bad_json", "bad_json", "ok", "ok", "bad_json", "bad_json", "not_object"]


def test_dates_out_of_range_are_null(spark):
    from civicstream.functions import json_values as jv

    df = spark.createDataFrame([(1_789_430_400_000,), (1_789_430_400_000_000_000,), (None,)], "ms bigint")
    got = [(r.d and str(r.d), r.t is not None) for r in df.select(jv.utc_date(F.col("ms")).alias("d"), jv.epoch_ms_to_timestamp(F.col("ms")).alias("t")).collect()]
    assert got == [("2026-09-15", True), (None, False), (None, False)]


def test_unused_feed_passes(spark):
    raw = landed_rows(spark, ['{"x": 1}']).withColumn("source_topic", F.lit("other"))
    decoded = val.decode_records(raw, config.BUS_GPS)
    assert decoded.first().status == "ok"
    assert os.environ["TEST_DATA_DIR"]


def test_timetable_and_zone_csv(spark, scratch_dir):
    from civicstream.sources import landed

    # A made-up timetable file with a padded repeat of one route.
    path = os.path.join(scratch_dir, "route_schedule.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("route_id,route_name,terminal,scheduled_arrival_time\n")
        f.write("R1,North Line,North Depot,06:00\n")
        f.write("R2,South Line,,07:15\n")
        f.write(" R1 ,North Line , North Depot,\t06:30\n")
    lk = {r.route_id: tuple(r) for r in transit.route_lookup(landed.read_route_schedule_csv(spark, path)).collect()}
    assert lk == {"R1": ("R1", "North Line", "North Depot", "06:30"), "R2": ("R2", "South Line", "", "07:15")}
    zpath = os.path.join(scratch_dir, "zone_profile.csv")
    with open(zpath, "w", encoding="utf-8") as f:
        f.write("zone,zone_name,population,number_schools\nZone-A,Alpha,1000,3\nZone-B,Beta,,2\n")
    zones = landed.read_zone_profile_csv(spark, zpath).orderBy("zone").collect()
    assert [tuple(z) for z in zones] == [("Zone-A", "Alpha", 1000, 3), ("Zone-B", "Beta", None, 2)]


def test_numbers_of_any_size_print_as_the_devices_wrote_them(spark):
    big = [10**15, 2**63, -(2**63) - 1, 12345678901234567890123, -(10**42) - 7, 1e22, -12345678901234567890123.5, 1e300]
    for feed, field, sent in ((config.BUS_GPS, "lat", BUS), (config.AIR_QUALITY, "aqi", {"sensor_id": "s", "zone": "z", "timestamp": 1}),
                              (config.SMART_METERS, "voltage", {"meter_id": "m", "ward_id": "w", "timestamp": 1, "kwh_reading": 1, "power_factor": 1})):
        payloads = [{**sent, field: v} for v in big]
        assert reasons(spark, feed, payloads) == ["; ".join(model.errors(feed, p)) for p in payloads]
    meters = [{"meter_id": "m", "ward_id": "w", "timestamp": 1, "kwh_reading": -(10**30), "voltage": 200, "power_factor": 1}]
    assert reasons(spark, config.SMART_METERS, meters) == [f"kWh reading -{10**30} cannot be negative"]


def test_pings_that_repeat_a_field_keep_their_other_fields(spark):
    sent = '{"door_state": "open", "lat": 1, "route_name": "x", "lat": 2, "diag": {"a": [1, null]}, "door_state": "shut", "lat": 3.5}'
    found = spark.createDataFrame([(sent, "Harbour", "Pier", "08:00", "SUCCESS")], "raw string, route_name string, terminal string, scheduled_arrival_time string, enrichment_status string")
    value = json.loads(found.select(transit.enriched_message_value(F.col("raw"))).first()[0])
    assert value == {
        "door_state": "shut", "lat": 3.5, "diag": {"a": [1, None]},
        "route_name": "Harbour", "terminal": "Pier", "scheduled_arrival_time": "08:00", "enrichment_status": "SUCCESS",
    }
