"""Register anomalies, terminal headways, sensor drift and the monthly report against plain loops."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from civicstream.operators.sequence import bucket_of, previous_row
from tests import model

EPOCH = dt.datetime(1970, 1, 1)


def _date(ms: int) -> dt.date:
    return (EPOCH + dt.timedelta(milliseconds=ms)).date()


def _hour(ms: int) -> dt.datetime:
    return EPOCH + dt.timedelta(hours=ms // 3_600_000)


def _close(a, b) -> bool:
    return a == b or None not in (a, b) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


@pytest.mark.parametrize("width", [1, 10, 10_000])
def test_previous_row(spark, width):
    rows = [("a", t, i) for i, t in enumerate([5, -3, 5, 70, 71, 9_000, 9_001, 12])] + [("b", 1, 0), (None, 4, 0)]
    df = spark.createDataFrame(rows, "k string, t long, i int")
    from pyspark.sql import functions as F

    df = df.withColumn("b", bucket_of(F.col("t"), width))
    found = {(r.k, r.t, r.i): r.before and tuple(r.before) for r in previous_row(df, ["k"], ["t", "i"], "b", F.struct("t", "i"), "before").collect()}
    ordered = sorted(r[1:] for r in rows if r[0] == "a")
    assert {k[1:]: v for k, v in found.items() if k[0] == "a"} == dict(zip(ordered, [None, *ordered], strict=False))
    assert found["b", 1, 0] is None


def plain_anomalies(data_dir: str) -> dict:
    readings = set()
    for table in ("smart_meter_raw", "meter_gateway_raw"):
        for r, p in model.accepted_payloads(data_dir, "smart_meters", table):
            arrived = int((r["broker_ts"].replace(tzinfo=None) - EPOCH) / dt.timedelta(milliseconds=1))
            ts, kwh = p["timestamp"], p["kwh_reading"]
            if model.is_int(ts) and model.is_num(kwh) and math.isfinite(kwh) and arrived - 31_536_000_000 <= ts <= arrived + 300_000:
                readings.add((str(p["meter_id"]), ts, float(kwh)))
    found, before = defaultdict(lambda: ([], [])), {}
    for meter, ts, kwh in sorted(readings):
        if meter in before:
            rise, hours = kwh - before[meter][1], max(1, -(-(ts - before[meter][0]) // 3_600_000))
            if rise < 0:
                found[meter, _date(ts)][0].append(-rise)
            elif rise > 50 * hours:
                found[meter, _date(ts)][1].append(rise)
        before[meter] = ts, kwh
    return {k: (len(a), len(b), max(a, default=None), max(b, default=None)) for k, (a, b) in found.items()}


def plain_headways(data_dir: str, pings: list) -> dict:
    terminals: dict = {}
    for row in sorted(pq.read_table(f"{data_dir}/terminal_positions.parquet").to_pylist(), key=lambda r: r["survey_no"]):
        terminals[row["route_id"]] = (row["lat"], row["lon"])
    last_ping, last_arrival, gaps = {}, {}, defaultdict(list)
    for p in sorted((p for p in pings if p.timestamp is not None), key=lambda p: (p.timestamp, p.partition_no, p.msg_offset)):
        lat, lon = terminals.get(p.route_id, (None, None))
        if lat is None or lon is None:
            continue
        near = model.haversine(p.lat, p.lon, lat, lon) < 200
        was_near, before = last_ping.get((p.route_id, p.bus_id), (False, 0))
        last_ping[p.route_id, p.bus_id] = near, p.timestamp
        if near and not (was_near and p.timestamp - before <= 600_000):
            if p.route_id in last_arrival and _date(last_arrival[p.route_id]) == _date(p.timestamp):
                gaps[p.route_id, _hour(p.timestamp)].append((p.timestamp - last_arrival[p.route_id]) / 1000)
            last_arrival[p.route_id] = p.timestamp
    return gaps
