"""Row-by-row models of the job rules, used as brute-force oracles in tests.

They read the same Parquet tables with pyarrow and apply the rules in plain
Python, one record at a time.
"""

from __future__ import annotations

import json
import math
import os

import pyarrow.parquet as pq

RAW = {"bus_gps": "bus_gps_raw", "traffic_signals": "traffic_signal_raw", "air_quality": "air_quality_raw", "smart_meters": "smart_meter_raw"}


def load_records(data_dir: str, feed: str, table: str | None = None) -> list[dict]:
    """Distinct landed records of a feed (first copy of each partition/offset)."""
    t = pq.read_table(os.path.join(data_dir, (table or RAW[feed]) + ".parquet")).to_pylist()
    seen, out = set(), []
    for r in t:
        k = (r["partition_no"], r["msg_offset"])
        if k in seen:
            continue
        seen.add(k)
        out.append(r)
    return out


def decode(value: bytes | None):
    """(status, text, payload) of a message value."""
    if value is None:
        return "tombstone", None, None
    raw = bytes(value)
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", raw.decode("utf-8", errors="replace"), None
    try:
        obj = json.loads(text)
    except ValueError:
        return "bad_json", text, None
    if not isinstance(obj, dict):
        return "not_object", text, None
    return "ok", text, obj


def _missing(v) -> bool:
    return v is None or v == ""


def _num_or_bool(v):
    if isinstance(v, bool):
        return float(v)
    if isinstance(v, (int, float)):
        return float(v)
    return None


def coerced(v):
    """Number from a number, boolean or numeric text; None otherwise."""
    if v is None:
        return None
    if isinstance(v, (bool, int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v.strip()) if v.strip() else None
        except ValueError:
            return None
    return None


def fmt(v) -> str:
    """Python's own rendering of a decoded JSON value in an f-string."""
    return f"{v}"


def _range(v, lo, hi) -> bool:
    x = _num_or_bool(v)
    return x is not None and lo <= x <= hi


def errors(feed: str, p: dict) -> list[str]:
    e = []
    if feed == "air_quality":
        for f in ("sensor_id", "zone"):
            if _missing(p.get(f)):
                e.append(f"Missing {f}")
        if p.get("timestamp") is None:
            e.append("Missing timestamp")
        a = coerced(p.get("aqi"))
        if a is None:
            e.append("AQI reading is null/missing due to sensor timeout")
        elif not (-1 < a < 501):
            e.append(f"AQI reading {fmt(p['aqi'])} is out of range [0, 500]")
    elif feed == "bus_gps":
        for f in ("bus_id", "route_id"):
            if _missing(p.get(f)):
                e.append(f"Missing {f}")
        if p.get("timestamp") is None:
            e.append("Missing timestamp")
        if not _range(p.get("lat"), -90, 90):
            e.append(f"Latitude {fmt(p.get('lat'))} out of bounds [-90.0, 90.0]")
        if not _range(p.get("lon"), -180, 180):
            e.append(f"Longitude {fmt(p.get('lon'))} out of bounds [-180.0, 180.0]")
        if not _range(p.get("speed_kmh"), 0, 120):
            e.append(f"Speed {fmt(p.get('speed_kmh'))} km/h is impossible")
    elif feed == "smart_meters":
        for f in ("meter_id", "ward_id"):
            if _missing(p.get(f)):
                e.append(f"Missing {f}")
        if p.get("timestamp") is None:
            e.append("Missing timestamp")
        k = coerced(p.get("kwh_reading"))
        if k is None:
            e.append("kWh reading is missing")
        elif k < 0:
            e.append(f"kWh reading {fmt(p['kwh_reading'])} cannot be negative")
        if not _range(p.get("voltage"), 180, 260):
            e.append(f"Voltage {fmt(p.get('voltage'))} is out of bounds [180, 260]")
        if not _range(p.get("power_factor"), 0, 1):
            e.append(f"Power factor {fmt(p.get('power_factor'))} is out of bounds [0, 1]")
    elif feed == "traffic_signals":
        for f in ("junction_id", "zone"):
            if _missing(p.get(f)):
                e.append(f"Missing {f}")
        if p.get("timestamp") is None:
            e.append("Missing timestamp")
        w = coerced(p.get("avg_wait_sec"))
        if w is None:
            e.append("Missing avg_wait_sec")
        elif w < 0:
            e.append("avg_wait_sec cannot be negative")
    return e


def verdicts(data_dir: str, feed: str) -> dict:
    """{(partition, offset): error_reason or None}."""
    out = {}
    for r in load_records(data_dir, feed):
        status, _, p = decode(r["msg_value"])
        if status != "ok":
            out[(r["partition_no"], r["msg_offset"])] = "Malformed message"
        else:
            e = errors(feed, p)
            out[(r["partition_no"], r["msg_offset"])] = "; ".join(e) if e else None
    return out


def accepted_payloads(data_dir: str, feed: str, table: str | None = None) -> list[tuple[dict, dict]]:
    """(record, payload) for accepted records."""
    out = []
    for r in load_records(data_dir, feed, table):
        status, _, p = decode(r["msg_value"])
        if status == "ok" and not errors(feed, p):
            out.append((r, p))
    return out


def is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def is_num(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def isnan(x) -> bool:
    return isinstance(x, float) and math.isnan(x)


def _order(rp):
    r, p = rp
    return (p["timestamp"], r["partition_no"], r["msg_offset"])


def gridlock_alerts(data_dir: str) -> set:
    rows = [rp for rp in accepted_payloads(data_dir, "traffic_signals") if is_int(rp[1].get("timestamp"))]
    cnt, out = {}, set()
    for r, p in sorted(rows, key=_order):
        j = p["junction_id"]
        w = coerced(p["avg_wait_sec"])
        if w is not None and not math.isnan(w) and w > 180:
            cnt[j] = cnt.get(j, 0) + 1
        else:
            cnt[j] = 0
        if cnt[j] == 3:
            out.add((r["partition_no"], r["msg_offset"]))
            cnt[j] = 0
    return out


def aqi_alerts(data_dir: str) -> set:
    rows = [rp for rp in accepted_payloads(data_dir, "air_quality") if is_int(rp[1].get("timestamp"))]
    by_sensor = {}
    for r, p in sorted(rows, key=_order):
        a = coerced(p.get("aqi"))
        if isinstance(p.get("aqi"), bool):
            continue
        if a is not None and not math.isnan(a) and a > 300:
            by_sensor.setdefault(p["sensor_id"], []).append((p["timestamp"], r["partition_no"], r["msg_offset"]))
    out = set()
    for seq in by_sensor.values():
        for b in seq:
            last = max(x for x in seq if b[0] <= x[0] <= b[0] + 120000)
            out.add((last[1], last[2]))
    return out


def pair_observations(data_dir: str) -> dict:
    """{(partition, offset, other_bus): (other_timestamp, distance_m)}."""
    rows = [rp for rp in accepted_payloads(data_dir, "bus_gps") if is_int(rp[1].get("timestamp"))]
    latest, out = {}, {}
    for r, p in sorted(rows, key=_order):
        route, bus = p["route_id"], p["bus_id"]
        seen = latest.setdefault(route, {})
        for other, q in seen.items():
            if other == bus:
                continue
            if abs(p["timestamp"] - q["timestamp"]) <= 600000:
                out[(r["partition_no"], r["msg_offset"], other)] = (q["timestamp"], haversine(float(p["lat"]), float(p["lon"]), float(q["lat"]), float(q["lon"])))
        seen[bus] = p
    return out


def haversine(lat1, lon1, lat2, lon2, r=6371000.0):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dphi, dl = math.radians(lat2 - lat1), math.radians(lon2 - lon1)
    a = math.sin(dphi / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * r * math.atan2(math.sqrt(a), math.sqrt(1 - a))


def bunching_alerts(data_dir: str) -> dict:
    """{(partition, offset, other_bus): message}."""
    rows = [rp for rp in accepted_payloads(data_dir, "bus_gps") if is_int(rp[1].get("timestamp"))]
    latest, start, out = {}, {}, {}
    for r, p in sorted(rows, key=_order):
        route, bus = p["route_id"], p["bus_id"]
        seen = latest.setdefault(route, {})
        for other, q in seen.items():
            if other == bus or abs(p["timestamp"] - q["timestamp"]) > 600000:
                continue
            d = haversine(float(p["lat"]), float(p["lon"]), float(q["lat"]), float(q["lon"]))
            key = (route, min(bus, other), max(bus, other))
            if d >= 200:
                start.pop(key, None)
            elif key not in start:
                start[key] = p["timestamp"]
            elif p["timestamp"] - start[key] >= 300000:
                out[(r["partition_no"], r["msg_offset"], other)] = (
                    f"Bus bunching detected on route {route} between {bus} and {other} with no more than {d:.1f}m separation."
                )
                start[key] = p["timestamp"]
        seen[bus] = p
    return out


def _arrival(rp):
    r, _ = rp
    return (r["broker_ts"], r["partition_no"], r["msg_offset"])


def stream_gridlock_alerts(data_dir: str) -> set:
    """Gridlock in arrival order (late records processed)."""
    rows = accepted_payloads(data_dir, "traffic_signals")
    cnt, out = {}, set()
    for r, p in sorted(rows, key=_arrival):
        j = p["junction_id"]
        w = coerced(p["avg_wait_sec"])
        cnt[j] = cnt.get(j, 0) + 1 if (w is not None and not math.isnan(w) and w > 180) else 0
        if cnt[j] == 3:
            out.add((r["partition_no"], r["msg_offset"]))
            cnt[j] = 0
    return out


def stream_bunching_alerts(data_dir: str) -> set:
    """Bunching in arrival order: {(partition, offset, other_bus)}."""
    rows = [rp for rp in accepted_payloads(data_dir, "bus_gps") if is_int(rp[1].get("timestamp"))]
    latest, start, out = {}, {}, set()
    for r, p in sorted(rows, key=_arrival):
        route, bus = p["route_id"], p["bus_id"]
        seen = latest.setdefault(route, {})
        for other, q in seen.items():
            if other == bus or abs(p["timestamp"] - q["timestamp"]) > 600000:
                continue
            d = haversine(float(p["lat"]), float(p["lon"]), float(q["lat"]), float(q["lon"]))
            key = (route, min(bus, other), max(bus, other))
            if d >= 200:
                start.pop(key, None)
            elif key not in start:
                start[key] = p["timestamp"]
            elif p["timestamp"] - start[key] >= 300000:
                out.add((r["partition_no"], r["msg_offset"], other))
                start[key] = p["timestamp"]
        seen[bus] = p
    return out


def stream_aqi_alerts(data_dir: str) -> list:
    """AQI timers with a watermark that moves after every record: emitted (partition, offset), in order."""
    rows = [rp for rp in accepted_payloads(data_dir, "air_quality") if is_int(rp[1].get("timestamp"))]
    pending, timers, out = {}, [], []
    max_ts = None
    for r, p in sorted(rows, key=_arrival):
        s = p["sensor_id"]
        a = p.get("aqi")
        v = None if isinstance(a, bool) else coerced(a)
        if v is not None and not math.isnan(v) and v > 300:
            pending[s] = (r["partition_no"], r["msg_offset"])
            timers.append((p["timestamp"] + 120000, s))
        max_ts = p["timestamp"] if max_ts is None else max(max_ts, p["timestamp"])
        wm = max_ts - 10000
        timers.sort()
        while timers and timers[0][0] <= wm:
            _, ts_sensor = timers.pop(0)
            if pending.get(ts_sensor) is not None:
                out.append(pending.pop(ts_sensor))
    return out
