"""Windowed and grouped jobs compared with plain-Python aggregations of the accepted records."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pytest

from civicstream.plans import  transit
from tests import model

UTC = dt.timezone.utc


def _ts(ms):
    return dt.datetime.fromtimestamp(ms / 1000, UTC).replace(tzinfo=None)


def _naive(v):
    return v.astimezone(UTC).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_route_mapping_coverage(spark, odd_dir):
    lookup = {r.route_id for r in transit.route_schedule_lookup(spark, odd_dir).collect()}
    acc = collections.defaultdict(lambda: [0, set(), []])
    for _, p in model.accepted_payloads(odd_dir, "bus_gps"):
        a = acc[p["route_id"]]
        a[0] += 1
        a[1].add(p["bus_id"])
        if model.is_int(p.get("timestamp")):
            a[2].append(p["timestamp"])
    want = {k: (k in lookup, n, len(b), min(t), max(t)) for k, (n, b, t) in acc.items()}
    got = {r.route_id: (r.mapped, r.pings, r.buses, r.first_ts, r.last_ts) for r in transit.route_mapping_coverage(spark, odd_dir).collect()}
    assert got == want
