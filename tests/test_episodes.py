"""Episodes and duties against plain loops over the same rows."""

from __future__ import annotations

import math
from collections import defaultdict

from civicstream.operators.sequence import episodes
from civicstream.plans import transit

PAUSE = 600_000


def _runs(rows, key, order):
    """Rows of each key in order, cut where one comes more than ``PAUSE`` after the one before."""
    by_key = defaultdict(list)
    for r in rows:
        if r.timestamp is not None:
            by_key[key(r)].append(r)
    for k, mine in by_key.items():
        run = []
        for r in sorted(mine, key=order):
            if run and r.timestamp - run[-1].timestamp > PAUSE:
                yield k, run
                run = []
            run.append(r)
        yield k, run


def test_episodes_on_edges(spark):
    times = [-700_001, -100_001, 0, 599_999, 1_199_999, 1_800_000, 1_800_000, None, 2**63 - 1, -(2**63)]
    df = spark.createDataFrame([("a", t, "x") for t in times] + [(None, 5, "y")], "k string, t long, s string")
    got = {(r.k, r.start_ts, r.end_ts, r.rows, r.s) for r in episodes(df, ["k"], "t", PAUSE, "s").collect()}
    assert got == {
        ("a", -(2**63), -(2**63), 1, "x"), ("a", -700_001, 1_199_999, 5, "x"), ("a", 1_800_000, 1_800_000, 2, "x"), ("a", 2**63 - 1, 2**63 - 1, 1, "x"), (None, 5, 5, 1, "y"),
    }


def _metres(a, b):
    p, q = math.radians(a.lat), math.radians(b.lat)
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b.lon - a.lon) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def test_bus_duty_log(spark, odd_dir):
    rows = transit.bus_route_enrichment(spark, odd_dir).collect()
    got = {(r.bus_id, r.route_id, r.start_ts): r for r in transit.bus_duty_log(spark, odd_dir).collect()}
    want = list(_runs(rows, lambda r: (r.bus_id, r.route_id), lambda r: (r.timestamp, r.partition_no, r.msg_offset)))
    assert len(got) == len(want) > 0
    for (bus, route), run in want:
        g, metres = got[bus, route, run[0].timestamp], sum(_metres(a, b) for a, b in zip(run, run[1:], strict=False) if None not in (a.lat, a.lon, b.lat, b.lon))
        assert (g.route_name, g.end_ts, g.pings) == (run[0].route_name, run[-1].timestamp, len(run))
        assert math.isclose(g.distance_m, metres, rel_tol=1e-6, abs_tol=1e-3)
        took = run[-1].timestamp - run[0].timestamp
        assert g.travel_speed_kmh is None if not took else math.isclose(g.travel_speed_kmh, 3600 * metres / took, rel_tol=1e-6, abs_tol=1e-3)
