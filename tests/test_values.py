"""Reports and streams whose values are compared with plain loops over the decoded records."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from civicstream import config
from civicstream.plans import  transit
from tests import model

EPOCH = dt.datetime(1970, 1, 1)


def _ms(t: dt.datetime) -> int:
    return (t.replace(tzinfo=None) - EPOCH) // dt.timedelta(milliseconds=1)


def _at(ms: int, step: int) -> dt.datetime:
    """Start of the step of ``step`` milliseconds that holds ``ms``."""
    return EPOCH + dt.timedelta(milliseconds=ms // step * step)


def _same(a, b) -> bool:
    return a == b or None not in (a, b) and math.isclose(a, b, rel_tol=1e-9)


HOUR = 3_600_000


@pytest.fixture(scope="session")
def accepted(odd_dir) -> dict:
    return {feed: model.accepted_payloads(odd_dir, feed) for feed in config.FEEDS}


def advisory_rows(data_dir: str, windows: dict) -> list[tuple]:
    """Advisories of ``{(zone, first minute): mean}``."""
    rows = []
    for zone in pq.read_table(f"{data_dir}/zone_profile.parquet").to_pylist():
        for (name, minute), mean in windows.items():
            if name == zone["zone"] and mean > 150:
                start = EPOCH + dt.timedelta(minutes=minute)
                rounded = float(Decimal(repr(mean)).quantize(Decimal("0.01"), ROUND_HALF_UP))
                rows.append((*(zone[c] for c in ("zone", "zone_name", "population", "number_schools")), rounded, str(start), str(start + dt.timedelta(minutes=10))))
    return sorted(rows, key=str)


def test_occupancy_profile(spark, odd_dir):
    hours = defaultdict(list)
    for p in transit.bus_route_enrichment(spark, odd_dir).collect():
        hours[p.route_id, p.route_name, None if p.timestamp is None else _at(p.timestamp, HOUR)].append(p)
    rows = {(r.route_id, r.route_name, r.hour_start and r.hour_start.replace(tzinfo=None)): r for r in transit.bus_occupancy_profile(spark, odd_dir).collect()}
    assert hours and rows.keys() == hours.keys()
    for k, v in hours.items():
        known = [p.occupancy_pct for p in v if p.occupancy_pct is not None]
        assert (rows[k].pings, rows[k].max_occupancy_pct) == (len(v), max(known, default=None))
        assert _same(rows[k].avg_occupancy_pct, sum(known) / len(known) if known else None) and _same(rows[k].avg_speed_kmh, math.fsum(p.speed_kmh for p in v) / len(v))
