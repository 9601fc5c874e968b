"""Use of a licence's time against a sweep over its trips; repositioning against the idle gaps."""

from __future__ import annotations

from collections import defaultdict

import pytest

from lodestar.operators.trips import utilization
from lodestar.plans import trips as P

HOUR = 3_600_000


def _sweep(trips: list) -> tuple:
    instants = sorted({t for trip in trips for t in trip})
    running = [sum(a <= t < b for a, b in trips) for t in instants]
    busy = sum(v - t for t, v, n in zip(instants, instants[1:], running) if n)
    return len(trips), busy, instants[-1] - instants[0], max(running)


def test_utilization_of_small_rows(spark):
    rows = [("a", 0, 2 * HOUR), ("a", HOUR, 2 * HOUR), ("a", HOUR, 2 * HOUR), ("a", 3 * HOUR, 3 * HOUR + 5), ("b", 10, 20), ("b", 20, 30),
            ("b", 50, 50), (None, HOUR - 1, HOUR + 1), (None, -5, 5), ("c", 9, 3)]
    got = {r.license: tuple(r)[1:] for r in utilization(spark.createDataFrame(rows, "license string, pickup_ms long, dropoff_ms long")).collect()}
    trips = defaultdict(list)
    for name, start, end in rows:
        if end > start:
            trips[name].append((start, end))
    assert set(got) == {"a", "b", None}
    for name, mine in trips.items():
        n, busy, span, most = _sweep(mine)
        assert got[name] == (n, busy, span, pytest.approx(busy / span), most)


def test_dwell_adds_up_to_idle_gaps(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    license_of = {r.row_id: r.license for r in P.license_sessions(spark, data_dir).collect()}
    pickup = {r.row_id: r.pickup_zone for r in P.trip_zone_assignment(spark, data_dir).collect()}
    expected = defaultdict(lambda: (0, 0))
    for r in P.idle_gaps(spark, data_dir).where("seconds > 0").collect():
        key = license_of[r.row_id], r.zone, pickup[r.next_row_id]
        expected[key] = expected[key][0] + 1, expected[key][1] + r.seconds
    assert {(r.license, r.dropoff_zone, r.pickup_zone): (r.gaps, r.idle_seconds) for r in P.trip_zone_dwell(spark, data_dir).collect()} == expected
