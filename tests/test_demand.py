"""Hot spots, demand forecast and pooled trips against plain Python over the same trips."""

from __future__ import annotations

import datetime
import math

import pytest

from lodestar.operators.forecast import weekly_forecast
from lodestar.operators.hot_spots import cell_scores

CELLS = "cell_x long, cell_y long, cell_t long, n long"


def _scores(counts: dict) -> dict:
    low, high = [[f(c[i] for c in counts) for i in range(3)] for f in (min, max)]
    n = math.prod(h - l + 1 for l, h in zip(low, high))
    mean = sum(counts.values()) / n
    s = math.sqrt(sum((v - mean) ** 2 for v in counts.values()) / n + mean ** 2 * (n - len(counts)) / n)
    out = {}
    for cell in counts:
        near = [(x, y, t) for x in range(cell[0] - 1, cell[0] + 2) for y in range(cell[1] - 1, cell[1] + 2) for t in range(cell[2] - 1, cell[2] + 2)
                if all(l <= v <= h for l, v, h in zip(low, (x, y, t), high))]
        k = len(near)
        scale = s * math.sqrt((n * k - k * k) / (n - 1)) if n > 1 else 0
        out[cell] = (sum(counts.get(c, 0) for c in near) - mean * k) / scale if scale else None
    return out


@pytest.mark.parametrize("counts", [
    {(0, 0, 0): 5, (1, 0, 0): 2, (7, -3, 2): 1, (7, -2, 3): 9, (4, 4, 1): 1}, {(3, 3, 3): 4}, {(x, 0, 0): 7 for x in range(5)}, {(0, 0, 0): 1, (1, 1, 1): 2}, {}])
def test_cell_scores(spark, counts):
    got = cell_scores(spark.createDataFrame([(*c, n) for c, n in counts.items()], CELLS)).collect()
    want = _scores(counts) if counts else {}
    assert {tuple(r)[:3] for r in got} == set(want) and len(got) == len(want)
    for r in got:
        assert r.n == counts[tuple(r)[:3]] and r.z_score == (None if want[tuple(r)[:3]] is None else pytest.approx(want[tuple(r)[:3]]))


def test_forecast_keeps_a_rhythm_and_evens_out_chance(spark):
    rows = [("steady", h, 20 + h % 3) for h in range(168)] + [("nights", h, 400 if h % 24 < 6 else 0) for h in range(168)] + [
        ("empty", h, 0) for h in range(168)]
    got = {(r.zone, r.hour): r.forecast for r in weekly_forecast(spark.createDataFrame(rows, "zone string, hour long, known long"), "zone", 2).collect()}
    assert [got["steady", h] for h in range(168)] == pytest.approx([10.5] * 168)
    assert got["nights", 0] == pytest.approx(200, rel=0.02) and 0 <= got["nights", 12] < 2
    assert {got["empty", h] for h in range(168)} == {0}


def _plan(trips: list) -> list:
    pairs = []
    trips = sorted(trips, key=lambda t: t.pickup_ms)
    for i, a in enumerate(trips):
        for b in trips[i + 1:]:
            if b.pickup_ms - a.pickup_ms > 600_000:
                break
            if a.license == b.license:
                continue
            gaps = [round(1e6 * math.hypot(a[x] - b[x], a[y] - b[y])) if all(map(math.isfinite, (*a[4:], *b[4:]))) else 10 ** 9
                    for x, y in (("pickup_x", "pickup_y"), ("dropoff_x", "dropoff_y"))]
            if max(gaps) <= 20_000:
                pairs.append((sum(gaps), *sorted((a.row_id, b.row_id)), *gaps))
    busy, plan = set(), []
    for _, a, b, *gaps in sorted(pairs):
        if a not in busy and b not in busy:
            busy |= {a, b}
            plan.append((a, b, *gaps))
    return sorted(plan)
