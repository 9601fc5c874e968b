"""Nearest targets against brute force: ties, repeated targets, distant points and an outlying target."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lodestar.operators.nearest import TIE, nearest


def brute(points, targets):
    ids, at = np.array([t[0] for t in targets]), np.array([t[1:] for t in targets])
    for i, x, y in points:
        d = np.sqrt((at[:, 0] - x) ** 2 + (at[:, 1] - y) ** 2)
        yield i, int(ids[d <= d.min() + TIE].min()), float(d.min())


@pytest.mark.parametrize("page", [2, 32])
def test_equals_brute_force(spark, scratch_dir, page):
    draw = random.Random(page)
    targets = [(900 - i, round(draw.gauss(0, 0.1), 2), round(draw.gauss(0, 0.1), 2)) for i in range(400)]
    targets += [(5000 + i, 0.01, 0.02) for i in range(50)] + [(7, 4000.0, -3.0)]
    points = [(i, round(draw.gauss(0, 0.2), 3), round(draw.gauss(0, 0.2), 3)) for i in range(800)]
    points += [(9001, 1e6, 5.0), (9002, -120.5, 77.25), (9003, 3999.0, 0.0), (9004, 0.0, 0.0)]
    found = nearest(spark.createDataFrame(points, "row_id long, px double, py double"), "px", "py",
                    spark.createDataFrame(targets, "id long, x double, y double"), f"{scratch_dir}/t", page=page)
    assert found.columns == ["row_id", "px", "py", "distance", "nearest_id"]
    rows = {r.row_id: (r.nearest_id, r.distance) for r in found.collect()}
    expected = {i: (t, d) for i, t, d in brute(points, targets)}
    assert rows.keys() == expected.keys()
    for i, (target, distance) in expected.items():
        assert rows[i][0] == target and rows[i][1] == pytest.approx(distance, abs=1e-12)


def test_without_targets_or_points(spark, scratch_dir):
    none = spark.createDataFrame([], "id long, x double, y double")
    one = spark.createDataFrame([(1, 0.0, 0.0)], "id long, x double, y double")
    assert nearest(one, "x", "y", none, f"{scratch_dir}/a").collect() == []
    assert nearest(none, "x", "y", one, f"{scratch_dir}/b").collect() == []
