"""Zone lookup on a hand-built map with holes, shared edges, a slanted edge and overlaps.

The map and the points are made up for the test.  Points include grid
vertices, points on edges and in holes, NaN and zero, and many random points;
the answer must equal a plain NumPy even-odd test with an exact on-edge check.
"""

from __future__ import annotations

import json

import numpy as np
import pytest

from lodestar.operators.zones import assign_zone, zone_rows
from lodestar.sources.geojson import read_feature_collection
from tests.brute_geo import assign, ranked_zones

G = 1.0 / 128


def _pt(i, j):
    return [-74.25 + i * G, 40.5 + j * G]


def _box(i0, j0, i1, j1):
    return [_pt(i0, j0), _pt(i1, j0), _pt(i1, j1), _pt(i0, j1), _pt(i0, j0)]


FEATURES = [
    ("East", 2, {"type": "Polygon", "coordinates": [_box(28, 4, 60, 30)]}),
    ("West", 1, {"type": "Polygon", "coordinates": [_box(4, 4, 32, 30), _box(12, 12, 20, 20)[::-1]]}),
    ("North", 3, {"type": "Polygon", "coordinates": [[_pt(4, 30), _pt(32, 30), _pt(4, 58), _pt(4, 30)]]}),
    ("Reef", 4, {"type": "Polygon", "coordinates": [_box(44, 40, 50, 46)]}),
    ("Isles", 4, {"type": "MultiPolygon", "coordinates": [[_box(40, 36, 48, 44)], [_box(52, 48, 60, 56)]]}),
]
MAP = json.dumps({"type": "FeatureCollection", "features": [
    {"type": "Feature", "id": k, "properties": {"code": code, "name": name}, "geometry": geom}
    for k, (name, code, geom) in enumerate(FEATURES)]})


@pytest.fixture(scope="module")
def zones(spark):
    docs = spark.createDataFrame([(1, MAP)], "map_id bigint, geojson string")
    return zone_rows(read_feature_collection(docs, "geojson", ["map_id"]), ["map_id"], "code", "name")


def test_ranks(zones):
    got = sorted((r["rank"], r["name"]) for r in zones.collect())
    assert got == [(1, "West"), (2, "East"), (3, "North"), (4, "Isles"), (5, "Reef")]


def test_points_match_even_odd_rule(spark, zones):
    rng = np.random.default_rng(7)
    pts = [_pt(30, 10), _pt(16, 16), _pt(10, 30), _pt(46, 42), _pt(0, 0), [0.0, 0.0], [float("nan"), 40.6],
           _pt(28, 10), _pt(32, 20), _pt(18, 44), _pt(12, 12), _pt(16, 12), _pt(60, 56), _pt(50, 46)]
    grid = [_pt(i, j) for i in range(0, 64, 2) for j in range(0, 60, 2)]
    halves = [_pt(i + 0.5, j + 0.25) for i in range(0, 64, 3) for j in range(0, 60, 3)]
    rand = np.column_stack([rng.uniform(-74.27, -73.75, 3000), rng.uniform(40.48, 40.97, 3000)]).tolist()
    allpts = pts + grid + halves + rand
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(allpts)]
    df = spark.createDataFrame(rows, "id long, x double, y double")
    got = {r.id: r.zone for r in assign_zone(df, "x", "y", zones, "zone").collect()}
    brute = assign(ranked_zones(MAP, "code", "name"), np.array([p[0] for p in allpts]), np.array([p[1] for p in allpts]))
    assert len(got) == len(allpts)
    bad = [(i, allpts[i], got[i], brute[i]) for i in range(len(allpts)) if got[i] != brute[i]]
    assert not bad, bad[:10]
    assert [got[i] for i in range(4)] == ["West", "NA", "NA", "Isles"]


def test_edges_through_all_fixed_reference_points(spark):
    """Two zones whose edges run along both diagonals of one grid cell: each quarter of it has its own answer."""
    half, span = 1.0 / 1024, 1.0 / 16
    x, y = -74.0 + half, 40.5 + half
    corner = lambda a, b: [x + a * span, y + b * span]
    below = [corner(-1, -1), corner(1, 1), corner(1, -1), corner(-1, -1)]
    above = [corner(-1, 1), corner(1, -1), corner(1, 1), corner(-1, 1)]
    text = json.dumps({"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"code": k, "name": name}, "geometry": {"type": "Polygon", "coordinates": [ring]}}
        for k, (name, ring) in enumerate((("Below", below), ("Above", above)))]})
    docs = spark.createDataFrame([(1, text)], "map_id bigint, geojson string")
    crossed = zone_rows(read_feature_collection(docs, "geojson", ["map_id"]), ["map_id"], "code", "name")
    near = half / 2
    points = [(1, x + near, y), (2, x, y - near), (3, x, y + near), (4, x - near, y), (5, x, y)]
    found = assign_zone(spark.createDataFrame(points, "id long, x double, y double"), "x", "y", crossed, "zone").collect()
    assert {r.id: r.zone for r in found} == {1: "Below", 2: "Below", 3: "Above", 4: "NA", 5: "NA"}
