"""Plain NumPy geometry used as an independent check of the Spark zone lookup."""

from __future__ import annotations

import json

import numpy as np


def polygons(geometry: dict) -> list:
    """List of polygons (list of rings, each an (n, 2) array) of a Polygon or MultiPolygon."""
    if geometry["type"] == "Polygon":
        polys = [geometry["coordinates"]]
    elif geometry["type"] == "MultiPolygon":
        polys = geometry["coordinates"]
    else:
        return []
    return [[np.asarray(r, dtype=float) for r in poly] for poly in polys]


def ring_area(r: np.ndarray) -> float:
    x, y = r[:, 0] - r[0, 0], r[:, 1] - r[0, 1]
    return abs(np.sum(x * np.roll(y, -1) - np.roll(x, -1) * y)) / 2.0


def area(geometry: dict) -> float:
    return sum(ring_area(p[0]) - sum(ring_area(h) for h in p[1:]) for p in polygons(geometry))


def _segments(geometry: dict) -> np.ndarray:
    segs = []
    for poly in polygons(geometry):
        for r in poly:
            if not np.array_equal(r[0], r[-1]):
                r = np.vstack([r, r[:1]])
            segs.append(np.hstack([r[:-1], r[1:]]))
    return np.vstack(segs)


def interior_mask(geometry: dict, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """True where (x, y) lies in the interior: odd crossings and on no edge."""
    s = _segments(geometry)
    inside = np.zeros(len(x), dtype=bool)
    boundary = np.zeros(len(x), dtype=bool)
    with np.errstate(invalid="ignore", divide="ignore"):
        for x1, y1, x2, y2 in s:
            cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
            on = (cross == 0) & (np.minimum(x1, x2) <= x) & (x <= np.maximum(x1, x2)) \
                & (np.minimum(y1, y2) <= y) & (y <= np.maximum(y1, y2))
            boundary |= on
            straddle = (y1 > y) != (y2 > y)
            xint = x1 + (y - y1) * (x2 - x1) / (y2 - y1)
            inside ^= straddle & (x < xint)
    return inside & ~boundary


def ranked_zones(map_json: str, code_prop: str, name_prop: str) -> list:
    feats = json.loads(map_json)["features"]
    rows = [(f["properties"][code_prop], -area(f["geometry"]), pos, f["properties"][name_prop], f["geometry"])
            for pos, f in enumerate(feats)]
    return [(r[3], r[4]) for r in sorted(rows, key=lambda r: r[:3])]


def assign(zones: list, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    out = np.full(len(x), "NA", dtype=object)
    free = np.ones(len(x), dtype=bool)
    for name, geom in zones:
        hit = free & interior_mask(geom, x, y)
        out[hit] = name
        free &= ~hit
    return out
