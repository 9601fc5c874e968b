"""Links of near vectors against all pairs, on the given embeddings and on made-up odd ones."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lodestar.llm import near_vectors as V
from tests.test_components import plain_components

COLUMNS = "vec_id long, embedding array<float>, label int"


def plain_result(rows, threshold=0.98):
    good = [(i, np.array(v, float), label) for i, v, label in rows
            if v and label is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    links = []
    for label, width in {(g[2], len(g[1])) for g in good}:
        ids = [i for i, v, w in good if (w, len(v)) == (label, width)]
        x = np.array([v / np.linalg.norm(v) for _, v, w in good if (w, len(v)) == (label, width)])
        near = np.triu(x @ x.T >= threshold, 1)
        links += [(ids[a], ids[b]) for a, b in zip(*np.nonzero(near), strict=True)]
    groups, degree = plain_components(links), {i: 0 for i, *_ in rows}
    for pair in links:
        for i in pair:
            degree[i] += 1
    return {i: (degree[i], groups.get(i, i), groups.get(i, i) == i) for i, *_ in rows}


def result(frame):
    out = V.near_vectors(frame).collect()
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in out}
    assert len(found) == len(out)
    return found


def test_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(V.G.tiles, "__defaults__", (8,))
    draw = np.random.default_rng(6)
    base = draw.standard_normal((40, 24))
    rows = [(i, list(map(float, v)), int(i % 3)) for i, v in enumerate(base)]
    rows += [(100 + k, list(map(float, base[0] + draw.standard_normal(24) * 0.04)), 0) for k in range(50)]
    rows += [(200 + k, rows[1][1], 1) for k in range(30)] + [(240, [2 * x for x in rows[1][1]], 1), (241, rows[1][1], None)]
    rows += [(300, None, 1), (301, [0.0] * 24, 1), (302, [None] * 24, 1), (303, [float("nan")] * 24, 1), (304, [], 1),
             (305, [float("inf")] + [1.0] * 23, 1), (306, [1.0, 0.0], 1), (307, [2.0, 0.0], 1), (308, [1.0, 0.0], 2)]
    frame = spark.createDataFrame(rows, COLUMNS)
    floats = [(r.vec_id, r.embedding, r.label) for r in frame.collect()]
    assert result(frame) == plain_result(floats)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_finds_nearly_all_links_of_the_embeddings(spark, data_root, scale):
    frame = spark.read.parquet(f"{data_root}/{scale}/embeddings.parquet")
    want, got = plain_result([(r.vec_id, r.embedding, r.label) for r in frame.collect()]), result(frame)
    total = sum(n for n, *_ in want.values())
    found = sum(n for n, *_ in got.values())
    assert 0.999 * total <= found <= total
    assert all(got[i][0] <= want[i][0] for i in want)


def close_pairs(width, cosines, n=500):
    """``n`` pairs of random unit vectors at each of ``cosines``, as two arrays."""
    draw = np.random.default_rng(width)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    x, other = (draw.standard_normal((n * len(cosines), width)) for _ in range(2))
    x, cosine = unit(x), np.repeat(cosines, n)[:, None]
    return x, cosine * x + np.sqrt(1 - cosine**2) * unit(other - (other * x).sum(1, keepdims=True) * x)


@pytest.mark.parametrize("width", [4, 8, 16, 32, 64])
@pytest.mark.parametrize("vectors", [2_000, 200_000])
def test_close_pairs_share_a_filter(width, vectors):
    size = math.ceil(math.sqrt(vectors * V.FILTERS_PASSED))
    filters = [V.passed_filters(x, size) for x in close_pairs(width, [0.98, 0.99, 0.999])]
    shared = np.array([bool(np.intersect1d(a, b).size) for a, b in zip(*filters, strict=True)])
    assert (shared.reshape(3, -1).mean(1) >= 0.99).all()


def test_finds_close_pairs_in_a_large_label(spark):
    x, y = close_pairs(64, [0.981, 0.99, 0.999])
    rows = np.concatenate([x, y, np.random.default_rng(1).standard_normal((17_000, 64))]).tolist()
    got = result(spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows)], COLUMNS))
    together = np.array([got[k][1] == got[len(x) + k][1] for k in range(len(x))])
    assert (together.reshape(3, -1).mean(1) >= 0.99).all()


def test_empty_table(spark):
    assert V.near_vectors(spark.createDataFrame([], COLUMNS)).collect() == []
