"""Connected components against a plain search, with chains, stars, cycles and odd edges."""

from __future__ import annotations

import random

from lodestar.operators.components import connected_components


def plain_components(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def test_components_equal_a_plain_search(spark):
    draw = random.Random(4)
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 540)] + [(7, 7), (None, 3), (9, 8), (8, 9)]
    edges += [(draw.randrange(1000, 1400), draw.randrange(1000, 1400)) for _ in range(220)]
    draw.shuffle(edges)
    out = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    found = {r.node: r.component for r in out}
    assert len(found) == len(out)
    assert found == plain_components(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").collect() == []
