"""Similar items against a comparison of all sets of listeners."""

from __future__ import annotations

from collections import defaultdict

import pytest
from lodestar.plans import recommend


def _similar(plays: list, n: int) -> list:
    fans = defaultdict(set)
    for item, user in plays:
        fans[item].add(user)
    out = []
    for a, mine in fans.items():
        shared = [(-len(mine & f) / len(mine | f), b, len(mine & f)) for b, f in fans.items() if b != a and mine & f]
        out += [(a, i + 1, b, common, -s) for i, (s, b, common) in enumerate(sorted(shared)[:n])]
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_similar_items_of_the_plays(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    plays = [(r.item_id, r.user_id) for r in recommend.canonical(spark, data_dir).collect()]
    names = {r.item_id: r.name for r in recommend.R.first_names(recommend.item_names(spark, data_dir).good).collect()}
    got = sorted(tuple(r) for r in recommend.similar_items(spark, data_dir).select("item_id", "rank", "similar_id", "common", "similarity", "name").collect())
    assert got == [(*r, names.get(r[2])) for r in _similar(plays, 10)]
