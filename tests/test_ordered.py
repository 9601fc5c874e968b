"""Places in a global order against a plain sort, with one key that most rows share."""

from __future__ import annotations

import random

import pytest

from lodestar.operators.ordered import write_in_order


@pytest.mark.parametrize("n", [0, 1, 5000])
def test_places_equal_a_sort(spark, scratch_dir, n):
    draw = random.Random(1)
    rows = [(draw.choice([None, "", "hot", "hot", "hot", "é"]), draw.choice([None, *range(50)]), i) for i in range(n)]
    table = write_in_order(spark.createDataFrame(rows, "k string, t int, id long").repartition(7), ["k", "t", "id"], f"{scratch_dir}/t")
    key = lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])
    found = sorted((r.place, r.k, r.t, r.id) for r in table.collect())
    assert found == [(i, *r) for i, r in enumerate(sorted(rows, key=key))]
