"""Trees, proofs and places in the log against a plain recursive tree."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lodestar.llm import manifest as M


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def plain_tree(leaves):
    """The levels of a tree, leaves first."""
    levels = [list(leaves)]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest(*below[i : i + 3]) for i in range(0, len(below), 3)])
    return levels


def plain_siblings(levels, i):
    found = []
    for level in levels[:-1]:
        start = i - i % 3
        found += [d for k, d in enumerate(level[start : start + 3], start) if k != i]
        i //= 3
    return found


@pytest.mark.parametrize("n", [1, 2, 3, 4, 8, 9, 10, 26, 27, 28, 80, 100])
def test_places_in_the_log(n):
    levels = plain_tree([digest(str(i)) for i in range(n)])
    log = M.grow(levels[0], M.height(n))
    assert len(log) == sum(map(len, levels)) and len(levels) == M.height(n) + 1
    for k, level in enumerate(levels):
        assert [log[at] for at in M.places(k, n, M.height(n))] == level


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_proofs_equal_a_plain_tree(spark, levels):
    draw = random.Random(levels)
    rows = [(i, draw.choice([None, "", "a", "hot", "hot", "hot", "é", "z"]), "x") for i in range(200)]
    rows += [(500, "lone", None), (None, "hot", "x"), (7, "hot", "x"), (7, "hot", "x")]
    made = spark.createDataFrame(rows, "id long, source string, root string")
    made = made.withColumn("leaf", M.row_digest(F.col("id"), F.col("source")))
    found = M.prove(made, "source", "id", "leaf", levels).withColumn("folded", M.folded(F.col("leaf"), F.col("proof"))).withColumn(
        "siblings", M.siblings(F.col("proof"))).collect()
    leaf = lambda i, s: digest("-" if i is None else f"{len(str(i))}:{i}", "-" if s is None else f"{len(s.encode())}:{s}")
    groups = {}
    for i, s, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups.setdefault(s, []).append((i, leaf(i, s)))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([d for _, d in groups[s]]) for s in order}
    dataset = plain_tree([trees[s][-1][0] for s in order])
    expected = sorted(
        (str(i), str(s), d, trees[s][-1][0], dataset[-1][0], "".join(plain_siblings(trees[s], k) + plain_siblings(dataset, order.index(s))))
        for s in order for k, (i, d) in enumerate(groups[s]))
    assert sorted((str(r.id), str(r.source), r.leaf, r.subroot, r.root, r.siblings) for r in found) == expected
    assert all(r.folded == r.root for r in found)


def test_empty_table(spark):
    made = spark.createDataFrame([], "id long, source string, leaf string")
    assert M.prove(made, "source", "id", "leaf").collect() == []
