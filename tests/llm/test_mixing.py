"""Targets against a plain resharing loop, exact sums per source, and even shards."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.llm import mixing as M

COLUMNS = "doc_id long, source string, text string, size int"


def rows(seed=5, n=900):
    draw = random.Random(seed)
    names = ["a", "B", "é", "", None, "tiny", "z", "src2", "src10"]
    out = [(i, draw.choice(names[:5] + names[6:]) if i % 3 else "a", " ".join(["w\t"] * draw.randint(0, 90)), 0) for i in range(n)]
    return out + [(n, "tiny", "just one", 0), (n + 1, "empty", None, 0), (n + 2, "empty", " \n", 0)]


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    target, open_, left = dict.fromkeys(names, 0.0), set(names), float(sum(sizes.values()))
    while left > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(0, target[s] - 3 * sizes[s]) for s in names)
        full = {s for s in open_ if target[s] >= 3 * sizes[s]}
        for s in full:
            target[s] = 3.0 * sizes[s]
        open_ -= full
    return target


@pytest.mark.parametrize("block_words,miss", [(50, 45), (5_000, 5)])  # the last block has one document or many to choose from
def test_every_source_meets_its_target(spark, monkeypatch, block_words, miss):
    monkeypatch.setattr(M, "BLOCK_WORDS", block_words)
    data = rows()
    docs = spark.createDataFrame(data, COLUMNS).repartition(5)
    plan = M.mix_plan(docs).collect()
    assert sorted(r.doc_id for r in plan) == [d[0] for d in data]
    source, sizes = {d[0]: d[1] for d in data}, defaultdict(int)
    for d in data:
        sizes[d[1]] += len(re.findall(r"[^\x20\x09-\x0D]+", d[2] or ""))
    targets, taken, shards = plain_targets(sizes), defaultdict(int), defaultdict(int)
    for r in plan:
        s, words = source[r.doc_id], sum(t.words for t in r.takes)
        assert (r.source_size, r.target) == (sizes[s], pytest.approx(targets[s]))
        assert words <= 3 * r.size
        taken[s] += words
        for t in r.takes:
            shards[t.shard] += t.words
        assert all(t.words == r.size for t in r.takes)
    assert all(abs(taken[s] - targets[s]) <= miss for s in sizes)
    assert sorted(shards) == list(range(len(shards)))
    again = {r.doc_id: r.takes for r in M.mix_plan(docs.repartition(2)).collect()}
    assert again == {r.doc_id: r.takes for r in plan}


def test_the_mix_holds_what_the_plan_takes(spark):
    docs = spark.createDataFrame(rows(), COLUMNS)
    plan = {r.doc_id: r for r in M.mix_plan(docs).collect()}
    found, texts = defaultdict(list), {d[0]: d[2] for d in rows()}
    mix = M.mixed(docs)
    assert mix.columns == docs.columns
    for r in mix.withColumn("n", M.word_count(F.col("text"))).collect():
        found[r.doc_id].append(r.n)
        assert r.text == texts[r.doc_id]
    assert {i: sorted(n) for i, n in found.items()} == {
        i: sorted(t.words for t in r.takes) for i, r in plan.items() if r.takes}


def test_many_small_sources(spark):
    """Each source has a few documents of very different length, one of them longer than its target may be."""
    draw = random.Random(8)
    data = [(i, f"site{i // 6:03}", "w " * draw.choice([3, 40, 41, 200, 1500]), 0) for i in range(600)]
    taken, sizes, target = defaultdict(int), defaultdict(list), {}
    for r in M.mix_plan(spark.createDataFrame(data, COLUMNS)).collect():
        source = r.doc_id // 6
        taken[source] += sum(t.words for t in r.takes)
        sizes[source].append(r.size)
        target[source] = r.target
    for s, lengths in sizes.items():
        assert abs(taken[s] - target[s]) <= max(lengths) / 2 + 1
    assert abs(sum(taken.values()) - sum(map(sum, sizes.values()))) < 0.05 * sum(taken.values())


def test_dealing_is_exact():
    quotas, room = np.array([700, 0, 20, 280]), np.array([100] * 10)
    dealt = M.deal(quotas, room, [1])
    assert (dealt.sum(0) == quotas).all() and (dealt.sum(1) == room).all() and (dealt >= 0).all()
    assert dealt[:, 0].std() < 15


def test_empty_table(spark):
    assert M.mix_plan(spark.createDataFrame([], COLUMNS)).collect() == []
