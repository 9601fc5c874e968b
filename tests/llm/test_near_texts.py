"""Links and groups of near texts against an all-pairs comparison, and the pruning rule against direct integration."""

from __future__ import annotations

import random

from lodestar.llm import groups as G
from lodestar.llm import near_texts as N
from tests.test_components import plain_components


def shingle_set(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_links(rows, threshold=0.8):
    sets = {i: shingle_set(t) for i, t in rows}
    ids = sorted(sets)
    return [(a, b) for k, a in enumerate(ids) for b in ids[k + 1 :]
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])]


def made_rows(spark):
    # Made-up texts: copies, small and large edits, shared passages, odd rows.
    draw = random.Random(11)
    word = lambda: "".join(draw.choices("abcdefgh", k=draw.randint(1, 5)))
    texts = [None, "", "  \n", "one", "one", "a b c", "a  b c", "x " * 3000, "x " * 2000]
    for size in (12, 40, 150, 700):
        base = [word() for _ in range(size)]
        texts += [" ".join(base)] * 3
        for edits in (1, 1, 2, 3, 5, 9, 14) * 3:
            new = list(base)
            for _ in range(edits):
                new[draw.randrange(size)] = word()
            texts.append(" ".join(new))
        texts += [" ".join(base[: size // 2] + [word() for _ in range(size // 2)]) for _ in range(6)]
    texts += [" ".join(word() for _ in range(60)) for _ in range(60)]
    draw.shuffle(texts)
    return list(enumerate(texts, 10))


def check(spark, rows):
    out = N.near_texts(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    links = plain_links(rows)
    groups = plain_components(links)
    degree = {i: 0 for i, _ in rows}
    for pair in links:
        for i in pair:
            degree[i] += 1
    assert {r.doc_id: (r.group_id, r.n_links, r.kept) for r in out} == {
        i: (groups.get(i, i), degree[i], groups.get(i, i) == i) for i, _ in rows}
    assert len(out) == len(rows)


def test_equals_all_pairs(spark):
    check(spark, made_rows(spark))


def test_large_groups_are_cut_into_tiles(spark, monkeypatch):
    monkeypatch.setattr(N.G.tiles, "__defaults__", (8,))
    check(spark, made_rows(spark))


def test_pruning_never_needs_more_than_the_likely_matches():
    limits = N.fewest_matches(0.8)
    assert [n for n, _ in limits] == list(range(30, 151, 30))
    for n, least in limits:
        assert least < 0.8 * n
    assert limits[-1][1] > 0.4 * 150


def test_empty_table(spark):
    assert N.near_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_no_growing_table_passes_through_the_driver(spark, capsys):
    rows = spark.createDataFrame(made_rows(spark), "doc_id long, text string")
    members = rows.selectExpr("doc_id AS member", "length(text) AS group")
    for frame in (N.near_texts(rows), G.tiles(members, "member")):
        frame.explain()
        assert "Broadcast" not in capsys.readouterr().out
