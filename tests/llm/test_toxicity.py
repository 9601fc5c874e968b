"""Restoration against every path of the lattice, and scores of held-out plain and disguised texts."""

from __future__ import annotations

import random
from itertools import product

import pytest

from lodestar.llm import toxicity as T

PLAIN = "the river moves slowly under a green hill and the stone is light water runs over sand".split()
# Made-up insults for the test; "blorg" and "snivel" carry the toxicity.
INSULTS = ["blorg", "snivel", "gristle"]


def rows(n=900, seed=2):
    draw, out = random.Random(seed), []
    for i in range(n):
        words, toxic = draw.choices(PLAIN, k=draw.randint(12, 60)), int(i % 5 == 0)
        if toxic:
            for _ in range(5):
                words[draw.randrange(len(words))] = draw.choice(INSULTS)
        out.append((i, " ".join(words), toxic))
    return out


@pytest.fixture(scope="module")
def model(spark):
    data = rows()
    docs = spark.createDataFrame([r[:2] for r in data] + [(9999, None)], "doc_id long, text string")
    return T.fit(docs, spark.createDataFrame([(r[0], r[2]) for r in data] + [(9999, None)], "doc_id long, toxic int"))


def test_restores_the_cheapest_path(model):
    r = model.restorer

    def cost(letters, extra):
        a = b = total = 0
        for c in letters:
            total, a, b = total + r.costs[a, b, ord(c) - 96], b, ord(c) - 96
        return total + extra + r.costs[a, b, 0]

    for word in ("bl0rg", "5n1vel", "gri$$$tle", "st0ne", "riiiver", "h1ll"):
        paths = product(*r.lattice(word))
        best = min((cost("".join(x for x, _ in p), sum(c for _, c in p)), "".join(x for x, _ in p)) for p in paths)
        assert r.restore(word) == best[1]


def test_spacing_signs_and_repetition_are_undone(model):
    r = model.restorer
    assert "blorg" in r.words("you b l o r g there")
    assert [r.plain(w) for w in ("b.l.o.r.g", "bl0rg!!", "blooooorg", "(river),", "2024", "")] == [
        "blorg", "blorg", "blorg", "river", "2024", ""]


def test_scores_separate_held_out_and_disguised_texts(model):
    held = rows(300, seed=8)
    assert sum((model.score(text) >= 0.5) == bool(toxic) for _, text, toxic in held) >= 297
    hidden = "the bl0rg moves under a 5nivel and s n i v e l the b.l.o.r.g runs over gr1stle snivellll water"
    assert model.score(hidden) >= 0.5
    assert model.score("") < 0.5 and model.score("water " * 50_000) < 0.5


def test_query_shape_and_odd_tables(spark, tmp_path):
    spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "river", None)], "doc_id long, text string, score string").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    out = T.toxicity_scores(spark, str(tmp_path))
    assert out.columns == ["doc_id", "held_out", "score", "predicted"]
    assert [(r.score < 0.01, r.predicted) for r in out.collect()] == [(True, 0)] * 3
