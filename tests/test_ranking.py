"""Areas under the curve against all pairs of positives and negatives, scored one by one."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from lodestar.operators import ranking
from lodestar.plans import recommend


def brute_areas(plays, score):
    """Mean area over users, users and positives; ``plays`` holds (user, item, plays, held out)."""
    catalogue = {i for _, i, _, held in plays if not held}
    trained = {(u, i) for u, i, _, held in plays if not held}
    own = {}
    for u, i, _, _ in plays:
        own.setdefault(u, set()).add(i)
    areas, positives = [], 0
    for u, items in own.items():
        hits = [i for i in items & catalogue if (u, i) not in trained]
        others = np.sort([score(u, i) for i in catalogue - items]) if hits and any(x == u for x, _ in trained) else []
        if len(others):
            scores = [score(u, i) for i in hits]
            ranks = np.searchsorted(others, scores, "left") + np.searchsorted(others, scores, "right")
            areas.append(ranks.mean() / 2 / len(others))
            positives += len(hits)
    return (np.mean(areas) if areas else None), len(areas), positives


def test_areas_equal_all_pairs(spark):
    draw = random.Random(2)
    plays = [(draw.randint(1, 30), min(60, int(draw.expovariate(0.08))), draw.randint(0, 4), draw.random() < 0.3) for _ in range(900)]
    plays += [(99, 1, 1, True)]  # a user without training rows
    factors = {k: {i: [float(draw.randint(-2, 2)) for _ in range(3)] for i in range(100)} for k in ("user", "item")}
    table = spark.createDataFrame(plays, "user_id int, item_id int, plays int, held boolean")
    items = ranking.item_popularity(table.where("not held"))
    pairs = ranking.judged_pairs(table, F.col("held"), items)
    popularity = {r.item_id: r.popularity for r in items.collect()}
    expected, users, positives = brute_areas(plays, lambda u, i: popularity[i])
    found = ranking.popularity_areas(pairs, items).agg(F.avg("area"), F.count("area"), F.sum("positives")).first()
    assert found[0] == pytest.approx(expected) and tuple(found[1:]) == (users, positives)
    tables = [spark.createDataFrame(list(factors[k].items()), "id int, features array<float>") for k in ("user", "item")]
    tables[1] = tables[1].join(items, F.col("id") == F.col("item_id"), "left_semi")
    expected = brute_areas(plays, lambda u, i: np.dot(factors["user"][u], factors["item"][i]))[0]
    assert ranking.model_areas(pairs, *tables).agg(F.avg("area")).first()[0] == pytest.approx(expected)
    assert ranking.model_areas(pairs, *tables, sample=30).agg(F.avg("area")).first()[0] == pytest.approx(expected, abs=0.1)


def test_holdout_of_the_tables(spark, data_root, scratch_dir):
    found = recommend.recommender_holdout_auc(spark, f"{data_root}/sf0.01", scratch_dir).first()
    rows = spark.read.parquet(f"{scratch_dir}/canonical_plays").select("user_id", "item_id", "plays", F.col("line_id") % 10 == 0)
    plays = [tuple(r) for r in rows.collect()]
    model = ALSModel.load(f"{scratch_dir}/model")
    user, item = ({r.id: np.array(r.features) for r in f.collect()} for f in (model.userFactors, model.itemFactors))
    area, users, positives = brute_areas(plays, lambda u, i: user[u] @ item[i])
    assert (found.users, found.positives) == (users, positives)
    assert abs(found.model_auc - area) < 0.01 and found.model_auc > 0.5 and 0 < found.popularity_auc < 1
