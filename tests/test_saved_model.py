"""Answers from a saved model: pruned search against all products, and new users against a fit with the item factors fixed."""

from __future__ import annotations

import numpy as np
import pytest
from lodestar.operators.top_products import best_of, top_products
from lodestar.plans import recommend


def factors(seed, n, rank=6):
    draw = np.random.default_rng(seed)
    return (draw.normal(size=(n, rank)) * draw.exponential(size=(n, 1)) ** 3).astype(np.float32)


@pytest.mark.parametrize("block", [150, 10_000])
def test_top_products_equal_a_full_scan(spark, scratch_dir, block):
    users, items = factors(1, 300), factors(2, 1000)
    users[7], items[10:13] = 0, items[9]  # a user without preferences, equal items
    table = lambda f: spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(f)], "id int, features array<float>")
    found = {}
    for r in top_products(table(users), table(items), 5, scratch_dir, block).collect():
        found.setdefault(r.user_id, []).append((r.rank, r.item_id, r.score))
    assert len(found) == 300
    for user, rows in found.items():
        ranks, ids, scores = zip(*sorted(rows))
        products = items @ users[user]
        assert ranks == (1, 2, 3, 4, 5) and len(set(ids)) == 5
        assert np.allclose(scores, np.sort(products)[::-1][:5], rtol=1e-4) and np.allclose(products[list(ids)], scores, rtol=1e-4)


def test_most_products_are_skipped():
    users, items = factors(3, 200), factors(4, 20_000)
    lengths = np.linalg.norm(items, axis=1)
    order = np.argsort(-lengths)
    best, ids = np.full((200, 5), -np.inf, np.float32), np.zeros((200, 5), np.int32)
    _, products = best_of(users, items[order], lengths[order], order.astype(np.int32), best, ids)
    assert products < 0.2 * 200 * 20_000 and np.allclose(best[:, 0], (users @ items.T).max(axis=1), rtol=1e-4)


def test_few_items_or_users(spark, scratch_dir):
    table = lambda rows: spark.createDataFrame(rows, "id int, features array<float>")
    assert [r.item_id for r in top_products(table([(1, [1.0])]), table([(4, [2.0])]), 5, f"{scratch_dir}/a").collect()] == [4]
    assert top_products(table([(1, [1.0])]), table([]), 5, f"{scratch_dir}/b").collect() == []
    assert top_products(table([]), table([(4, [2.0])]), 5, f"{scratch_dir}/c").collect() == []


def test_report_of_one_user(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.001"
    every = recommend.implicit_recommendations(spark, data_dir, scratch_dir)
    user = recommend.first_user(spark, data_dir)
    report = recommend.user_recommendation_report(spark, data_dir, user, f"{scratch_dir}/report", f"{scratch_dir}/model").collect()
    best = every.where(f"user_id = {user}").select("rank", "item_id", "name").collect()
    assert sorted(r[1:] for r in report if r.kind == "recommended") == sorted(map(tuple, best)) and len(best) == 5
    history = recommend.history_names(spark, data_dir, user).select("item_id", "name").collect()
    assert sorted(r[2:] for r in report if r.kind == "history") == sorted(map(tuple, history))


def test_report_with_a_fit_loads_the_play_lines_once(spark, data_root, scratch_dir, monkeypatch):
    data_dir, loads, load = f"{data_root}/sf0.001", [], recommend.plays
    history = recommend.history_names(spark, data_dir).select("item_id", "name").collect()
    monkeypatch.setattr(recommend, "plays", lambda *where: loads.append(where) or load(*where))
    report = recommend.user_recommendation_report(spark, data_dir, out_dir=scratch_dir).collect()
    assert sorted(r[2:] for r in report if r.kind == "history") == sorted(map(tuple, history))
    assert sorted(r["rank"] for r in report if r.kind == "recommended") == [1, 2, 3, 4, 5]
    assert len(loads) == 2  # the good lines and the rejected ones
