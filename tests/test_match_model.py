"""Match probabilities without labels: known classes are recovered, no other start is more likely, labels agree."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.operators.match_model import agreement, fit_match_model, match_probability
from lodestar.plans import linkage

NAMES = ["a", "b", "c", "d", "e"]
SCHEMA = ", ".join(f"{n} boolean" for n in NAMES)


def _chance(pattern: tuple, p: list) -> float:
    return math.prod(1 if x is None else q if x else 1 - q for x, q in zip(pattern, p))


def test_recovers_known_classes(spark):
    share, match, other = 0.1, [0.95, 0.9, 0.99, 0.8, 0.97], [0.05, 0.3, 0.1, 0.2, 0.02]
    chance = {x: share * _chance(x, match) + (1 - share) * _chance(x, other) for x in itertools.product((True, False), repeat=5)}
    rows = spark.createDataFrame([(*x, round(1e7 * c)) for x, c in chance.items()], f"{SCHEMA}, n long")
    pairs = rows.select(*NAMES, F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.round(F.col("n") / 100).cast("int"))))).drop("col")
    model = fit_match_model(pairs.unionByName(spark.createDataFrame([(None,) * 5] * 9, SCHEMA)), NAMES)
    assert model.share == pytest.approx(share, abs=0.003)
    assert model.match == pytest.approx(match, abs=0.01) and model.other == pytest.approx(other, abs=0.01)
    asked = [(True,) * 5, (None,) * 5, (True, None, False, None, None)]
    got = spark.createDataFrame(asked, SCHEMA).select(*NAMES, match_probability(model, NAMES).alias("p")).collect()
    for r in got:
        x, y = model.share * _chance(r[:5], model.match), (1 - model.share) * _chance(r[:5], model.other)
        assert r.p == pytest.approx(x / (x + y))


def test_scores_and_empty_tables(spark):
    scores = spark.createDataFrame([(1.0,), (0.999,), (None,), (float("nan"),), (2.0,)], "s double")
    assert [r[0] for r in scores.select(agreement(F.col("s"))).collect()] == [True, False, None, None, False]
    assert math.isnan(fit_match_model(spark.createDataFrame([], SCHEMA), NAMES).share)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_most_likely_model_of_the_pairs(spark, data_root, scratch_dir, folder):
    found = linkage.unlabelled_match_probability(spark, f"{data_root}/{folder}", scratch_dir)
    model = sorted(spark.read.parquet(f"{scratch_dir}/model").collect(), key=lambda r: linkage.FEATURES.index(r.feature))
    columns = linkage.L.SCORE_TERMS
    counts = spark.read.parquet(f"{scratch_dir}/agreements").groupBy(*columns).count().collect()

    def likelihood(share: float, match: list, other: list) -> float:
        return sum(r["count"] * math.log(share * _chance(r[:5], match) + (1 - share) * _chance(r[:5], other)) for r in counts)

    share, match, other = model[0].match_share, [r.match_agrees for r in model], [r.other_agrees for r in model]
    best, draw = likelihood(share, match, other), np.random.default_rng(1)
    assert sum(match) >= sum(other)
    for size in (0.3, 0.03, 0.003):
        for _ in range(100):
            near = [np.clip(np.array(p) + draw.normal(0, size, np.shape(p)), 1e-9, 1 - 1e-9) for p in (share, match, other)]
            assert likelihood(*near) <= best + 1e-6
    pairs = linkage.parsed_pairs(spark, f"{data_root}/{folder}").good.select("line_id", "is_match")
    judged = found.join(pairs, "line_id").collect()
    assert len(judged) >= pairs.count() and all(0 <= r.match_probability <= 1 for r in judged)
    if folder == "sf0.01":
        assert np.mean([(r.match_probability > 0.5) == r.is_match for r in judged]) > 0.98
