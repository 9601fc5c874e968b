"""Tell matches from other pairs without labels: two classes of pairs, each with its own chance of agreement per feature."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STARTS = 64
MAX_STEPS = 20_000
TOLERANCE = 1e-10


class MatchModel(NamedTuple):
    """Share of matches, and the probability that a feature agrees among matches and among the other pairs."""

    share: float
    match: list
    other: list


def agreement(score: Column) -> Column:
    """True for a score of exactly 1, False for any other, NULL for a missing one."""
    return F.when(~F.isnan(score), score == 1)


def _likelihoods(agree: np.ndarray, differ: np.ndarray, p: np.ndarray) -> np.ndarray:
    # One row per start, one column per pattern; a missing feature is neither agree nor differ and has factor 1.
    factors = agree * p[:, None, :] + differ * (1 - p[:, None, :]) + (1 - agree - differ)
    return factors.prod(axis=2)


def _maximise(agree: np.ndarray, differ: np.ndarray, n: np.ndarray) -> MatchModel:
    """Expectation maximisation from many starts side by side; the most likely end wins."""
    draw = np.random.default_rng(0)
    width = agree.shape[1]
    share = draw.uniform(0.01, 0.5, STARTS)
    match, other = draw.uniform(0.5, 1, (STARTS, width)), draw.uniform(0, 0.5, (STARTS, width))
    match[1::2], other[1::2] = draw.uniform(0, 1, (2, STARTS // 2, width))
    present = agree + differ
    for _ in range(MAX_STEPS):
        a = share[:, None] * _likelihoods(agree, differ, match)
        b = (1 - share[:, None]) * _likelihoods(agree, differ, other)
        weight = n * a / (a + b)
        rest = n - weight
        new = [weight.sum(axis=1) / n.sum()]
        for w, old in ((weight, match), (rest, other)):
            seen = w @ present
            new.append(np.where(seen > 0, (w @ agree) / np.where(seen > 0, seen, 1), old))
        change = max(np.abs(x - y).max() for x, y in zip(new, (share, match, other)))
        share, match, other = new
        if change < TOLERANCE:
            break
    total = share[:, None] * _likelihoods(agree, differ, match) + (1 - share[:, None]) * _likelihoods(agree, differ, other)
    best = int(np.argmax(np.log(total) @ n))
    s, m, o = float(share[best]), match[best], other[best]
    if m.sum() < o.sum():
        s, m, o = 1 - s, o, m
    return MatchModel(s, m.tolist(), o.tolist())


def fit_match_model(agreements: DataFrame, features: list) -> MatchModel:
    """The most likely :class:`MatchModel` of boolean ``features``, which are independent within each class.

    Only how often each combination of agreement, difference and missing value occurs matters, at most 3 to the power of the
    number of features rows, so Spark counts them over all pairs and the fit does not depend on the number of pairs.  Pairs without
    any feature say nothing and are left out.  Without other pairs there is no model: share and probabilities are NaN.
    """
    rows = agreements.where(F.coalesce(*features).isNotNull()).groupBy(*features).agg(F.count(F.lit(1)).alias("n")).orderBy(*features).collect()
    if not rows:
        return MatchModel(float("nan"), [float("nan")] * len(features), [float("nan")] * len(features))
    agree = np.array([[r[f] is True for f in features] for r in rows], dtype=float)
    differ = np.array([[r[f] is False for f in features] for r in rows], dtype=float)
    return _maximise(agree, differ, np.array([r.n for r in rows], dtype=float))


def match_probability(model: MatchModel, features: list) -> Column:
    """The probability that a pair is a match, given those of its features that are present."""
    match, other = F.lit(model.share), F.lit(1 - model.share)
    for f, p, q in zip(features, model.match, model.other):
        match = match * F.when(F.col(f), p).when(~F.col(f), 1 - p).otherwise(1.0)
        other = other * F.when(F.col(f), q).when(~F.col(f), 1 - q).otherwise(1.0)
    return match / (match + other)


def model_table(spark: SparkSession, model: MatchModel, names: list) -> DataFrame:
    """The model as rows: feature, match_share, and the probability of agreement among matches and other pairs."""
    rows = [(name, model.share, p, q) for name, p, q in zip(names, model.match, model.other)]
    return spark.createDataFrame(rows, "feature string, match_share double, match_agrees double, other_agrees double")
