"""Record-linkage analysis: agreement scores, class contrast and threshold counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.sources.linkage import FEATURES, SCORES

# Scores summed into the agreement score: cmp_lname_c1, cmp_bd, cmp_bm, cmp_by, cmp_plz.
SCORE_TERMS = ["s2", "s5", "s6", "s7", "s8"]
THRESHOLDS = [4.0, 2.0]


def fill_missing(c: Column) -> Column:
    """A missing score (NULL or NaN) counts as 0."""
    return F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0))


def agreement_score(terms: list = SCORE_TERMS) -> Column:
    """Sum of the chosen scores, missing as 0, added left to right."""
    total = fill_missing(F.col(terms[0]))
    for t in terms[1:]:
        total = total + fill_missing(F.col(t))
    return total


def score_pairs(pairs: DataFrame, out: str = "score") -> DataFrame:
    return pairs.withColumn(out, agreement_score())


def label_counts(pairs: DataFrame, label: str = "is_match") -> DataFrame:
    return pairs.groupBy(label).agg(F.count(F.lit(1)).alias("pairs"))


def sorted_label_counts(counts: DataFrame, label: str = "is_match") -> DataFrame:
    """Rank label counts three ways: by label, by count ascending, by count descending (label breaks ties)."""
    orders = {
        "label": [F.col(label).asc()],
        "count": [F.col("pairs").asc(), F.col(label).asc()],
        "count_desc": [F.col("pairs").desc(), F.col(label).asc()],
    }
    ranked = None
    for name, order in orders.items():
        r = counts.select(
            F.lit(name).alias("order_by"),
            F.row_number().over(Window.partitionBy(F.lit(name)).orderBy(*order)).cast("int").alias("rank"),
            label,
            "pairs",
        )
        ranked = r if ranked is None else ranked.unionByName(r)
    return ranked


def threshold_counts(pairs: DataFrame, thresholds: list = THRESHOLDS, label: str = "is_match") -> DataFrame:
    """Pairs per threshold and label whose score reaches the threshold (inclusive), in one pass.

    A label with no pair at a threshold has no row for it.
    """
    score = agreement_score()
    agg = pairs.groupBy(label).agg(*[F.count_if(score >= t).alias(f"t{i}") for i, t in enumerate(thresholds)])
    rows = F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"t{i}").alias("pairs")) for i, t in enumerate(thresholds)])
    return agg.select(label, F.inline(rows)).where(F.col("pairs") > 0).select("threshold", label, "pairs")


def class_contrast(pairs: DataFrame, label: str = "is_match", empty_mean: float = None) -> DataFrame:
    """Per feature: missing values, match mean, non-match mean and their difference.

    Missing (NULL or NaN) values are left out of the means.  A class with no
    value for a feature has a NULL mean, or ``empty_mean`` when given.
    """
    aggs = []
    is_m = F.col(label)
    for s in SCORES:
        v = F.when(~F.isnan(F.col(s)), F.col(s))
        aggs += [
            F.count_if(v.isNull()).alias(f"{s}__missing"),
            F.avg(F.when(is_m, v)).alias(f"{s}__match_mean"),
            F.avg(F.when(~is_m, v)).alias(f"{s}__nonmatch_mean"),
        ]
    agg = pairs.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("feature"),
                F.col(f"{s}__missing").cast("bigint").alias("missing"),
                F.col(f"{s}__match_mean").alias("match_mean"),
                F.col(f"{s}__nonmatch_mean").alias("nonmatch_mean"),
            )
            for s, name in zip(SCORES, FEATURES)
        ]
    )
    out = agg.select(F.inline(rows))
    if empty_mean is not None:
        out = out.fillna(empty_mean, ["match_mean", "nonmatch_mean"])
    return out.withColumn("mean_diff", F.col("match_mean") - F.col("nonmatch_mean"))
