"""Judge recommendations by plays that the model has not seen: area under the ROC curve, user by user.

The area of a user is the chance that an item they did play later ranks above
one they never played.  Items of popularity alone are compared exactly, from
counts per user and popularity.  A model gives every user an order of their own, so its positives are
compared with a fixed sample of the items; a catalogue up to the size of the sample is compared whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Items that stand for the catalogue.  The standard error of a user's area is at most 0.5 / sqrt(SAMPLE_ITEMS), or 0.0035.
SAMPLE_ITEMS = 20_000
# Positives of one user that are ranked in one step.
POSITIVES_AT_ONCE = 10_000


def item_popularity(training: DataFrame) -> DataFrame:
    """``item_id`` and ``popularity``, its plays in all training rows."""
    return training.groupBy("item_id").agg(F.sum("plays").alias("popularity"))


def judged_pairs(plays: DataFrame, held_out: Column, items: DataFrame) -> DataFrame:
    """Per user of the training rows, their training ``items``, and whether each is ``positive``: played in held-out rows only."""
    pairs = plays.groupBy("user_id", "item_id").agg(F.bool_and(held_out).alias("positive"))
    users = pairs.where(~F.col("positive")).select("user_id").distinct()
    return pairs.join(users, "user_id", "left_semi").join(items, "item_id")


def popularity_areas(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Per user with positives and negatives: their number of ``positives`` and the ``area`` of ranking by popularity."""
    below = lambda c, *by: F.coalesce(F.sum(c).over(Window.partitionBy(*by).orderBy("popularity").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    levels = items.groupBy("popularity").agg(F.count(F.lit(1)).alias("equal")).withColumn("lower", below("equal"))
    own = pairs.groupBy("user_id", "popularity").agg(F.count(F.lit(1)).alias("own"), F.count_if("positive").alias("hits"))
    ranked = own.withColumn("own_lower", below("own", "user_id")).join(levels, "popularity")
    won = F.col("hits") * (F.col("lower") - F.col("own_lower") + (F.col("equal") - F.col("own")) / 2)
    catalogue = items.select(F.count(F.lit(1))).scalar()
    users = ranked.groupBy("user_id").agg(F.sum("hits").alias("positives"), (catalogue - F.sum("own")).alias("negatives"), F.sum(won).alias("won"))
    return users.where("positives > 0 and negatives > 0").select(
        "user_id", "positives", (F.col("won") / (F.col("positives") * F.col("negatives"))).alias("area"))


def model_areas(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame, sample: int = SAMPLE_ITEMS) -> DataFrame:
    """Per user with positives: the ``area`` of ranking by the product of user and item factors (``id``, ``features``)."""
    chosen = item_factors.orderBy(F.xxhash64("id"), "id").limit(sample).collect()
    catalogue = np.array([r.features for r in chosen], np.float64).reshape(len(chosen), -1)
    places = pairs.sparkSession.createDataFrame([(r.id, i) for i, r in enumerate(chosen)], "item_id int, at int")
    known = pairs.join(F.broadcast(places), "item_id").groupBy("user_id").agg(F.collect_list("at").alias("known"))

    hits = pairs.where("positive").join(item_factors.select(F.col("id").alias("item_id"), F.col("features").alias("item")), "item_id")
    sizes = hits.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / POSITIVES_AT_ONCE).alias("parts"))
    dealt = hits.join(sizes, "user_id").groupBy("user_id", F.pmod(F.xxhash64("item_id"), "parts").alias("part")).agg(
        F.collect_list("item").alias("items"), F.count(F.lit(1)).alias("n"))

    @F.arrow_udf("double")
    def won(users: pa.Array, items: pa.Array, known: pa.Array) -> pa.Array:
        """Share of the unknown items that rank below each of a user's positives, summed; ties count half."""
        shares = []
        for user, hits, own in zip(users, items, known, strict=True):
            factors = np.array(user.as_py(), np.float64)
            others = np.sort(np.delete(catalogue @ factors, own.as_py() or []))
            scores = np.array(hits.as_py(), np.float64) @ factors
            ranks = np.searchsorted(others, scores, "left") + np.searchsorted(others, scores, "right")
            shares.append(float(ranks.sum()) / 2 / len(others) if len(others) else None)
        return pa.array(shares, pa.float64())

    users = user_factors.select(F.col("id").alias("user_id"), F.col("features").alias("user"))
    scored = dealt.join(users, "user_id").join(known, "user_id", "left").withColumn("won", won("user", "items", "known"))
    return scored.groupBy("user_id").agg((F.sum("won") / F.sum("n")).alias("area")).where("area is not null")
