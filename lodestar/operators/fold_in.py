"""Factors for users that a fitted implicit-feedback model has not seen.

With all item factors fixed, the training loss of one user is a least-squares
problem with as many unknowns as there are factors.  Its sums are aggregated
in Spark, so a user with very many plays is no burden; only the small solution runs in
Python.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold_in(plays: DataFrame, item_factors: DataFrame, rank: int, reg: float, alpha: float) -> DataFrame:
    """``id`` and ``features`` for every user of ``plays`` (user_id, item_id, plays) with an item that the model knows.

    Every row is an observation with confidence ``1 + alpha * |plays|``; without a positive count the factors are zero.
    """
    f = lambda i: F.col("features")[i].cast("double")
    corners = [(i, j) for i in range(rank) for j in range(i + 1)]
    everything = item_factors.agg(F.array(*[F.sum(f(i) * f(j)) for i, j in corners])).first()[0]
    extra, liked = F.lit(alpha) * F.abs("plays"), F.col("plays") > 0
    sums = plays.join(item_factors.withColumnRenamed("id", "item_id"), "item_id").groupBy("user_id").agg(
        F.array(*[F.sum(extra * f(i) * f(j)) for i, j in corners]).alias("products"),
        F.array(*[F.sum(F.when(liked, (1 + extra) * f(i)).otherwise(0.0)) for i in range(rank)]).alias("target"),
        F.count_if(liked).alias("n"))

    @F.arrow_udf("array<float>")
    def solve(products: pa.Array, target: pa.Array, n: pa.Array) -> pa.Array:
        rows, columns = (np.array(side) for side in zip(*corners))
        solved = []
        for own, right, liked in zip(products.to_pylist(), target.to_pylist(), n.to_pylist()):
            left = np.zeros((rank, rank))
            left[rows, columns] = left[columns, rows] = np.array(everything) + own
            solved.append(np.linalg.solve(left + reg * liked * np.eye(rank), right).tolist() if liked else [0.0] * rank)
        return pa.array(solved, pa.list_(pa.float32()))

    return sums.select(F.col("user_id").alias("id"), solve("products", "target", "n").alias("features"))
