"""Connected components of a graph given as a table of edges.

Works by alternating star contractions (Kiveris and others, 2014): every node
sends its larger neighbours, and then its smaller ones, to the smallest node it
knows, until each component is a star around its smallest node.  Each step is
a few joins over the remaining edges, with both sides shuffled; no component is
ever gathered in one task, and the steps grow with the logarithm of the longest path.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.workspace import run_dir


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Edges ``u``, ``v`` with the smallest ``v`` of each ``u`` as ``m``."""
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("m")).hint("merge"), "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    moved = _to_smallest(edges)
    return moved.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        moved.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node``, ``component``: the smallest node reachable from each node that has an edge to another one.

    Self-loops, repeated edges and edges with a null end are ignored.
    """
    spark, folder = edges.sparkSession, run_dir(edges.sparkSession, "components")
    a, b = F.col(left), F.col(right)
    now = edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    before = None
    for step in count():
        now.write.parquet(f"{folder}/{step}")
        now = spark.read.parquet(f"{folder}/{step}")
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, now = state, _small_star(_large_star(now))
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
