"""Link vectors of equal label whose cosine reaches a threshold, found through spherical-cap filters.

A filter is a random direction; a vector passes the ``FILTERS_PASSED`` filters
nearest to it, that is, it lies in the caps around their directions.  Close
vectors share caps, distant ones hardly ever do.  The directions form a
structured code (Becker, Ducas, Gama and Laarhoven, 2016): each is a pair of
codewords, one for each half of the vector, so all filters that a vector
passes are listed from two short tables of inner products instead of being
tried one by one.  Vectors that share a filter are compared exactly.

The number of directions follows the number of vectors, so that a filter holds
about one vector besides close ones at any size.

Null vectors, zero vectors and those with null or non-finite components link
with nothing, nor do vectors without a label or of different lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, inf, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import groups as G
from lodestar.operators.components import connected_components
from lodestar.workspace import read_table, run_dir

THRESHOLD = 0.98
# Filters that every vector passes: more find more of the close pairs.
FILTERS_PASSED = 24
# How many times the close surroundings of a vector a cap holds at least.
CAP_ROOM = 100
_PAIRS_AT_ONCE = 50_000
_PRODUCTS_AT_ONCE = 1 << 22


@lru_cache(maxsize=8)
def codewords(width: int, size: int, half: int) -> np.ndarray:
    """Random unit directions for one half of the vectors."""
    words = np.random.default_rng([20_240_502, width, half]).standard_normal((size, width))
    return words / np.linalg.norm(words, axis=1, keepdims=True)


def unit_rows(vectors: list[list[float]]) -> np.ndarray:
    """Vectors scaled to length 1 in double precision, shorter ones filled up with zeros."""
    x = np.zeros((len(vectors), max(map(len, vectors))))
    for row, vector in zip(x, vectors, strict=True):
        row[: len(vector)] = vector
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def most_codewords(width: int, threshold: float, passed: int) -> float:
    """How many codewords a half may have at most, so that caps stay wide enough for vectors at ``threshold``.

    In few dimensions many vectors are close to each other.  Caps must hold
    several times what lies within the threshold of a vector, or they part
    close pairs.
    """
    if threshold <= 0:
        return 1
    sine = sqrt(max(0.0, 1 - threshold**2))
    within = sine ** (width - 1) / (threshold * sqrt(2 * pi * width))  # share of the sphere
    return sqrt(passed / (CAP_ROOM * within)) if within else inf


def passed_filters(x: np.ndarray, size: int, threshold: float = THRESHOLD, passed: int = FILTERS_PASSED) -> list[np.ndarray]:
    """For each unit vector, the sorted numbers of the ``passed`` nearest of all ``size`` squared filters."""
    width = x.shape[1]
    cut = (width + 1) // 2
    size = int(min(size, most_codewords(width, threshold, passed)))
    if width < 4 or size <= passed:  # so few and wide caps spare no comparison: one filter holds all
        return [np.zeros(1, np.int64)] * len(x)
    halves = codewords(cut, size, 0).T, codewords(width - cut, size, 1).T
    # The codewords at places i and j of their halves make one of the nearest filters only if i * j of them are not too many.
    first, second = np.array([(i, j) for i in range(passed) for j in range(passed) if (i + 1) * (j + 1) <= passed]).T
    found: list[np.ndarray] = []
    step = max(1, _PRODUCTS_AT_ONCE // size)
    for at in range(0, len(x), step):
        places, products = [], []
        for part, words in zip((x[at : at + step, :cut], x[at : at + step, cut:]), halves, strict=True):
            near = part @ words
            best = np.argpartition(-near, passed - 1, axis=1)[:, :passed]
            best = np.take_along_axis(best, np.argsort(-np.take_along_axis(near, best, 1), axis=1), 1)
            places.append(best)
            products.append(np.take_along_axis(near, best, 1))
        nearest = np.argsort(-(products[0][:, first] + products[1][:, second]), axis=1)[:, :passed]
        found.extend(np.sort(np.take_along_axis(places[0][:, first] * size + places[1][:, second], nearest, 1), axis=1))
    return found


def filter_column(vector: Column, size: int, threshold: float = THRESHOLD) -> Column:
    """The filters that the vectors of a column pass."""

    @F.arrow_udf("array<long>")
    def decode(vectors: pa.Array) -> pa.Array:
        rows = vectors.to_pylist()
        found: list[np.ndarray] = [np.zeros(0, np.int64)] * len(rows)
        for width in {len(r) for r in rows}:
            at = [k for k, r in enumerate(rows) if len(r) == width]
            for k, filters in zip(at, passed_filters(unit_rows([rows[k] for k in at]), size, threshold), strict=True):
                found[k] = filters
        return pa.array(found, pa.list_(pa.int64()))

    return decode(vector)


def first_common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest value that each row of ``a`` shares with the same row of ``b``; both sorted, each pair sharing one."""
    at_a, at_b = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
    open_ = np.arange(len(a))
    while len(open_):
        x, y = a[open_, at_a[open_]], b[open_, at_b[open_]]
        at_a[open_] += x < y
        at_b[open_] += y < x
        open_ = open_[x != y]
    return a[np.arange(len(a)), at_a]


def _linked(rows: DataFrame, threshold: float) -> DataFrame:
    """``member``, ``links``, ``root`` per tile, each pair counted in its first common filter."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in G.whole_groups(batches):
            x = unit_rows(table["vector"].to_pylist())
            ids, copies, own = (table[k].to_numpy() for k in ("member", "copies", "filter"))
            lists = table["filters"].to_pylist()
            filters = np.full((len(ids), max(map(len, lists))), np.iinfo(np.int64).max)
            for k, values in enumerate(lists):
                filters[k, : len(values)] = values
            links, left, right = np.zeros(len(ids), np.int64), [], []
            for i, j in G.pairs(table, bounds):
                for at in range(0, len(i), _PAIRS_AT_ONCE):
                    a, b = i[at : at + _PAIRS_AT_ONCE], j[at : at + _PAIRS_AT_ONCE]
                    close = np.einsum("ij,ij->i", x[a], x[b]) >= threshold
                    a, b = a[close], b[close]
                    first = first_common(filters[a], filters[b]) == own[a]
                    a, b = a[first], b[first]
                    np.add.at(links, a, copies[b])
                    np.add.at(links, b, copies[a])
                    left.append(a)
                    right.append(b)
            if left:
                root = G.roots(len(ids), np.concatenate(left), np.concatenate(right), ids)
                found = links > 0
                yield pa.RecordBatch.from_arrays([pa.array(v[found]) for v in (ids, links, root)], names=["member", "links", "root"])

    return rows.mapInArrow(compare, "member long, links long, root long")


def near_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id``, ``kept`` for every row of ``vectors`` (vec_id, embedding, label)."""
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "near-vectors")

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    vector = F.col("embedding").cast("array<double>")
    usable = F.col("label").isNotNull() & F.forall(vector, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False))) & F.exists(
        vector, lambda v: v != 0)
    same = F.when(usable, F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"), F.size("embedding"), "label"))
    rows = stored("rows", vectors.select("vec_id", same.alias("same"), "label", F.when(usable, vector).alias("vector")))
    # Equal vectors of one label count once from here on.
    classes = stored("classes", rows.where("same is not null").groupBy("same").agg(
        F.min("vec_id").alias("member"), F.count(F.lit(1)).alias("copies")))
    largest = classes.groupBy("same.label").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 1
    size = max(4, ceil(sqrt(largest * FILTERS_PASSED)))
    passed = stored("filters", classes.join(rows.select(F.col("vec_id").alias("member"), "label", "vector").hint("merge"), "member").select(
        "member", "copies", "label", "vector", filter_column(F.col("vector"), size, threshold).alias("filters")))
    members = passed.select("member", "label", F.size("vector").alias("width"), F.explode("filters").alias("filter")).select(
        F.xxhash64("label", "width", "filter").alias("group"), "filter", "member")
    tiles = G.by_tile(G.tiles(members, "member").join(passed.drop("label").hint("merge"), "member"))
    found = stored("links", _linked(tiles, threshold))
    links = found.groupBy("member").agg(F.sum("links").alias("links"))
    components = connected_components(found, "member", "root").withColumnRenamed("node", "member")
    grouped = classes.join(links.hint("merge"), "member", "left").join(components.hint("merge"), "member", "left").select(
        "same", F.coalesce("component", "member").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.select("vec_id", "same").join(grouped.hint("merge"), "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings within each label, one row per vector."""
    return near_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"))
