"""Nearest-neighbour join: for every point the nearest of many targets, however far.

The targets are packed into pages of neighbours, pages into pages of pages, up
to one root, each with its bounding box.  Points are searched for by cell: the
box around the points of a grid cell goes down from the root and keeps only the pages that
may hold the nearest target of some point in it.  A page is out once its least
distance exceeds the greatest distance to another page.  What is left at the
bottom, mostly a few targets, is compared with each point of the cell.

So the work follows the number of occupied cells, not points times targets, and
neither a distant point nor an outlying target widens the search for others.
Everything runs as joins and expressions in the JVM.
"""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.ordered import write_in_order

# Side of the grid cells that points are searched by, in coordinate units.
CELL = 1.0 / 256
# Targets of a page, and pages of a page above.
PAGE = 32
# Targets whose distances differ by no more than this are equally near; the smallest id wins.
TIE = 1e-9
# Bounds are computed in floating point, so they get some room.
ROUNDING = 1e-12
BOX = ("x0", "y0", "x1", "y1")


def _bounds(prefix: str = "") -> list[Column]:
    x0, y0, x1, y1 = (F.col(c) for c in BOX)
    return [F.min(x0).alias(prefix + "x0"), F.min(y0).alias(prefix + "y0"), F.max(x1).alias(prefix + "x1"), F.max(y1).alias(prefix + "y1")]


def pack(targets: DataFrame, folder: str, page: int = PAGE) -> list[DataFrame]:
    """Write ``targets`` (id, x, y) as a tree of pages: tables of ``node``, its ``parent`` and its box, from the bottom to below the root.

    Targets at one place count once, by the smallest id.  They are cut into strips by ``x`` and the strips into pages by ``y``.
    """
    spark = targets.sparkSession
    places = targets.groupBy("x", "y").agg(F.min("id").alias("id"))
    by_x = write_in_order(places, ["x", "y"], f"{folder}/by_x")
    n = by_x.count()
    strips = ceil(sqrt(n / page))
    striped = by_x.withColumn("strip", F.floor(F.col("place") * strips / max(1, n))).drop("place")
    level = write_in_order(striped, ["strip", "y", "x"], f"{folder}/by_strip").select(
        F.col("place").alias("node"), F.floor(F.col("place") / page).alias("parent"), F.col("x").alias("x0"), F.col("y").alias("y0"),
        F.col("x").alias("x1"), F.col("y").alias("y1"), "id")
    levels = [level]
    while n > page:
        n = ceil(n / page)
        path = f"{folder}/level{len(levels)}"
        levels[-1].groupBy(F.col("parent").alias("node")).agg(*_bounds()).withColumn(
            "parent", F.floor(F.col("node") / page)).write.parquet(path)
        levels.append(spark.read.parquet(path))
    return levels


def _apart(a0: str, a1: str, b0: str, b1: str) -> tuple[Column, Column]:
    """Least and greatest distance between values of two ranges."""
    return (F.greatest(F.lit(0.0), F.col(a0) - F.col(b1), F.col(b0) - F.col(a1)),
            F.greatest(F.col(a1) - F.col(b0), F.col(b1) - F.col(a0)))


def search(boxes: DataFrame, key: list[str], levels: list[DataFrame], page: int = PAGE) -> DataFrame:
    """``key``, ``id``, ``x`` and ``y`` of the targets that may be the nearest one to a point in a box (x0, y0, x1, y1)."""
    found = boxes.select(*key, *[F.col(c).alias(f"q{c}") for c in BOX], F.lit(0).cast("long").alias("parent"))
    by_box = Window.partitionBy(*key)
    near_x, far_x = _apart("qx0", "qx1", "x0", "x1")
    near_y, far_y = _apart("qy0", "qy1", "y0", "y1")
    for depth, nodes in enumerate(reversed(levels), 1):
        if page**depth <= 100_000:  # a level holds no more nodes than that, so it may go to every task
            nodes = F.broadcast(nodes)
        met = found.join(nodes, "parent")
        bounded = met.withColumn("near", F.sqrt(near_x * near_x + near_y * near_y)).withColumn(
            "bound", F.min(F.sqrt(far_x * far_x + far_y * far_y)).over(by_box))
        left = bounded.where(F.col("near") * (1 - ROUNDING) <= F.col("bound") * (1 + ROUNDING) + TIE)
        found = left.drop("parent", "near", "bound", *BOX) if depth < len(levels) else left
        found = found.withColumnRenamed("node", "parent")
    return found.select(*key, "id", F.col("x0").alias("x"), F.col("y0").alias("y"))


def nearest(points: DataFrame, x: str, y: str, targets: DataFrame, folder: str, cell: float = CELL, page: int = PAGE) -> DataFrame:
    """``points`` with the ``nearest_id`` of ``targets`` (id, x, y) and its planar ``distance``; no rows if there is no target.

    Points and targets need finite coordinates.  ``points`` is read twice, so it should be a written table; the tree of targets
    is written to ``folder``.
    """
    keyed = points.withColumn("_cx", F.floor(F.col(x) / cell)).withColumn("_cy", F.floor(F.col(y) / cell))
    boxes = keyed.select("_cx", "_cy", F.col(x).alias("x0"), F.col(y).alias("y0"), F.col(x).alias("x1"), F.col(y).alias("y1")).groupBy(
        "_cx", "_cy").agg(*_bounds())
    candidates = search(boxes, ["_cx", "_cy"], pack(targets, folder, page), page)
    near = candidates.groupBy("_cx", "_cy").agg(F.collect_list(F.struct("id", "x", "y")).alias("_near"))
    dx, dy = (lambda t: t["x"] - F.col(x)), (lambda t: t["y"] - F.col(y))
    measured = keyed.join(near, ["_cx", "_cy"]).withColumn("_near", F.transform("_near", lambda t: F.struct(
        F.sqrt(dx(t) * dx(t) + dy(t) * dy(t)).alias("distance"), t["id"].alias("id"))))
    least = F.array_min("_near")["distance"]
    tied = F.filter("_near", lambda t: t["distance"] <= F.col("distance") + TIE)
    return measured.withColumn("distance", least).withColumn("nearest_id", F.array_min(F.transform(tied, lambda t: t["id"]))).drop(
        "_cx", "_cy", "_near")
