"""Where and when points cluster more than chance explains: the Getis-Ord score of cells in space and time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AXES = ("cell_x", "cell_y", "cell_t")


def cell_scores(cells: DataFrame) -> DataFrame:
    """``z_score`` of every cell of ``cells`` (cell_x, cell_y, cell_t and ``n`` > 0 points, each cell once).

    The score compares the points in a cell and the cells next to it, edges and corners included, with what equally many
    cells hold on average over the whole cube that the cells span, empty ones counted.  It is NULL where all cells hold the
    same number or all are neighbours.  Each cell hands its count to its neighbours, so that the work grows with the cells
    in use, not with the cube.  ``cells`` is read twice; pass a written table.
    """
    span = cells.agg(F.struct(
        *[F.min(a).alias(f"low_{a}") for a in AXES], *[F.max(a).alias(f"high_{a}") for a in AXES],
        F.sum("n").cast("decimal(38,0)").alias("total"), F.sum(F.col("n").cast("decimal(19,0)") * F.col("n")).cast("decimal(38,0)").alias("squares"),
    ).alias("cube")).scalar()
    steps = [F.explode(F.array(*[F.lit(i) for i in (-1, 0, 1)])).alias("step") for _ in AXES]
    given = cells.select(*AXES, "n", F.lit(True).alias("own"))
    for axis, step in zip(AXES, steps):
        moved = given.select("*", step)
        given = moved.withColumn("own", F.col("own") & (F.col("step") == 0)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
    sums = given.groupBy(*AXES).agg(F.sum("n").alias("near"), F.max(F.when(F.col("own"), F.col("n"))).alias("n")).where(F.col("n").isNotNull())
    cube, size, k = F.col("cube"), F.lit(1).cast("decimal(38,0)"), F.lit(1.0)
    for a in AXES:
        low, high = cube[f"low_{a}"], cube[f"high_{a}"]
        size = (size * (high - low + 1).cast("decimal(19,0)")).cast("decimal(38,0)")
        k = k * (F.least(F.col(a) + 1, high) - F.greatest(F.col(a) - 1, low) + 1)
    # The spread is taken from whole numbers, so that it is exactly 0 where all cells are alike.
    excess = (size * cube["squares"] - cube["total"] * cube["total"]).cast("double")
    cells_in_all = size.cast("double")
    spread = F.sqrt(excess) / cells_in_all
    scale = spread * F.sqrt(F.try_divide(cells_in_all * k - k * k, cells_in_all - 1))
    score = F.try_divide(F.col("near") - cube["total"].cast("double") / cells_in_all * k, scale)
    return sums.select("*", span.alias("cube")).select(*AXES, "n", score.alias("z_score"))
