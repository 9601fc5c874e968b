"""Number the rows of each key in order and pair each row with its successor.

A plain ``Window.partitionBy(key)`` puts every row of a key into one task, so a
hot key (a shared licence, NULL) can hold a large share of the data in one
task.  Here the rows are written in the order of key and row, in files of like
size; a hot key fills many files, down to a few rows of a single hour.  Each
file is numbered on its own, and a small table with one row per file carries
the running count and the successor across the borders.  No Python runs and
nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.ordered import FILE, ROW, with_file_rows
from lodestar.workspace import run_dir


def _borders(rows: DataFrame, key: str, order: list, carry: list) -> DataFrame:
    """Per file: its last row, its first key with the rows that key has in earlier files, and the first row of the next file."""
    keys = rows.groupBy(FILE, key).agg(
        F.min(ROW).alias("at"), F.count(F.lit(1)).alias("n"), F.min_by(F.struct(*order), ROW).alias("order"),
        F.min_by(F.struct(*carry), ROW).alias("carried"))
    files = keys.groupBy(FILE).agg(
        F.min(F.struct(F.col(key).alias("key"), "order", "carried")).alias("head"), F.max_by(F.struct(F.col(key).alias("key")), "at").alias("tail"),
        F.max("at").alias("tail_at"), F.sum("n").alias("n"))
    in_order = Window.orderBy("head")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    files = files.select(
        "*", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.lag("tail").over(in_order)["key"].eqNullSafe(F.col("head.key")) & F.lag("n").over(in_order).isNotNull(),
                   F.lit(False)).alias("continued"))
    # Where the last key of a file starts, unless it started in an earlier file.
    started = F.when((F.col("tail_at") > 0) | ~F.col("continued"), F.col("before") + F.col("tail_at"))
    return files.withColumn("started", started).select(
        F.col(FILE), (F.col("n") - 1).alias("_last"), F.struct(F.col("head.key").alias("key")).alias("_first"),
        F.when(F.col("continued"), F.col("before") - F.last("started", ignorenulls=True).over(earlier)).otherwise(0).alias("_counted"),
        F.lead("head").over(in_order).alias("_next"))


def sequence_rows(df: DataFrame, key: str, order: list, carry: list, seq: str = "seq", next_prefix: str = "next_") -> DataFrame:
    """Add ``seq`` (1-based position within ``key`` by ``order``) and ``next_<c>`` for each ``carry`` column.

    ``order`` must be a total order within a key, so it should end with a unique
    id.  ``next_<c>`` is NULL on the last row of a key.  NULL keys form one group.
    """
    path = f"{run_dir(df.sparkSession, 'sequence')}/rows"
    df.repartitionByRange(key, *order).sortWithinPartitions(key, *order).write.parquet(path)
    rows = with_file_rows(df.sparkSession.read.parquet(path))
    here = Window.partitionBy(FILE, key).orderBy(ROW)
    local = rows.select("*", F.row_number().over(here).alias("_local"), F.lead(F.struct(*carry)).over(here).alias("_lead"))
    joined = local.join(F.broadcast(_borders(rows, key, order, carry)), FILE)
    same = lambda other: F.col(f"{other}.key").eqNullSafe(F.col(key))
    counted = F.when(same("_first"), F.col("_counted")).otherwise(0)
    crossing = F.when((F.col(ROW) == F.col("_last")) & F.col("_next").isNotNull() & same("_next"), F.col("_next.carried"))
    following = F.coalesce("_lead", crossing)
    return joined.select(
        *[F.col(c) for c in df.columns], (F.col("_local") + counted).cast("bigint").alias(seq),
        *[following[c].alias(f"{next_prefix}{c}") for c in carry])
