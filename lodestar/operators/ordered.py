"""Number the rows of a large table in one global order.

The rows are range partitioned and sorted, so every file holds one stretch of
the order and all files are of like size, however often one key occurs.  A
small table with one row per file (its first row and its length) turns the
place of a row in its file into its place in the whole table.  Nothing but that
small table is ever ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FILE, ROW, PLACE = "_file", "_row", "place"


def write_in_order(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """Write ``rows`` in ascending ``order`` (nulls first) to ``path`` and read them back by :func:`read_in_order`.

    Spark samples the order columns before it deals the rows, which computes ``rows`` twice: write costly ones first.
    """
    rows.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)
    return read_in_order(rows.sparkSession, path, order)


def file_spans(rows: DataFrame, order: list[str]) -> DataFrame:
    """Per file of an ordered table with ``_file``: its rows ``n`` and the number of rows ``before`` it."""
    files = rows.groupBy(FILE).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*order)).alias("first"))
    earlier = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    return files.select(FILE, "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))


def with_file_rows(table: DataFrame) -> DataFrame:
    """A table just read from Parquet files with the file (``_file``) of every row and its 0-based place in it (``_row``)."""
    return table.select("*", F.col("_metadata.file_name").alias(FILE), F.col("_metadata.row_index").alias(ROW))


def read_in_order(spark: SparkSession, path: str, order: list[str]) -> DataFrame:
    """A table written by :func:`write_in_order` with ``place``, the 0-based place of each row in the whole order."""
    rows = with_file_rows(spark.read.parquet(path))
    placed = rows.join(F.broadcast(file_spans(rows, order)), FILE)
    return placed.withColumn(PLACE, F.col("before") + F.col(ROW)).drop(FILE, ROW, "n", "before")
