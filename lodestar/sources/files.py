"""Read raw delivered files: text lines in file order, and CSV files with a header row.

Jobs work on tables of lines (``line_id``, ``line``) or of text columns; these
readers make such tables from the files as delivered, so the same loaders run
on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Bits of monotonically_increasing_id that count rows inside one split.
_ROW_BITS = (1 << 33) - 1


def read_lines(spark: SparkSession, path: str, name_column: str = None) -> DataFrame:
    """Lines of the text files at ``path`` (file, folder or glob): ``line_id``, ``file_name``, ``line_no``, ``line``.

    ``line_id`` is the 0-based position of the line over all files taken in
    path order, and ``line_no`` its 1-based number inside its file.  Rows are
    numbered inside each task, which may hold several splits; a small table
    with one row per split (its size and first number, in file and offset
    order) turns those into positions, so no line passes through the driver or
    a single task.  If files lie in folders ``<name_column>=<name>``, as Spark
    writes them, ``file_name`` is that name.
    """
    reader = spark.read if name_column is None else spark.read.schema(f"value string, `{name_column}` string")
    raw = reader.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col(name_column or "_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS))).alias("_row"),
    )
    splits = raw.groupBy("_path", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before_all = Window.orderBy("_path", "_start").rowsBetween(Window.unboundedPreceding, -1)
    before_file = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_path", "_start",
        (F.coalesce(F.sum("_n").over(before_all), F.lit(0)) - F.col("_first")).alias("_global"),
        (F.coalesce(F.sum("_n").over(before_file), F.lit(0)) - F.col("_first")).alias("_in_file"),
    )
    return raw.join(offsets, ["_path", "_start"]).select(
        (F.col("_global") + F.col("_row")).cast("bigint").alias("line_id"),
        "file_name",
        (F.col("_in_file") + F.col("_row") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def read_csv_with_header(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with a header row, every column read as text; a file with other column names stops the job.

    Quotes are doubled inside quoted fields, backslashes are plain text, white space stays and an empty field is NULL.
    """
    return spark.read.csv(path, header=True, inferSchema=False, enforceSchema=False, quote='"', escape='"')


def read_mixed_csv(spark: SparkSession, path: str, columns: list, work_dir: str, name_column: str = None) -> DataFrame:
    """The named ``columns`` of CSV files that each have an order of their own: ``file_name`` and the columns, as text.

    A column is found by its name in the header of the file, whatever its case and the spaces around it; of repeated
    names the first counts.  A file that lacks one of ``columns`` stops the job, which names both.  The headers, one row
    per file, come from a first scan that only splits lines and are written to ``work_dir``; a join with them then tells
    every row where its values stand, so that any number of layouts takes one further scan.  An empty field is NULL, also
    where a row is shorter than its header.  ``name_column`` works as in :func:`read_lines`.
    """
    text = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("row"), "value")
    at_start = text.where((F.col("_metadata.file_block_start") == 0) & (F.trim("value") != ""))
    first = at_start.groupBy("path").agg(F.min_by("value", "row").alias("header"))
    first.write.mode("errorifexists").parquet(f"{work_dir}/headers")
    headers = spark.read.parquet(f"{work_dir}/headers")
    width = headers.agg(F.max(F.length(F.regexp_replace("header", "[^,]", "")) + 1)).first()[0] or 1
    cells = [f"c{i}" for i in range(width)]
    fields = F.from_csv("header", ", ".join(f"{c} string" for c in cells),
                        {"escape": '"', "ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true"})
    names = headers.select("path", fields.alias("f")).select("path", F.array(*[F.lower(F.trim(F.col(f"f.{c}"))) for c in cells]).alias("names"))
    places = names.select("path", *[F.coalesce(F.array_position("names", c.lower()), F.lit(0)).cast("int").alias(f"at_{c}") for c in columns])
    absent = F.array_compact(F.array(*[F.when(F.col(f"at_{c}") == 0, F.lit(c)) for c in columns]))
    faulty = places.select("path", absent.alias("absent")).where(F.size("absent") > 0).orderBy("path").first()
    if faulty is not None:
        raise ValueError(f"{faulty.path} lacks the column {', '.join(faulty.absent)}")
    schema = ", ".join(f"{c} string" for c in cells + ([f"`{name_column}`"] if name_column else []))
    rows = spark.read.schema(schema).csv(path, header=True, enforceSchema=True, quote='"', escape='"').select(
        F.col("_metadata.file_path").alias("path"), F.col(name_column or "_metadata.file_name").alias("file_name"),
        F.array(*cells).alias("cells"))
    return rows.join(places, "path").select(
        "file_name", *[F.expr(f"try_element_at(cells, at_{c})").alias(c) for c in columns])
