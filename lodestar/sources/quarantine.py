"""Split parsed rows into good rows and quarantined rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ON_ERROR_MODES = ("quarantine", "fail")


class Loaded(NamedTuple):
    """Result of a loader: the good rows and the rejected rows with their reason."""

    good: DataFrame
    quarantine: DataFrame


def split_rows(parsed: DataFrame, error: str, good_cols: list, bad_cols: list, on_error: str,
               ok: str = None) -> Loaded:
    """Route rows with a NULL ``error`` column to ``good`` and the rest to ``quarantine``.

    ``ok``, when given, names a boolean column that is true exactly when
    ``error`` is NULL but is cheaper to test (one pattern over the whole row);
    filters use it, since Spark moves filters down to the scan and there
    re-evaluates the full per-field parse for every test.  With
    ``on_error="fail"`` a rejected row stops the job with its reason.
    """
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, not {on_error!r}")
    err = F.col(error)
    is_good = F.col(ok) if ok else err.isNull()
    if on_error == "fail":
        guard = F.when(~is_good, F.raise_error(F.concat(F.lit("malformed row: "), err)))
        checked = parsed.withColumn("_guard", guard)
        good = checked.where(F.col("_guard").isNull()).select(*good_cols)
    else:
        good = parsed.where(is_good).select(*good_cols)
    bad = parsed.where(~is_good).select(*bad_cols, err.alias("reason"))
    return Loaded(good, bad)


def write_rejected(loaded: Loaded, path: str) -> None:
    """Write the rejected rows of a load, so that they can be inspected and repaired."""
    loaded.quarantine.write.mode("errorifexists").parquet(path)


def first_error(*checks: tuple) -> Column:
    """The message of the first failing ``(failed, message)`` check, else NULL."""
    expr = None
    for failed, message in reversed(checks):
        expr = F.when(failed, F.lit(message)) if expr is None else F.when(failed, F.lit(message)).otherwise(expr)
    return expr


def write_split(parsed: DataFrame, error: str, good_cols: list, bad_cols: list, path: str) -> Loaded:
    """Parse once, write good and rejected rows side by side under ``path``, read both back.

    The raw input is scanned a single time; the written table (partitioned by
    ``_part`` = good / quarantine) then cuts the lineage for every later step.
    """
    spark = parsed.sparkSession
    err = F.col(error)
    out = parsed.select(
        *[c for c in dict.fromkeys(good_cols + bad_cols)],
        err.alias("reason"),
        F.when(err.isNull(), F.lit("good")).otherwise(F.lit("quarantine")).alias("_part"),
    )
    out.write.mode("errorifexists").partitionBy("_part").parquet(path)
    written = spark.read.schema(out.schema).parquet(path)
    good = written.where(F.col("_part") == "good").select(*good_cols)
    bad = written.where(F.col("_part") == "quarantine").select(*bad_cols, "reason")
    return Loaded(good, bad)
