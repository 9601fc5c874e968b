"""Column profiles: count, missing count, mean, deviation, minimum and maximum.

Profiles of many columns come out of one aggregation pass (one row per
column after an unpivot), optionally per group.  Stored profiles carry the
sum of squared deviations (``m2``) so that profiles of separate batches can
be merged exactly, without rereading the rows they came from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STAT_COLUMNS = ["n", "mean", "stdev", "min", "max"]
PROFILE_COLUMNS = ["n", "missing", "mean", "m2", "min", "max"]


def _present(c: str) -> Column:
    # NaN counts as missing, like NULL.
    return F.when(~F.isnan(F.col(c)), F.col(c))


def _unpivot(agg: DataFrame, group: list, columns: list, names: list, stats: list, label: str) -> DataFrame:
    rows = F.array(
        *[
            F.struct(F.lit(name).alias(label), *[F.col(f"{c}__{s}").alias(s) for s in stats])
            for c, name in zip(columns, names)
        ]
    )
    return agg.select(*group, F.inline(rows))


def column_stats(df: DataFrame, columns: list, names: list = None, label: str = "feature") -> DataFrame:
    """One row per column: n (present values), mean, population stdev, min, max; NaN and NULL left out."""
    names = names or columns
    aggs = []
    for c in columns:
        v = _present(c)
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_pop(v).alias(f"{c}__stdev"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    return _unpivot(df.agg(*aggs), [], columns, names, STAT_COLUMNS, label)


def profile(df: DataFrame, columns: list, names: list = None, group: list = (), label: str = "feature") -> DataFrame:
    """Mergeable profile per group and column: n, missing, mean, m2, min, max (one pass)."""
    names = names or columns
    aggs = []
    for c in columns:
        v = _present(c)
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.count_if(v.isNull()).alias(f"{c}__missing"),
            F.avg(v).alias(f"{c}__mean"),
            (F.var_pop(v) * F.count(v)).alias(f"{c}__m2"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    agg = df.groupBy(*group).agg(*aggs) if group else df.agg(*aggs)
    return _unpivot(agg, list(group), columns, names, PROFILE_COLUMNS, label)


def finish_profile(profiles: DataFrame) -> DataFrame:
    """Turn m2 into the population deviation; statistics are NULL where n is 0."""
    n = F.col("n")
    return profiles.select(
        *[c for c in profiles.columns if c not in PROFILE_COLUMNS],
        n.cast("bigint").alias("n"),
        F.col("missing").cast("bigint").alias("missing"),
        F.when(n > 0, F.col("mean")).alias("mean"),
        F.when(n > 0, F.sqrt(F.col("m2") / n)).alias("stdev"),
        F.when(n > 0, F.col("min")).alias("min"),
        F.when(n > 0, F.col("max")).alias("max"),
    )


def merge_profiles(profiles: DataFrame, keys: list) -> DataFrame:
    """Combine stored partial profiles that share ``keys`` into one profile each.

    Pooled mean ``mu = sum(n * mean) / sum(n)`` and
    ``m2 = sum(m2_i + n_i * (mean_i - mu)^2)``; missing counts add, min and max
    combine.  Partials with n = 0 add only their missing count.
    """
    w = Window.partitionBy(*keys)
    n = F.col("n")
    total = F.sum(n).over(w)
    mu = F.sum(F.when(n > 0, n * F.col("mean"))).over(w) / total
    staged = profiles.select(*keys, "n", "missing", "mean", "m2", "min", "max", mu.alias("_mu"))
    dev = F.when(n > 0, F.col("m2") + n * (F.col("mean") - F.col("_mu")) * (F.col("mean") - F.col("_mu")))
    return staged.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.sum("missing").alias("missing"),
        F.max("_mu").alias("mean"),
        F.coalesce(F.sum(dev), F.lit(0.0)).alias("m2"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
    )
