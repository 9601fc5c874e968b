"""Forecast hourly counts of the coming week from the weeks before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEK_HOURS = 168


def weekly_forecast(history: DataFrame, group: str, weeks: int) -> DataFrame:
    """Add ``forecast`` to ``history``: one row per group and hour of the week, ``known`` = its count over ``weeks`` weeks.

    The mean of an hour is drawn towards the mean of its group as far as chance alone would explain their difference: the
    hours of a group differ by some variance, of which counting noise (as large as the mean, divided by the weeks) is taken
    off.  A group with a clear weekly rhythm keeps it, and one without gets an even forecast.  All 168 rows of a
    group must be there, hours without events as 0.
    """
    week = Window.partitionBy(group)
    hourly = F.col("known") / F.lit(float(weeks))
    spread = history.select("*", hourly.alias("hourly"), F.avg(hourly).over(week).alias("level"), F.var_pop(hourly).over(week).alias("variance"))
    rhythm = F.greatest(F.lit(0.0), F.lit(1.0) - F.coalesce(F.try_divide(F.col("level") / F.lit(float(weeks)), F.col("variance")), F.lit(1.0)))
    return spread.withColumn("forecast", F.col("level") + rhythm * (F.col("hourly") - F.col("level"))).drop("hourly", "level", "variance")
