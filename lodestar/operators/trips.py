"""Trip cleaning, sessions, idle gaps and idle-time statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.parse import trunc_div
from lodestar.operators.sequence import sequence_rows
from lodestar.operators.zones import assign_zone

MS_PER_HOUR = 3_600_000
# Session order: pickup time, then drop-off time, coordinates and row id to break ties.
SESSION_ORDER = ["pickup_ms", "dropoff_ms", "pickup_x", "pickup_y", "dropoff_x", "dropoff_y", "row_id"]
COORDS = ["pickup_x", "pickup_y", "dropoff_x", "dropoff_y"]


def trip_hours(pickup_ms: Column, dropoff_ms: Column) -> Column:
    """Whole hours of a trip, truncated toward zero."""
    return trunc_div(dropoff_ms - pickup_ms, MS_PER_HOUR)


def with_hours(trips: DataFrame, out: str = "hours") -> DataFrame:
    return trips.withColumn(out, trip_hours(F.col("pickup_ms"), F.col("dropoff_ms")))


def filter_duration(trips: DataFrame, low: int = 0, high: int = 3) -> DataFrame:
    """Keep trips whose whole hours lie between ``low`` and ``high`` (inclusive)."""
    return trips.where(trip_hours(F.col("pickup_ms"), F.col("dropoff_ms")).between(low, high))


def filter_zero_coords(trips: DataFrame) -> DataFrame:
    """Drop trips with any of the four coordinates equal to 0."""
    cond = None
    for c in COORDS:
        cond = (F.col(c) != 0) if cond is None else cond & (F.col(c) != 0)
    return trips.where(cond)


def clean_trips(trips: DataFrame) -> DataFrame:
    """Trips of 0 to 3 whole hours with all four coordinates non-zero."""
    return filter_zero_coords(filter_duration(trips))


def sessionize(trips: DataFrame, carry: list = ("row_id", "pickup_ms")) -> DataFrame:
    """Number each licence's trips in session order (``seq``) and attach the next trip's columns.

    All NULL licences form one session; no inactivity limit splits a session.
    Adds ``seq`` and ``next_<c>`` for each column in ``carry``.
    """
    return sequence_rows(trips, "license", SESSION_ORDER, list(carry))


def idle_gaps(sessions: DataFrame) -> DataFrame:
    """One row per trip that has a successor: ``row_id``, ``next_row_id`` and ``seconds``.

    ``seconds`` is the time from this drop-off to the next pickup, truncated
    toward zero; zero and negative gaps are kept.
    """
    return sessions.where(F.col("next_row_id").isNotNull()).select(
        "row_id",
        "next_row_id",
        "license",
        "dropoff_x",
        "dropoff_y",
        trunc_div(F.col("next_pickup_ms") - F.col("dropoff_ms"), 1000).alias("seconds"),
    )


def idle_stats(gaps: DataFrame, group: str = "zone") -> DataFrame:
    """Per group, over gaps with seconds > 0: count, mean and sample deviation."""
    return (
        gaps.where(F.col("seconds") > 0)
        .groupBy(group)
        .agg(
            F.count(F.lit(1)).alias("gaps"),
            F.avg("seconds").alias("mean_seconds"),
            F.stddev_samp("seconds").alias("stddev_seconds"),
        )
    )


def utilization(trips: DataFrame, width: int = MS_PER_HOUR) -> DataFrame:
    """Per licence: trips, time with a trip running, time from first pickup to last drop-off, their ratio, most trips at once.

    Trips end after they start and run up to, not including, their drop-off.
    They are cut at multiples of ``width``, so the running count is taken over
    one stretch of time of a licence, never over all its trips; changes at the
    same instant are summed before the shuffle.
    """
    start, end = F.col("pickup_ms"), F.col("dropoff_ms")
    cut = trips.where(end > start).select(
        "license", start.alias("start"), end.alias("end"),
        F.explode(F.sequence(F.floor(start / width), F.floor((end - 1) / width))).alias("chunk"))
    begins = F.greatest("start", F.col("chunk") * width)
    stops = F.least("end", (F.col("chunk") + 1) * width)
    changes = cut.select("license", "chunk", F.inline(F.array(
        F.struct(begins.alias("at"), F.lit(1).alias("change"), (begins == F.col("start")).cast("int").alias("trips")),
        F.struct(stops.alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("trips")))))
    instants = changes.groupBy("license", "chunk", "at").agg(F.sum("change").alias("change"), F.sum("trips").alias("trips"))
    in_order = Window.partitionBy("license", "chunk").orderBy("at")
    running = instants.select(
        "license", "at", "trips", F.sum("change").over(in_order).alias("running"), F.lead("at").over(in_order).alias("until"))
    totals = running.groupBy("license").agg(
        F.sum("trips").alias("trips"),
        F.sum(F.when(F.col("running") > 0, F.col("until") - F.col("at"))).alias("busy_ms"),
        (F.max("at") - F.min("at")).alias("span_ms"),
        F.max("running").alias("max_running"))
    return totals.select("license", "trips", "busy_ms", "span_ms", (F.col("busy_ms") / F.col("span_ms")).alias("utilization"), "max_running")


def zone_hour_demand(trips: DataFrame, zones: DataFrame, grid: DataFrame = None) -> DataFrame:
    """Pickups and drop-offs per UTC hour (``hour_ms``, its start) and zone; a trip counts once as each."""
    ends = trips.select(F.inline(F.array(
        F.struct(F.col("pickup_ms").alias("ms"), F.col("pickup_x").alias("x"), F.col("pickup_y").alias("y"), F.lit(1).alias("pickups"),
                 F.lit(0).alias("dropoffs")),
        F.struct(F.col("dropoff_ms").alias("ms"), F.col("dropoff_x").alias("x"), F.col("dropoff_y").alias("y"), F.lit(0).alias("pickups"),
                 F.lit(1).alias("dropoffs")))))
    hour = (F.floor(F.col("ms") / MS_PER_HOUR) * MS_PER_HOUR).cast("bigint")
    return merged_demand(assign_zone(ends, "x", "y", zones, "zone", grid=grid).withColumn("hour_ms", hour))


def merged_demand(counts: DataFrame) -> DataFrame:
    """Sum counts of pickups and drop-offs per hour and zone."""
    return counts.groupBy("hour_ms", "zone").agg(
        F.sum("pickups").cast("bigint").alias("pickups"), F.sum("dropoffs").cast("bigint").alias("dropoffs"))


def register_hours_function(spark: SparkSession, name: str = "hours") -> None:
    """Make ``hours(pickup_ms, dropoff_ms)`` callable by name from SQL (a SQL function, no Python)."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(pickup_ms BIGINT, dropoff_ms BIGINT) "
        f"RETURNS BIGINT RETURN (dropoff_ms - pickup_ms) DIV {MS_PER_HOUR}"
    )
