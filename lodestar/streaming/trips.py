"""Streaming trip jobs: continuous ingestion, drop-off counts and idle time by zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodestar.operators import trips as T
from lodestar.operators.profile import merge_profiles
from lodestar.operators.zones import assign_zone, zone_grid
from lodestar.sources.trips import QUARANTINE_COLUMNS, TRIP_COLUMNS, parse_trip_rows
from lodestar.streaming.common import landing_stream, publish, read_published, start


def ingest_trip_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                       schema, files_per_batch: int = None, every: str = None) -> StreamingQuery:
    """Parse arriving trip rows and append them, good and quarantined side by side, exactly once.

    The file sink commits each batch through its metadata log under
    ``out_dir``; restarting with the same ``checkpoint_dir`` resumes after the
    last committed batch, so no row is lost or written twice.
    Good rows land in ``out_dir/_part=good``, rejected ones in ``_part=quarantine``.
    """
    rows = landing_stream(spark, landing_dir, schema, files_per_batch)
    parsed = parse_trip_rows(rows)
    out = parsed.select(
        *TRIP_COLUMNS,
        *QUARANTINE_COLUMNS[1:],
        F.col("_error").alias("reason"),
        F.when(F.col("_error").isNull(), F.lit("good")).otherwise(F.lit("quarantine")).alias("_part"),
    )
    return start(
        out.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("_part")
        .outputMode("append"),
        every,
    )


def read_ingested(spark: SparkSession, out_dir: str) -> tuple:
    """Good trips and quarantined rows written by :func:`ingest_trip_stream`."""
    written = spark.read.parquet(out_dir)
    good = written.where(F.col("_part") == "good").select(*TRIP_COLUMNS)
    bad = written.where(F.col("_part") == "quarantine").select(*QUARANTINE_COLUMNS, "reason")
    return good, bad


def dropoff_counts_stream(spark: SparkSession, landing_dir: str, zones: DataFrame, result_dir: str,
                          checkpoint_dir: str, schema, files_per_batch: int = None, grid: DataFrame = None,
                          every: str = None) -> StreamingQuery:
    """Keep drop-off counts per cleaning stage and zone current as trip rows arrive.

    The zone index is static and joined to each micro-batch (pass ``grid``,
    from :func:`lodestar.operators.zones.zone_grid`, to build it only once);
    the counts live in the streaming aggregation state inside ``checkpoint_dir``.
    """
    rows = landing_stream(spark, landing_dir, schema, files_per_batch)
    good = parse_trip_rows(rows).where(F.col("_error").isNull())
    trips = T.filter_duration(good)
    nonzero = (F.col("pickup_x") != 0) & (F.col("pickup_y") != 0) & (F.col("dropoff_x") != 0) & (F.col("dropoff_y") != 0)
    staged = trips.withColumn(
        "stages", F.when(nonzero, F.array(F.lit("duration"), F.lit("coords"))).otherwise(F.array(F.lit("duration")))
    )
    zoned = assign_zone(staged, "dropoff_x", "dropoff_y", zones, "zone", grid=grid if grid is not None else zone_grid(zones))
    counts = zoned.select(F.explode("stages").alias("stage"), "zone").groupBy("stage", "zone").agg(
        F.count(F.lit(1)).alias("trips")
    )
    return start(
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda df, batch_id: publish(df, result_dir, batch_id)),
        every,
    )


def demand_stream(spark: SparkSession, landing_dir: str, zones: DataFrame, out_dir: str, checkpoint_dir: str, schema,
                  files_per_batch: int = None, grid: DataFrame = None, every: str = None) -> StreamingQuery:
    """Keep pickups and drop-offs per zone and hour current while trip rows arrive, however late.

    Every micro-batch adds its own counts to the last published table, so its work follows the new rows and the size of
    the result.  Read the result with ``read_published(spark, f"{out_dir}/demand")``; malformed rows are in
    ``out_dir/quarantine``, in one folder per batch.
    """
    grid = grid if grid is not None else zone_grid(zones)

    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_trip_rows(batch).persist()
        _write_rejected_rows(parsed, f"{out_dir}/quarantine", batch_id)
        fresh = T.zone_hour_demand(T.clean_trips(parsed.where(F.col("_error").isNull())), zones, grid)
        known = read_published(spark, f"{out_dir}/demand", before=batch_id)
        counts = fresh if known is None else T.merged_demand(known.unionByName(fresh))
        publish(counts, f"{out_dir}/demand", batch_id)
        parsed.unpersist()

    rows = landing_stream(spark, landing_dir, schema, files_per_batch)
    return start(rows.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(apply), every)


def _write_rejected_rows(parsed: DataFrame, folder: str, batch_id: int) -> None:
    """Write the malformed rows of a batch; a replayed batch replaces its own."""
    bad = parsed.where(F.col("_error").isNotNull()).select(*QUARANTINE_COLUMNS, F.col("_error").alias("reason"))
    bad.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def _licence_key(c: str = "license") -> F.Column:
    return F.when(F.col(c).isNull(), F.lit("N")).otherwise(F.concat(F.lit("V"), F.col(c)))


def idle_time_stream(spark: SparkSession, landing_dir: str, zones: DataFrame, state_dir: str,
                     checkpoint_dir: str, schema, files_per_batch: int = None, grid: DataFrame = None,
                          every: str = None) -> StreamingQuery:
    """Keep idle time by drop-off zone current while trip rows arrive, late rows included.

    Each micro-batch appends its cleaned trips to a trip store (one folder per
    batch id, so a replay overwrites itself), then recomputes the idle-gap
    contributions of only the licences present in the batch: a late trip
    takes its place in its licence's session and splits the gap it falls
    into.  Contributions are kept per licence and zone as mergeable moments
    (n, mean, m2) and combined into the per-zone result after every batch.
    """
    grid = grid if grid is not None else zone_grid(zones)

    def apply(rows: DataFrame, batch_id: int) -> None:
        parsed = parse_trip_rows(rows).persist()
        _write_rejected_rows(parsed, f"{state_dir}/quarantine", batch_id)
        batch = T.clean_trips(parsed.where(F.col("_error").isNull()).select(*TRIP_COLUMNS))
        batch.write.mode("overwrite").parquet(f"{state_dir}/trips/batch={batch_id}")
        store = spark.read.parquet(f"{state_dir}/trips").drop("batch")
        touched = batch.select(_licence_key().alias("_k")).distinct()
        affected = store.withColumn("_k", _licence_key()).join(touched, "_k", "left_semi").drop("_k")
        gaps = T.idle_gaps(T.sessionize(affected)).where(F.col("seconds") > 0)
        zoned = assign_zone(gaps, "dropoff_x", "dropoff_y", zones, "zone", grid=grid)
        fresh = zoned.groupBy("license", "zone").agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("seconds").alias("mean"),
            (F.var_pop("seconds") * F.count(F.lit(1))).alias("m2"),
        )
        previous = f"{state_dir}/contrib/batch={batch_id - 1}"
        contrib = fresh
        if batch_id > 0:
            old = spark.read.parquet(previous).withColumn("_k", _licence_key())
            kept = old.join(touched, "_k", "left_anti").drop("_k")
            contrib = kept.unionByName(fresh)
        contrib.write.mode("overwrite").parquet(f"{state_dir}/contrib/batch={batch_id}")
        current = spark.read.parquet(f"{state_dir}/contrib/batch={batch_id}")
        publish(idle_result(current), f"{state_dir}/result", batch_id)
        parsed.unpersist()

    arriving = landing_stream(spark, landing_dir, schema, files_per_batch)
    return start(arriving.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(apply), every)


def idle_result(contrib: DataFrame) -> DataFrame:
    """Per zone: gap count, mean and sample deviation from per-licence moments."""
    merged = merge_profiles(contrib.withColumn("missing", F.lit(0)).withColumn("min", F.lit(None).cast("double"))
                            .withColumn("max", F.lit(None).cast("double")), ["zone"])
    n = F.col("n")
    return merged.select(
        "zone",
        n.cast("bigint").alias("gaps"),
        F.col("mean").alias("mean_seconds"),
        F.when(n > 1, F.sqrt(F.col("m2") / (n - 1))).alias("stddev_seconds"),
    )
