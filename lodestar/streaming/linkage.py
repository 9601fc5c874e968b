"""Streaming linkage jobs: per-label score profiles and threshold counts over arriving pair lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodestar.operators.linkage import THRESHOLDS, agreement_score
from lodestar.sources.linkage import FEATURES, SCORES, drop_header_lines, parse_pair_lines
from lodestar.streaming.common import landing_stream, publish, start


def _pairs(spark: SparkSession, landing_dir: str, schema, files_per_batch: int, quarantine_dir: str,
           checkpoint_dir: str, every: str) -> DataFrame:
    """Well-formed pairs; a stream of its own, which runs as long as the main one may, writes the other lines."""
    lines = landing_stream(spark, landing_dir, schema, files_per_batch)
    parsed = parse_pair_lines(drop_header_lines(lines), "line", ["line_id"])
    bad = parsed.where(F.col("_error").isNotNull()).select("line_id", F.col("_error").alias("reason"))
    start(
        bad.writeStream.format("parquet")
        .option("path", quarantine_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine"),
        every,
    )
    return parsed.where(F.col("_error").isNull())


def profile_stream(spark: SparkSession, landing_dir: str, result_dir: str, quarantine_dir: str,
                   checkpoint_dir: str, schema, files_per_batch: int = None, every: str = None) -> StreamingQuery:
    """Per label and score: n, missing, mean, population deviation, min, max, kept current.

    The running moments live in the streaming aggregation state (count,
    mean and sum of squared deviations merge exactly), so a batch only adds
    to them and earlier lines are never read again.
    """
    pairs = _pairs(spark, landing_dir, schema, files_per_batch, quarantine_dir, checkpoint_dir, every)
    long = pairs.select(
        "is_match",
        F.inline(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(s).alias("v")) for s, n in zip(SCORES, FEATURES)])),
    ).withColumn("v", F.when(~F.isnan("v"), F.col("v")))
    prof = long.groupBy("is_match", "feature").agg(
        F.count("v").alias("n"),
        F.count_if(F.col("v").isNull()).alias("missing"),
        F.avg("v").alias("mean"),
        F.stddev_pop("v").alias("stdev"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    return start(
        prof.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{checkpoint_dir}/profile")
        .foreachBatch(lambda df, batch_id: publish(df, result_dir, batch_id)),
        every,
    )


def threshold_stream(spark: SparkSession, landing_dir: str, result_dir: str, quarantine_dir: str,
                     checkpoint_dir: str, schema, files_per_batch: int = None, every: str = None) -> StreamingQuery:
    """Per threshold and label, pairs whose agreement score reaches the threshold, kept current."""
    pairs = _pairs(spark, landing_dir, schema, files_per_batch, quarantine_dir, checkpoint_dir, every)
    hits = pairs.select(
        "is_match", F.explode(F.array(*[F.lit(float(t)) for t in THRESHOLDS])).alias("threshold"),
        agreement_score().alias("score"),
    ).where(F.col("score") >= F.col("threshold"))
    counts = hits.groupBy("threshold", "is_match").agg(F.count(F.lit(1)).alias("pairs"))
    return start(
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{checkpoint_dir}/thresholds")
        .foreachBatch(lambda df, batch_id: publish(df, result_dir, batch_id)),
        every,
    )
