"""Streaming canonicalisation of play lines against a static alias table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodestar.operators.recommend import resolve_aliases
from lodestar.sources.plays import load_plays
from lodestar.streaming.common import landing_stream, start


def canonical_play_stream(spark: SparkSession, landing_dir: str, aliases: DataFrame, out_dir: str,
                          checkpoint_dir: str, schema, files_per_batch: int = None, every: str = None) -> StreamingQuery:
    """Parse arriving play lines, resolve aliases one hop and append, exactly once.

    Good rows land in ``out_dir/_part=good`` and malformed lines in
    ``out_dir/_part=quarantine`` through one file sink, whose metadata log
    makes restarts neither lose nor repeat a row.
    """
    lines = landing_stream(spark, landing_dir, schema, files_per_batch)
    loaded = load_plays(lines)
    good = resolve_aliases(loaded.good, aliases).select(
        "line_id", "user_id", "item_id", "raw_item_id", "plays", F.lit(None).cast("string").alias("reason"),
        F.lit("good").alias("_part"),
    )
    bad = loaded.quarantine.select(
        "line_id", *[F.lit(None).cast("int").alias(c) for c in ("user_id", "item_id", "raw_item_id", "plays")],
        "reason", F.lit("quarantine").alias("_part"),
    )
    return start(
        good.unionByName(bad)
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("_part")
        .outputMode("append"),
        every,
    )
