"""Mix documents of several sources to target weights, dealt over output shards.

Sizes are counted in words.  Each source has a target: its share of all words
by weight, at most three times its own size, with the excess shared out again.

* A keyed hash deals the documents of a source to blocks of about
  ``BLOCK_WORDS`` words, so that every block is a random sample of its source.
* A target is a number of whole passes over the source and a rest.  The rest
  takes block after block, then documents of one more block, and the last of
  those only up to the words still missing, so every target is met exactly.
* The blocks drawn from all sources are dealt to equal output shards.  A
  splitting tree halves the shards again and again; the half that a block goes
  to follows a multivariate hypergeometric draw, so each shard gets a random
  but exact share of every source, and the shards share no draw.
* Within a shard, documents are ordered by another hash.

Everything follows from the seed, the ids and the sizes, so reruns agree.
Null and empty texts have no words and are never taken.  A null source is a
source of its own, the last one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.workspace import read_table, run_dir

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
BLOCK_WORDS = 200_000
SHARD_BLOCKS = 32
SEED = 17
# Sources are split among shards in this many groups, each a task of its own.
SOURCE_GROUPS = 64


def word_count(text: Column) -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def rank_sources(sources: DataFrame, folder: str) -> DataFrame:
    """Adds ``source_id``: the place of each source by code points, from 0, null last; no task sorts them all."""
    spark, order = sources.sparkSession, F.col("source").asc_nulls_last()
    sources.repartitionByRange(order).sortWithinPartitions(order).withColumn(
        "at", F.monotonically_increasing_id()).write.parquet(folder)
    placed = spark.read.parquet(folder).withColumn("chunk", F.shiftright("at", 33))
    chunks = placed.groupBy("chunk").agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return placed.join(chunks.select("chunk", before.alias("before")), "chunk").withColumn(
        "source_id", F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)).drop("chunk", "at", "before")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Adds ``target`` to ``sources`` (source_id, source_size)."""
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_id") % len(weights) + 1).cast("int"))
    weighed = sources.withColumn("weight", weight.cast("double"))
    most = (F.col("source_size") * MOST_PASSES).cast("double")
    share = 0.0  # words per unit of weight; it only grows, as sources reach their limit
    while True:
        full = F.col("weight") * share > most
        row = weighed.agg(F.sum("source_size"), F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        total, fixed, free = (x or 0 for x in row)
        new = (total - fixed) / free if free else share
        if new <= share * (1 + 1e-12):
            break
        share = new
    return weighed.withColumn("target", F.least(most, F.col("weight") * share)).drop("weight")


def deal(quotas: np.ndarray, room: np.ndarray, seed: list[int]) -> np.ndarray:
    """Split ``quotas`` (draws per source) among shards with the given ``room``: one row per shard, sums exact."""
    if len(room) == 1:
        return quotas[None]
    half = len(room) // 2
    left = np.random.default_rng(seed).multivariate_hypergeometric(quotas, int(room[:half].sum()))
    return np.concatenate([deal(left, room[:half], [*seed, 0]), deal(quotas - left, room[half:], [*seed, 1])])


def deal_to_shards(quotas: DataFrame, seed: int = SEED) -> DataFrame:
    """``source_id``, ``shard``, ``draws`` from ``quotas`` (source_id, draws), in shards of equal numbers of draws."""
    grouped = quotas.withColumn("part", (F.col("source_id") % SOURCE_GROUPS).cast("int"))
    parts = {r.part: r.n for r in grouped.groupBy("part").agg(F.sum("draws").alias("n")).collect()}
    totals = np.array([parts.get(k, 0) for k in range(SOURCE_GROUPS)], np.int64)
    shards = max(1, -(-int(totals.sum()) // SHARD_BLOCKS))
    room = np.diff(np.arange(shards + 1) * int(totals.sum()) // shards)
    by_part = deal(totals, room, [seed])

    def split(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("source_id")
        dealt = deal(rows["draws"].to_numpy(np.int64), by_part[:, key[0]], [seed, 2, int(key[0])])
        shard, source = np.nonzero(dealt)
        return pd.DataFrame({"source_id": rows["source_id"].to_numpy()[source], "shard": shard, "draws": dealt[shard, source]})

    return grouped.groupBy("part").applyInPandas(split, "source_id long, shard long, draws long")


def mix_plan(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """For every row of ``docs`` (doc_id, source, text): its ``size``, ``source_size``, ``target`` and ``takes``.

    ``takes`` lists the copies in the mix, as the shard and the number of words.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "mix")

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sized = stored("sizes", docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    sources = rank_sources(sized.groupBy("source").agg(F.sum("size").alias("source_size")), f"{folder}/ranked")
    size, rest = F.col("source_size"), F.col("rest")
    sources = stored("sources", source_targets(sources).withColumn(
        "blocks", F.greatest(F.lit(1), F.ceil(size / BLOCK_WORDS))).withColumn(
        "passes", F.when(size > 0, F.floor((F.round("target") + 0.0) / size)).otherwise(0).cast("long")).withColumn(
        "rest", F.round("target").cast("long") - F.col("passes") * size))

    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 31)) / float(1 << 31)
    placed = stored("blocks", sized.withColumnRenamed("source", "of").join(sources, F.col("of").eqNullSafe(F.col("source"))).select(
        "doc_id", "size", "source_id", "source_size", "target", F.floor(chance * F.col("blocks")).alias("block")))

    # Blocks of the last, incomplete pass: whole ones while they fit into the rest, then a part of one.
    words = placed.where("size > 0").groupBy("source_id", "block").agg(F.sum("size").alias("words"))
    so_far = F.sum("words").over(Window.partitionBy("source_id").orderBy("block"))
    filled = words.join(sources.select("source_id", "passes", "rest"), "source_id").withColumn("before", so_far - F.col("words"))
    limit = F.least(F.col("words"), F.greatest(F.lit(0), rest - F.col("before")))
    drawn = filled.withColumn("limit", limit).select(
        "source_id", "block", "words", F.explode(F.concat(
            F.transform(F.sequence(F.lit(0), F.col("passes")), lambda k: F.struct(
                k.alias("pass"), F.when(k < F.col("passes"), F.col("words")).otherwise(F.col("limit")).alias("limit"))))).alias("d"),
    ).select("source_id", "block", "words", "d.*").where("limit > 0")

    # The draws of a source in order go to its shards in order: the blocks are random already.
    place = F.row_number().over(Window.partitionBy("source_id").orderBy("pass", "block")) - 1
    dealt = deal_to_shards(drawn.groupBy("source_id").agg(F.count(F.lit(1)).alias("draws")), seed)
    until = F.sum("draws").over(Window.partitionBy("source_id").orderBy("shard"))
    slots = dealt.withColumn("until", until).select(
        "source_id", "shard", F.explode(F.sequence(F.col("until") - F.col("draws"), F.col("until") - 1)).alias("place"))
    draws = drawn.withColumn("place", place.cast("long")).join(slots, ["source_id", "place"]).groupBy("source_id", "block").agg(
        F.sort_array(F.collect_list(F.struct("pass", "shard", "limit", (F.col("limit") < F.col("words")).alias("cut")))).alias("draws"))

    columns = ["doc_id", "size", "source_size", "target"]
    joined = placed.where("size > 0").join(draws, ["source_id", "block"], "left")
    part = F.get(F.filter("draws", lambda d: d["cut"]), 0)["limit"]
    block = Window.partitionBy("source_id", "block")
    mixed_up = [F.xxhash64("doc_id", F.lit(seed + 1)), F.col("doc_id"), F.col("size")]
    so_far = F.sum("size").over(block.orderBy(*mixed_up).rowsBetween(Window.unboundedPreceding, 0))
    missing = F.col("limit") - F.coalesce(F.sum(F.when(F.col("fits"), F.col("size"))).over(block), F.lit(0))
    nearest = F.row_number().over(block.orderBy("fits", F.abs(F.col("size") - F.col("missing")), *mixed_up)) == 1
    partly = joined.withColumn("limit", part).where("limit is not null").withColumn("fits", so_far <= F.col("limit")).withColumn(
        "missing", missing).withColumn(
        "chosen", F.col("fits") | (nearest & (F.abs(F.col("size") - F.col("missing")) < F.col("missing"))))
    take = lambda d: F.struct(d["shard"].alias("shard"), F.col("size").alias("words"))
    taken = joined.where(part.isNull()).withColumn("chosen", F.lit(True)).unionByName(partly.select(*joined.columns, "chosen")).select(
        *columns, F.transform(F.filter(F.coalesce("draws", F.array()), lambda d: ~d["cut"] | F.col("chosen")), take).alias("takes"))
    nothing = F.array().cast("array<struct<shard:bigint,words:bigint>>").alias("takes")
    return taken.unionByName(placed.where("size = 0").select(*columns, nothing))


def mixed(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The mix itself: the rows of ``docs`` once per copy, shard by shard in random order."""
    copies = mix_plan(docs, seed).select("doc_id", F.posexplode("takes").alias("copy", "take"))
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(copies, "doc_id")
    shuffled = rows.repartition("take.shard").sortWithinPartitions(
        "take.shard", F.xxhash64("doc_id", "copy", F.lit(seed + 2)))
    return shuffled.select("row.*")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size, the size and target of its source, and the words that the mix takes of it."""
    plan = mix_plan(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    words = F.aggregate("takes", F.lit(0).cast("long"), lambda total, t: total + t["words"])
    return plan.select("doc_id", "size", "source_size", "target", words.alias("taken"), F.col("takes.shard").alias("shards"))
