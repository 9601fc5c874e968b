"""Prepare a training corpus: judge, deduplicate, mask, mix and encode documents, stage by stage.

Each stage takes the documents that the one before it kept, and its result is
written before the next one starts, so that a lost executor or a stopped run
costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import byte_bpe, credentials, mixing, near_texts, perplexity
from lodestar.workspace import read_table, run_dir


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a model of trusted text finds plausible for their language."""
    rows = docs.select("doc_id", "lang", "text", F.struct("*").alias("row"))
    return perplexity.judge(rows, read_table(spark, sf_dir, "labels")).where("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicate texts."""
    kept = near_texts.near_texts(docs.select("doc_id", "text")).where("kept").select("doc_id")
    return docs.join(kept.hint("merge"), "doc_id", "left_semi").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark."""
    words = credentials.frequent_words(docs, "text")
    masked = docs.withColumn("text", credentials.mask_secrets(F.col("text"), words))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep or leave out documents so that every source has its share of the corpus, in random order."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    return docs.select("doc_id", "source", byte_bpe.encode_column(F.col("text"), tokens).alias("ids"))


STAGES = [
    ("quality classifier", drop_poor_text),
    ("near-duplicate texts", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
