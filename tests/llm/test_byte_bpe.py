"""Byte-level BPE against tiktoken with the same ranks, and the exact round trip of every text."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from lodestar.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def tokens():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return byte_bpe.read_ranks(os.path.join(folder, byte_bpe.RANK_FILE))


@pytest.fixture(scope="module")
def reference(tokens):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})


def odd_texts() -> list[str | None]:
    # Made up for the test: every white-space kind, control characters, mixed scripts, long runs.
    draw = random.Random(5)
    letters = list("aab  \n\n\t'stdlrvem.,!?019éßñ中文字🙂\x1c\x1f\x85\xa0 　_²½") + ["'ll", "  ", "<|endoftext|>", "\r\n"]
    texts = ["".join(draw.choices(letters, k=draw.randint(1, 60))) for _ in range(1500)]
    return [None, "", " ", "  \n ", "a" * 5000, " word" * 3000, "x\n\n  y ", "I'll don't 'S it's", *texts, texts[0]]


def test_ids_equal_tiktoken_and_decode_to_the_text(spark, tokens, reference):
    texts = odd_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    coded = docs.withColumn("ids", byte_bpe.encode_column(F.col("text"), tokens))
    rows = coded.withColumn("back", byte_bpe.decode_column(F.col("ids"), tokens)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == reference.encode_ordinary(text), repr(text[:80])
        assert bytes(row.back) == text.encode()


def test_model_needs_consecutive_ranks(tmp_path):
    path = tmp_path / "ranks"
    path.write_bytes(b"YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError, match="consecutive"):
        byte_bpe.read_ranks(str(path))


def test_empty_table(spark, tokens):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert docs.select(byte_bpe.encode_column(F.col("text"), tokens)).collect() == []
