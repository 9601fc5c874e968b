"""Counts of the words of a whole corpus, summed inside each task before they are shuffled."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct words a task holds before it hands its counts on.
HELD_WORDS = 500_000


def _counts(counter: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counter.keys(), pa.string()), pa.array(counter.values(), pa.int64())],
                                      names=["word", "n"])


def word_counts(texts: DataFrame, column: str) -> DataFrame:
    """``word``, ``n`` over all rows of a text column: lower-cased runs between white space, null texts counted as empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update((text.as_py() or "").lower().split())
                if len(held) >= HELD_WORDS:
                    yield _counts(held)
                    held.clear()
        yield _counts(held)

    return texts.select(column).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
