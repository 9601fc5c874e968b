"""Find secrets in texts: fixed token shapes, and values in a credential context that are hard to guess.

Fixed shapes are assignments to names such as ``password`` or ``api_key``,
access-key ids and long hexadecimal runs.  A whole value after these or more
names (``pwd``, ``login``, ``client key``, ...) or after ``Bearer`` counts only
if guessing it would be costly.  The cost is that of the cheapest way to build the value from words,
dates, repeated characters, keyboard walks and characters tried one by one,
found by dynamic programming over its positions.  So ``pwd = changeme`` is
left alone and ``pwd = kT9$wq27Lx`` is not.

Null and empty texts hold no secret.  Spans are (kind, start, end) in code
points, end exclusive, ordered by start and then by kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import inf, log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.word_counts import word_counts
from lodestar.workspace import read_table, run_dir

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
# The value is only looked at, so that a name inside it is found as well.
CONTEXT = re.compile(
    r"""(?:(?:(?<![a-z])(?:pwd|pass|passphrase|passcode|credentials?|login|auth|authorization|bearer"""
    r"""|(?:private|access|client|signing|secret)[ _-]?key)|password|passwd|secret|token|api[ _-]?key)"""
    r"""["']?\s{0,3}[:=]\s{0,3}(?:["']?(?:bearer|basic|token)\s{1,3})?|(?<![a-z])bearer\s{1,3})"""
    r"""(?="([^\s"]{6,})"|'([^\s']{6,})'|["']?([^\s"',;<>]{6,}))""",
    re.IGNORECASE | re.ASCII)
SHORTEST_VALUE = 6
KINDS = ("assign", "access", "hex", "value")
BASE_KINDS = KINDS[:3]

# Bits of guessing below which a value in a credential context is a placeholder, not a secret.
MIN_BITS = 36.0
# Most frequent corpus words that a guesser tries; the table goes to every task.
GUESSED_WORDS = 30_000
LONGEST_WORD = 24
KEY_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
DATE = re.compile(r"(?:19|20)\d\d([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])"
                  r"|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)?\d\d|(?:19|20)\d\d")
DATE_BITS = log2(365 * 120)
_PLACES = {key: (row, at) for row, keys in enumerate(KEY_ROWS) for at, key in enumerate(keys)}


def _adjacent(a: str, b: str) -> bool:
    """Whether two keys touch: side by side, or one row apart at the same place or the place before."""
    if a not in _PLACES or b not in _PLACES:
        return False
    (row, at), (other_row, other_at) = _PLACES[a], _PLACES[b]
    across = other_at - at
    return {0: abs(across) == 1, 1: across in (-1, 0), -1: across in (0, 1)}.get(other_row - row, False)


def _character_bits(c: str) -> float:
    return log2(10 if c.isdigit() else 26 if c.isascii() and c.isalpha() else 33 if c.isascii() else 100)


def _runs(value: str, joined) -> list[int]:
    """For each position, the end of the longest run from it in which ``joined`` holds for all neighbours."""
    ends = [len(value)] * len(value)
    for i in range(len(value) - 2, -1, -1):
        ends[i] = ends[i + 1] if joined(value[i], value[i + 1]) else i + 1
    return ends


def guess_bits(value: str, word_ranks: dict[str, int]) -> float:
    """Log2 of the guesses for ``value`` over its cheapest segmentation; 0 for an empty value."""
    low = value.lower()
    same, walk = _runs(value, lambda a, b: a == b), _runs(low, _adjacent)
    dates = {m.start(): m.end() for m in DATE.finditer(value)}
    best = [0.0] + [inf] * len(value)
    for i, c in enumerate(value):
        steps = [(i + 1, _character_bits(c))]
        if same[i] - i >= 3:
            steps.append((same[i], _character_bits(c) + log2(same[i] - i)))
        if walk[i] - i >= 4:
            steps.append((walk[i], log2(len(_PLACES)) + 1.5 * log2(walk[i] - i)))
        if i in dates:
            steps.append((dates[i], DATE_BITS))
        for end in range(i + 3, min(len(value), i + LONGEST_WORD) + 1):
            rank = word_ranks.get(low[i:end])
            if rank is not None:
                steps.append((end, log2(rank + 1) + (low[i:end] != value[i:end])))
        for end, bits in steps:
            best[end] = min(best[end], best[i] + bits)
    return best[-1]


def find_spans(text: str, word_ranks: dict[str, int], min_bits: float = MIN_BITS) -> list[tuple[str, int, int]]:
    """All secret spans of one text."""
    spans = [("access", *m.span()) for m in ACCESS_KEY.finditer(text)] if "AKIA" in text else []
    spans += [("hex", *m.span()) for m in HEX_RUN.finditer(text)]
    if ":" in text or "=" in text:
        spans += [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
    if ":" in text or "=" in text or "bearer" in text.lower():
        for m in CONTEXT.finditer(text):
            start, end = m.span(m.lastindex)
            # A fixed shape may cover only the start of a value.
            if not any(a <= start and end <= b for _, a, b in spans) and guess_bits(text[start:end], word_ranks) >= min_bits:
                spans.append(("value", start, end))
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0])))


def frequent_words(texts: DataFrame, column: str, most: int = GUESSED_WORDS) -> dict[str, int]:
    """Rank of the most frequent words of three letters or more, counted over all rows.

    Only words above some count are taken, the least count that leaves ``most`` words or fewer, so no more than these reach the driver.
    """
    spark, folder = texts.sparkSession, f"{run_dir(texts.sparkSession, 'credentials')}/words"
    word_counts(texts, column).where(F.length("word").between(3, LONGEST_WORD)).write.parquet(folder)
    counts = spark.read.parquet(folder)
    as_frequent = F.sum("words").over(Window.orderBy(F.desc("n")))
    levels = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).withColumn("as_frequent", as_frequent)
    least = levels.where(F.col("as_frequent") <= most).agg(F.min("n")).first()[0]
    chosen = counts.where(F.col("n") >= F.lit(least)).orderBy(F.desc("n"), "word").collect()
    return {row.word: rank for rank, row in enumerate(chosen, 1)}


def secret_spans(text: Column, word_ranks: dict[str, int], min_bits: float = MIN_BITS) -> Column:
    """The secret spans of a text column, as an array of (kind, start, end)."""

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for texts in batches:
            found = [find_spans(x.as_py() or "", word_ranks, min_bits) for x in texts]
            yield pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans] for spans in found], kind)

    return find(text)


def mask_secrets(text: Column, word_ranks: dict[str, int], mask: str = "[secret]", min_bits: float = MIN_BITS) -> Column:
    """The text with each stretch of secret spans replaced by ``mask``; null stays null."""

    @F.arrow_udf("string")
    def hide(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([x and _masked(x, find_spans(x, word_ranks, min_bits), mask) for x in texts.to_pylist()], pa.string())

    return hide(text)


def _masked(text: str, spans: list[tuple[str, int, int]], mask: str) -> str:
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets of each fixed shape, the hash of their spans, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secret_spans(F.col("text"), frequent_words(docs, "text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_joined(base).cast("binary"), 256).alias("base_sha256"),
        _joined(F.col("found")).alias("spans"),
    )
