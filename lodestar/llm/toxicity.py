"""Score texts for toxicity after undoing disguised spelling.

Writers hide words as ``1d10t``, ``s t u p i d`` or ``looooser``.  A word that
looks disguised becomes a lattice: each sign may stand for several letters, a
long repetition for one or two of its letter, and spaced letters for one word.
A character model of the whole corpus picks the likeliest path (Viterbi).

Restored words then give evidence.  Every word carries the log odds of its
spelling and of its beginnings, counted in a labelled sample; a logistic model
over a few statistics of that evidence, fitted on another part of the sample,
turns them into a score between 0 and 1.

Null and empty texts carry no evidence and get the score of that.  Without
labels of both kinds every score is the share of toxic labels, or 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.workspace import read_table

# Labelled rows that the classifier is fitted on at most; all other counts cover the whole corpus.
SAMPLE_ROWS = 20_000
BINS = 1 << 20
PREFIXES = (3, 4, 5, 6, 7)
REMEMBERED_WORDS = 1_000_000
EDGE = ".,;:!?|\"'()[]{}<>"

# Letters that each sign may stand for.
SIGNS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i",
         "|": "il", "+": "t", "*": "aeiou"}
SIGN_COST = 0.7
SPACED = re.compile(r"(?<!\S)[a-z0-9@$!](?: [a-z0-9@$!]){2,}(?!\S)")
SPLIT_BY_SIGNS = re.compile(r"[a-z0-9@$!](?:([._*-])[a-z0-9@$!])(?:\1[a-z0-9@$!])+")
DISGUISED = re.compile(r"[a-z].*[0-9@$!|+*]|[0-9@$!|+*].*[a-z]|([a-z])\1\1")
LONGEST_DISGUISE = 40


def letter_counts(texts: DataFrame, column: str = "text") -> np.ndarray:
    """Counts of letter triples within words over all rows, by [first, second, third]; 0 stands before a word and after it."""
    fold = np.zeros(256, np.int32)
    fold[97:123] = fold[65:91] = np.arange(1, 27)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27**3, np.int64)
        for batch in batches:
            for text in batch.column(0):
                c = fold[np.frombuffer(f"  {text.as_py() or ''} ".encode("utf-8", "replace"), np.uint8)]
                before = np.where(c[1:-1] == 0, 0, c[:-2])
                total += np.bincount((before * 27 + c[1:-1]) * 27 + c[2:], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["triple", "n"])

    rows = texts.select(column).mapInArrow(count, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(27**3)
    counts[rows["triple"].to_numpy()] = rows["n"].to_numpy()
    return counts.reshape(27, 27, 27)


class Restorer:
    """Undoes disguised spelling with a model of letter triples."""

    def __init__(self, counts: np.ndarray):
        pairs = counts.sum(0) + 0.1
        backed = pairs / pairs.sum(1, keepdims=True)
        smoothed = counts + 5 * backed[None]
        self.costs = -np.log(smoothed / smoothed.sum(2, keepdims=True))

    @staticmethod
    def lattice(word: str) -> list[list[tuple[str, float]]]:
        """Per stretch of equal characters, the letters it may stand for, with their costs."""
        steps = []
        for match in re.finditer(r"(.)\1*", word):
            sign, n = match[1], len(match[0])
            letters = [(sign, 0.0)] if "a" <= sign <= "z" else [(c, SIGN_COST) for c in SIGNS.get(sign, "")]
            if not letters:
                return []
            copies = [n] if n == 1 else [1, 2] if n > 2 or sign in SIGNS else [2]
            steps.append([(c * k, cost + (k != n) * 0.5) for c, cost in letters for k in copies])
        return steps

    def restore(self, word: str) -> str:
        """The likeliest plain spelling of a lower-case word; the word itself where a character stands for no letter."""
        steps = self.lattice(word)
        if not steps:
            return word
        paths = {(0, 0): (0.0, "")}
        for step in steps:
            ahead: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (cost, spelt) in paths.items():
                for letters, extra in step:
                    at, total = (a, b), cost + extra
                    for c in letters:
                        total += self.costs[at[0], at[1], ord(c) - 96]
                        at = (at[1], ord(c) - 96)
                    if at not in ahead or total < ahead[at][0]:
                        ahead[at] = (total, spelt + letters)
            paths = ahead
        return min((cost + self.costs[a, b, 0], spelt) for (a, b), (cost, spelt) in paths.items())[1]

    def words(self, text: str) -> set[str]:
        """The distinct lower-case words of a text, spaced-out ones joined."""
        text = text.lower()
        words = text.split()
        if list(map(len, words)).count(1) >= 3:
            words = SPACED.sub(lambda m: m[0][::2], text).split()
        return set(words)

    def plain(self, word: str) -> str:
        """A word without signs at its edges, and restored if it looks disguised."""
        core = word.strip(EDGE)
        if core.isascii() and len(core) <= LONGEST_DISGUISE:
            if SPLIT_BY_SIGNS.fullmatch(core):
                core = core[::2]
            if DISGUISED.search(core):
                return self.restore(core)
        return core


def spellings(word: str) -> list[int]:
    """Bins of a word and of its beginnings."""
    return [crc32(f"^{word[:k]}".encode("utf-8", "replace")) % BINS for k in PREFIXES if len(word) > k] + [
        crc32(f"^{word}$".encode("utf-8", "replace")) % BINS]


@dataclass
class ToxicityModel:
    """Evidence of each bin, and the logistic model over a text's statistics."""

    restorer: Restorer
    evidence: np.ndarray
    centre: np.ndarray = field(default_factory=lambda: np.zeros(10))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(10))
    bias: float = -30.0

    def __post_init__(self):
        self.known: dict[str, float] = {}
        self.levels: list[float] = []

    def weigh(self, word: str) -> float:
        value = self.known.get(word)
        if value is None:
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            self.levels = self.levels or self.evidence.tolist()
            value = self.known[word] = max(map(self.levels.__getitem__, spellings(self.restorer.plain(word))))
        return value

    def statistics(self, text: str) -> np.ndarray:
        """Words above four levels of evidence, as counts and as shares, the strongest three, and the length."""
        found = np.fromiter(map(self.weigh, self.restorer.words(text)), float)
        counts = np.array([(found >= level).sum() for level in (1, 2, 3, 4)], float)
        top = np.sort(found[found > 0])[-3:].sum()
        return np.array([*np.log1p(counts), *(counts / (len(found) + 5)), top, np.log1p(len(found))])

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip((self.statistics(text) - self.centre) @ self.weights + self.bias, -30, 30))))


def _class_counts(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Per bin, how many toxic and how many other texts of ``words``, ``toxic`` hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BINS), np.int64)
        for batch in batches:
            for words, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total[toxic, np.unique([b for w in words for b in spellings(w)]).astype(int)] += 1
        seen = np.flatnonzero(total.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, total[:, seen])], names=["bin", "other", "toxic"])

    rows = texts.mapInArrow(count, "bin long, other long, toxic long").groupBy("bin").agg(
        F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).where("toxic > 0").toArrow()
    toxic, other = np.zeros(BINS), np.zeros(BINS)
    toxic[rows["bin"].to_numpy()] = rows["toxic"].to_numpy()
    other[rows["bin"].to_numpy()] = rows["other"].to_numpy()
    return toxic, other


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[np.ndarray, np.ndarray, float]:
    """Centre, weights and bias of a ridge logistic model, by Newton's method."""
    centre, scale = x.mean(0), x.std(0) + 1e-9
    z = np.column_stack([(x - centre) / scale, np.ones(len(x))])
    w = np.zeros(z.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        hessian = (z * (p * (1 - p))[:, None]).T @ z / len(y) + ridge * np.eye(len(w))
        w -= np.linalg.solve(hessian, z.T @ (p - y) / len(y) + ridge * w)
    return centre, w[:-1] / scale, float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on ``docs`` (doc_id, text) and at most ``sample_rows`` rows of ``labels`` (doc_id, toxic)."""
    restorer = Restorer(letter_counts(docs))
    sample = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    part = (F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(3)) == 0).alias("tunes")

    @F.arrow_udf("array<string>")
    def words(texts: pa.Array) -> pa.Array:
        return pa.array([[restorer.plain(w) for w in restorer.words(x.as_py() or "")] for x in texts], pa.list_(pa.string()))

    known = docs.join(F.broadcast(sample), "doc_id").select("text", "toxic", part)
    toxic, other = _class_counts(known.where("not tunes").select(words("text").alias("words"), "toxic"))
    sizes = {r.toxic: r.n for r in known.where("not tunes").groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    odds = np.log((toxic + 0.5) / (sizes.get(1, 0) + 1)) - np.log((other + 0.5) / (sizes.get(0, 0) + 1))
    model = ToxicityModel(restorer, odds * np.minimum(1, toxic / 3))
    tuning = known.where("tunes").select(statistics_column(F.col("text"), model).alias("x"), "toxic").toArrow()
    y = tuning["toxic"].to_numpy().astype(float)
    if 0 < y.sum() < len(y):
        model.centre, model.weights, model.bias = _logistic(np.array(tuning["x"].to_pylist()), y)
    elif len(y):
        model.bias = log((y.mean() + 1e-9) / (1 - y.mean() + 1e-9))
    return model


def statistics_column(text: Column, model: ToxicityModel) -> Column:
    """The statistics that the logistic model weighs."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def gather(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.statistics(x.as_py() or "") for x in texts], pa.list_(pa.float64()))

    return gather(text)


def score_column(text: Column, model: ToxicityModel) -> Column:
    """Toxicity of a text column, from 0 to 1."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(x.as_py() or "") for x in texts], pa.float64())

    return score(text)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: whether its label was held out of the fit, its score, and the decision at 0.5."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score_column(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
