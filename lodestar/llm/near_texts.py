"""Find all pairs of texts whose word shingles overlap, and the groups they form.

Two texts are linked if the Jaccard similarity of their sets of five-word
shingles reaches a threshold (0.8 by default).

1. Texts with the same words form one class; from here on each class counts once.
2. Every class gets a MinHash signature of one byte per hash function.  Classes
   that agree on all five bytes of a band are compared.
3. The comparison reads the signatures step by step.  A pair is dropped as soon
   as the posterior probability that it reaches the threshold, given the matches
   so far, falls below a tolerance (BayesLSH; Satuluri and Parthasarathy, 2012).
4. The shingles of the remaining pairs are compared exactly.

A pair that meets in several bands is compared only in its first common one.
Large groups are compared tile by tile (:mod:`lodestar.llm.groups`), and only
sums per text leave a tile, never lists of pairs.  Every table here grows with
the texts, so all joins shuffle both sides and none passes through the driver.

A text of one to four words is one shingle.  A null text or one without words
links with nothing and is a group of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import groups as G
from lodestar.operators.components import connected_components
from lodestar.workspace import read_table, run_dir

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_BYTES = 30, 5
HASHES = BANDS * BAND_BYTES
STEP = 30
TOLERANCE = 1e-6
REMEMBERED_WORDS = 250_000
_SHINGLES_AT_ONCE = 4_096
_COLUMNS_AT_ONCE = 4_096

_draw = np.random.default_rng(20_240_501)
_FACTORS = _draw.integers(1, 1 << 32, HASHES, np.uint32)[:, None] | np.uint32(1)
_SHIFTS = _draw.integers(0, 1 << 32, HASHES, np.uint32)[:, None]
_PLACES = _draw.integers(1, 1 << 63, SHINGLE_WORDS, np.uint64) | np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(words: list[bytes], hashes: WordHashes) -> np.ndarray:
    """The distinct shingles of a list of words, as sorted 64-bit hashes."""
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(h))
    if not width:
        return h
    mixed = sum(h[k : len(h) - width + 1 + k] * _PLACES[k] for k in range(width))
    return np.unique((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15))


def signature(found: np.ndarray) -> bytes:
    """One byte for the smallest value of each hash function over the shingles."""
    x = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(x), _SHINGLES_AT_ONCE):
        np.minimum(least, (x[at : at + _SHINGLES_AT_ONCE] * _FACTORS + _SHIFTS).min(1), out=least)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8).tobytes()


def fewest_matches(threshold: float, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """For each step, how many bytes have been read and how many must match for a pair to stay.

    Every similarity is equally likely beforehand; two different minima share
    their byte once in 256.
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    match = s + (1 - s) / 256
    limits = []
    for n in range(STEP, HASHES + 1, STEP):
        for m in range(n + 1):
            likelihood = np.exp(m * np.log(match / match[-1]) + (n - m) * np.log(np.maximum(1 - match, 1e-300)))
            if likelihood[s >= threshold].sum() >= tolerance * likelihood.sum():
                limits.append((n, m))
                break
    return limits


def likely_pairs(table: pa.Table, bounds: np.ndarray, limits: list[tuple[int, int]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs within the tiles that survive the comparison of signatures, each only in its first common band."""
    signs = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, HASHES)
    band = table["band"].to_numpy()
    for i, j in G.pairs(table, bounds):
        matches = np.zeros(len(i), np.int32)
        read = 0
        for n, least in limits:
            matches += (signs[i, read:n] == signs[j, read:n]).sum(1, dtype=np.int32)
            stay = matches >= least
            i, j, matches, read = i[stay], j[stay], matches[stay], n
        common = (signs[i] == signs[j]).reshape(-1, BANDS, BAND_BYTES).all(2)
        first = common.any(1) & (common.argmax(1) == band[i])
        if first.any():
            yield i[first], j[first]


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS_AT_ONCE):
        part = slice(*np.searchsorted(column, [at, at + _COLUMNS_AT_ONCE]))
        holds = np.zeros((len(sets), min(_COLUMNS_AT_ONCE, int(column[-1]) + 1 - at)), np.float32)
        holds[owner[part], column[part] - at] = 1
        both += holds @ holds.T
    return both


def text_signatures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, ``words_key`` (equal for equal words, null without words) and ``signature``."""

    @F.arrow_udf("words_key binary, signature binary")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for texts in batches:
            keys, signs = [], []
            for value in texts:
                words = (value.as_py() or "").encode("utf-8", "replace").split()
                keys.append(blake2b(b" ".join(words), digest_size=16).digest() if words else None)
                signs.append(signature(shingles(words, hashes)) if words else None)
            yield pa.StructArray.from_arrays([pa.array(keys, pa.binary()), pa.array(signs, pa.binary())],
                                             names=["words_key", "signature"])

    return docs.select("doc_id", sign(F.col(text)).alias("s")).select("doc_id", "s.*")


def _tiles_with_likely_pairs(classes: DataFrame, limits: list[tuple[int, int]]) -> DataFrame:
    """The members of every tile in which they have a likely partner."""
    key = F.xxhash64("band", F.substring("signature", F.col("band") * BAND_BYTES + 1, F.lit(BAND_BYTES)))
    members = classes.withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))).select(
        key.alias("group"), "band", "member")
    rows = G.by_tile(G.tiles(members, "member").join(classes.hint("merge"), "member").select(
        *G.TILE_KEYS, "part", "band", "member", "copies", "signature"))

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in G.whole_groups(batches):
            linked = np.zeros(table.num_rows, bool)
            for i, j in likely_pairs(table, bounds, limits):
                linked[i] = linked[j] = True
            yield from table.filter(pa.array(linked)).to_batches()

    return rows.mapInArrow(prune, rows.schema)


def _verified(rows: DataFrame, limits: list[tuple[int, int]], threshold: float) -> DataFrame:
    """``member``, ``links``, ``root`` per tile: documents linked by exact similarity, and the smallest member reached."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for table, bounds in G.whole_groups(batches):
            sets = [shingles(x.as_py().encode("utf-8", "replace").split(), hashes) for x in table["text"]]
            sizes = np.array([len(x) for x in sets], np.float64)
            ids, copies = table["member"].to_numpy(), table["copies"].to_numpy()
            links, left, right = np.zeros(len(ids), np.int64), [], []
            both, tile = None, -1
            for i, j in likely_pairs(table, bounds, limits):
                of = np.searchsorted(bounds, i, "right") - 1
                for t in np.unique(of):
                    if t != tile:
                        tile, both = t, overlaps(sets[bounds[t] : bounds[t + 1]])
                    a, b = i[of == t], j[of == t]
                    common = both[a - bounds[t], b - bounds[t]]
                    near = common >= threshold * (sizes[a] + sizes[b] - common) - 1e-6
                    a, b = a[near], b[near]
                    np.add.at(links, a, copies[b])
                    np.add.at(links, b, copies[a])
                    left.append(a)
                    right.append(b)
            if left:
                root = G.roots(len(ids), np.concatenate(left), np.concatenate(right), ids)
                found = links > 0
                yield pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (ids, links, root)], names=["member", "links", "root"])

    return rows.mapInArrow(verify, "member long, links long, root long")


def near_texts(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``group_id``, ``n_links``, ``kept`` for every row of ``docs`` (doc_id, text).

    ``group_id`` is the smallest doc_id reachable over links, ``n_links`` the
    number of other documents linked directly, and ``kept`` marks the document
    that stands for its group.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "near-texts")
    limits = fewest_matches(threshold)

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    signed = stored("signatures", text_signatures(docs))
    classes = stored("classes", signed.where("words_key is not null").groupBy("words_key").agg(
        F.min("doc_id").alias("member"), F.count(F.lit(1)).alias("copies"), F.first("signature").alias("signature")))
    likely = _tiles_with_likely_pairs(classes.drop("words_key"), limits)
    texts = docs.select(F.col("doc_id").alias("member"), "text")
    found = stored("links", _verified(G.by_tile(likely.join(texts.hint("merge"), "member")), limits, threshold))
    links = found.groupBy("member").agg(F.sum("links").alias("links"))
    components = connected_components(found, "member", "root").withColumnRenamed("node", "member")
    grouped = classes.join(links.hint("merge"), "member", "left").join(components.hint("merge"), "member", "left").select(
        "words_key", F.coalesce("component", "member").alias("group_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("doc_id", "words_key").join(grouped.hint("merge"), "words_key", "left").select(
        "doc_id", F.coalesce("group_id", "doc_id").alias("group_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    ).withColumn("kept", F.col("doc_id") == F.col("group_id"))


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, one row per document."""
    return near_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"))
