"""Compare the members of many groups pair by pair without gathering a large group in one task.

A group of more than ``TILE`` members is cut into parts, and each pair of
parts becomes a tile of its own, so that every pair of members meets in exactly
one tile and no task ever holds more than two parts of a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE = 1_024
TILE_KEYS = ("group", "low", "high")
# Pairs compared in one step.
PAIRS_AT_ONCE = 200_000


def tiles(members: DataFrame, member: str, size: int = TILE) -> DataFrame:
    """Rows of ``members`` (with ``group``) dealt to tiles: adds ``part``, ``low`` and ``high``; groups of one are dropped.

    A row of a large group appears once for each part of its group.  The groups grow with the rows, so both are shuffled.
    """
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    parts = F.ceil(F.col("members") / size).cast("int")
    dealt = members.join(sizes.hint("merge"), "group").withColumn("parts", parts).withColumn(
        "part", F.pmod(F.xxhash64(member), F.col("parts")).cast("int"))
    spread = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return spread.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")).drop(
        "members", "parts", "other")


def by_tile(rows: DataFrame) -> DataFrame:
    """The rows of each tile side by side in one partition, for :func:`whole_groups`."""
    return rows.repartition(*TILE_KEYS).sortWithinPartitions(*TILE_KEYS)


def _keys(rows: pa.Table | pa.RecordBatch, at: int) -> tuple:
    return tuple(rows.column(k)[at].as_py() for k in TILE_KEYS)


def _starts(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Where a new tile begins."""
    new = np.zeros(rows.num_rows, bool)
    new[0] = True
    for key in TILE_KEYS:
        values = rows.column(key).to_numpy() if isinstance(rows, pa.Table) else rows.column(key).to_numpy(zero_copy_only=False)
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def whole_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold whole tiles only, with the bounds of their tiles."""

    def ready(held: list[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
        if held:
            table = pa.Table.from_batches(held).combine_chunks()
            yield table, np.append(_starts(table), table.num_rows)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if held and _keys(held[-1], held[-1].num_rows - 1) != _keys(batch, 0):
            yield from ready(held)
            held = []
        last = int(_starts(batch)[-1])
        if last:
            yield from ready([*held, batch.slice(0, last)])
            held = [batch.slice(last)]
        else:
            held.append(batch)
    yield from ready(held)


def pairs(table: pa.Table, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs to compare within the tiles, some at a time."""
    part, low, high = (table[k].to_numpy() for k in ("part", "low", "high"))
    end = np.repeat(bounds[1:], np.diff(bounds))
    partners = end - np.arange(len(end)) - 1
    sums = np.cumsum(partners)
    at = 0
    while at < len(end):
        until = max(at + 1, int(np.searchsorted(sums, (sums[at - 1] if at else 0) + PAIRS_AT_ONCE, "right")))
        n = partners[at:until]
        i = np.repeat(np.arange(at, until), n)
        j = i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(n) - n, n)
        across = (low[i] == high[i]) | (part[i] != part[j])
        if across.any():
            yield i[across], j[across]
        at = until


def roots(n: int, i: np.ndarray, j: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest of ``ids`` that each of ``n`` rows reaches over the links ``i``, ``j``."""
    root = ids.copy()
    while True:
        least = root.copy()
        np.minimum.at(least, i, root[j])
        np.minimum.at(least, j, root[i])
        if (least == root).all():
            return root
        root = least
