"""A Merkle manifest of a dataset: one digest stands for all rows, and every row has a proof that it belongs.

The rows of each group, in order, are the leaves of a tree; each run of three
nodes has their common digest as parent, until one is left.  The roots of the
groups are the leaves of a last tree, whose root stands for the dataset.

Trees are written as append-only logs, each node as soon as it is complete
(postorder).  A builder handles an aligned segment of ``3**levels`` leaves at
most, so that a large group is built by many tasks; the segments' own roots
are the leaves of the next tier.  A log keeps no pointers: the place of a node
follows from the number of nodes completed before it, and so do the places of
the siblings that a proof lists.

A proof is a text with the runs on the way from a leaf to the root, each ended
by ``/``.  A run holds the digests of the siblings and ``*`` in place of the
node itself.  Null values have digests of their own, equal rows are leaves
of their own, and an empty table has no root.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from lodestar.operators.ordered import write_in_order
from lodestar.workspace import run_dir

FAN = 3
# Levels of a segment: 729 leaves and 364 nodes above them.
LEVELS = 6
LOG = "tree long, segment long, size long, at int, digest string, top boolean"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of some values in order: ``-`` for a null, else the length in bytes, ``:`` and the value as text."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def height(leaves: int) -> int:
    """Levels above the leaves of a tree."""
    levels = 0
    while FAN**levels < leaves:
        levels += 1
    return levels


def grow(leaves: list[str], levels: int) -> list[str]:
    """All nodes of a tree of ``levels`` levels over the leaves, in the order in which they are complete."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels)]

    def add(digest: str, level: int) -> None:
        log.append(digest)
        if level < levels:
            waiting[level].append(digest)
            if len(waiting[level]) == FAN:
                close(level)

    def close(level: int) -> None:
        digest = sha256("".join(waiting[level]).encode()).hexdigest()
        waiting[level].clear()
        add(digest, level + 1)

    for leaf in leaves:
        add(leaf, 0)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return log


def places(level: int, leaves: int, levels: int) -> np.ndarray:
    """Where :func:`grow` puts the nodes of one level.

    A full node over the leaves up to ``end`` follows all nodes completed with or before its last leaf; a last node with
    fewer leaves comes after all full ones, behind those of lower levels.
    """
    end = FAN**level * (1 + np.arange(-(-leaves // FAN**level)))
    at = sum(end // FAN**k for k in range(level + 1)) + sum((end - 1) // FAN**k for k in range(level + 1, levels + 1)) - 1
    if end[-1] > leaves:
        at[-1] = sum(leaves // FAN**k for k in range(levels + 1)) + sum(leaves % FAN**k != 0 for k in range(1, level))
    return at


def ways(log: list[str], leaves: int, levels: int, above: str) -> list[str]:
    """The proof of every leaf of a tree, given its log and the proof of its root in a larger tree."""
    found = [above]
    for level in range(levels - 1, -1, -1):
        nodes = [log[at] for at in places(level, leaves, levels)]
        lower = []
        for start in range(0, len(nodes), FAN):
            run = nodes[start : start + FAN]
            lower += ["".join([*run[:k], "*", *run[k + 1 :], "/", found[start // FAN]]) for k in range(len(run))]
        found = lower
    return found


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to."""
    runs = F.array_remove(F.split(proof, "/"), "")
    return F.aggregate(runs, leaf, lambda node, run: F.sha2(F.replace(run, F.lit("*"), node), 256))


def siblings(proof: Column) -> Column:
    """The digests that a proof holds, in one text."""
    return F.replace(F.replace(proof, F.lit("*"), F.lit("")), F.lit("/"), F.lit(""))


def _roots(log: DataFrame, levels: int) -> DataFrame:
    """The roots of all segments as leaves of the next tier."""
    return log.where("top").select("tree", F.col("segment").alias("place"), F.ceil(F.col("size") / FAN**levels).alias("size"), "digest")


def _segments(leaves: DataFrame, levels: int) -> DataFrame:
    return leaves.withColumn("segment", F.floor(F.col("place") / FAN**levels))


def write_logs(leaves: DataFrame, folder: str, levels: int = LEVELS) -> list[DataFrame]:
    """The logs of all trees, tier by tier, from ``tree``, ``place`` in it, ``size`` of it and ``digest``."""

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        tree, segment, size = (rows[c][0].as_py() for c in ("tree", "segment", "size"))
        log = grow(rows["digest"].to_pylist(), min(levels, height(size)))
        n = len(log)
        return pa.table({"tree": [tree] * n, "segment": [segment] * n, "size": [size] * n, "at": pa.array(range(n), pa.int32()),
                         "digest": log, "top": [i == n - 1 for i in range(n)]})

    logs: list[DataFrame] = []
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while True:
        dealt = _segments(leaves.select("tree", "place", "size", "digest"), levels)
        dealt.groupBy("tree", "segment").applyInArrow(build, LOG).write.parquet(f"{folder}/tier{len(logs)}")
        logs.append(leaves.sparkSession.read.parquet(f"{folder}/tier{len(logs)}"))
        if largest <= FAN**levels:
            return logs
        largest = -(-largest // FAN**levels)
        leaves = _roots(logs[-1], levels)


def add_ways(leaves: DataFrame, logs: list[DataFrame], above: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``leaves`` with the ``root`` of their tree and their ``proof``; ``above`` has the ``root`` and its proof for each ``tree``."""

    def extend(rows: pa.Table, log: pa.Table) -> pa.Table:
        rows, log = rows.sort_by("place"), log.sort_by("at")
        size, root, proof = log["size"][-1].as_py(), log["digest"][0], log["proof"][0].as_py()
        found = ways(log["digest"].to_pylist()[1:], len(rows), min(levels, height(size)), proof)
        return rows.append_column("root", pa.array([root.as_py()] * len(rows), pa.string())).append_column(
            "proof", pa.array(found, pa.string()))

    known = above.select("tree", F.lit(0).cast("long").alias("segment"), "root", "proof")
    for tier in reversed(range(len(logs))):
        rows = _segments(_roots(logs[tier - 1], levels) if tier else leaves, levels)
        # The root and its own proof stand before the nodes of a log.
        log = logs[tier].select("tree", "segment", "size", "at", "digest", F.lit(None).cast("string").alias("proof")).unionByName(
            known.select("tree", "segment", F.lit(None).cast("long").alias("size"), F.lit(-1).alias("at"),
                         F.col("root").alias("digest"), "proof"))
        schema = StructType([*rows.schema]).add("root", StringType()).add("proof", StringType())
        by = ("tree", "segment")
        proved = rows.groupBy(*by).cogroup(log.groupBy(*by)).applyInArrow(extend, schema)
        known = proved.select("tree", F.col("place").alias("segment"), "root", "proof")
    return proved


def prove(rows: DataFrame, group: str, order: str, digest: str, levels: int = LEVELS) -> DataFrame:
    """``rows`` with ``subroot`` (of their group), ``root`` (of all) and ``proof``; columns of these names are replaced.

    Leaves stand by group and, within it, by ``order``, nulls first; among equals the smaller ``digest`` comes first.
    """
    folder = run_dir(rows.sparkSession, "manifest")
    rows = rows.drop("subroot", "root", "proof")
    keys = {"group": F.col(group), "order": F.col(order), "digest": F.col(digest)}
    rows.select(*[c.alias(k) for k, c in keys.items()], F.struct("*").alias("row")).write.parquet(f"{folder}/rows")
    placed = write_in_order(rows.sparkSession.read.parquet(f"{folder}/rows"), list(keys), f"{folder}/ordered")
    # A tree is named by the place of its first leaf.
    trees = placed.groupBy(F.col("group").alias("of")).agg(F.min("place").alias("tree"), F.count(F.lit(1)).alias("size"))
    leaves = placed.join(trees, F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("place") - F.col("tree")).alias("place"), "size", "digest", "row")
    logs = write_logs(leaves, f"{folder}/groups", levels)
    tops = logs[-1].where("top").select(F.col("tree").alias("of"), "digest")
    subroots = write_in_order(tops, ["of"], f"{folder}/subroots")
    n = subroots.count()
    subroots = subroots.select(F.lit(0).cast("long").alias("tree"), "place", F.lit(n).cast("long").alias("size"), "digest", "of")
    last = write_logs(subroots, f"{folder}/dataset", levels)
    top = last[-1].where("top").first()
    root = F.lit(top.digest if top else None).cast("string")
    start = last[-1].where("top").select("tree", F.col("digest").alias("root"), F.lit("").alias("proof"))
    above = add_ways(subroots, last, start, levels).select(F.col("of").alias("tree"), F.col("digest").alias("root"), "proof")
    return add_ways(leaves, logs, above, levels).select("row.*", F.col("root").alias("subroot"), root.alias("root"), "proof")
