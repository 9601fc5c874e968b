"""Exact top items by inner product, skipping items that are too short to matter.

A product is at most the length of the user's factors times that of the item's.
Items are taken in order of falling length, some at a time; a user is done as
soon as the next items could not reach the worst of their best ones.  Popular
items have long factors, so most users are done early.

Item factors reach the tasks in blocks of bounded size.  Users who are not done
after one block go on to the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.ordered import write_in_order

# Items shipped to the tasks at once, and items multiplied in one step.
BLOCK_ITEMS = 500_000
STEP_ITEMS = 256
SCORED = "user_id int, features array<float>, items array<int>, scores array<float>, done boolean"


def best_of(users: np.ndarray, items: np.ndarray, lengths: np.ndarray, ids: np.ndarray, best: np.ndarray, best_ids: np.ndarray,
            step: int = STEP_ITEMS) -> tuple[np.ndarray, int]:
    """Improve the scores ``best`` and items ``best_ids`` of some users, in place, by items in order of falling length.

    Returns which users are done, and the number of products computed.  Of equal scores the smaller id comes first.
    """
    reach = np.linalg.norm(users, axis=1) * (1 + 1e-6)
    done, products, n = np.zeros(len(users), bool), 0, best.shape[1]
    for at in range(0, len(items), step):
        done |= reach * lengths[at] < best[:, -1]
        left = np.flatnonzero(~done)
        if not len(left):
            break
        scores = np.hstack([best[left], users[left] @ items[at : at + step].T])
        found = np.hstack([best_ids[left], np.broadcast_to(ids[at : at + step], (len(left), len(ids[at : at + step])))])
        order = np.lexsort((found, -scores))[:, :n]
        best[left], best_ids[left] = np.take_along_axis(scores, order, 1), np.take_along_axis(found, order, 1)
        products += len(left) * min(step, len(items) - at)
    return done, products


def top_products(users: DataFrame, items: DataFrame, n: int, folder: str, block: int = BLOCK_ITEMS) -> DataFrame:
    """``user_id``, ``rank`` (from 1), ``item_id`` and ``score`` of the ``n`` items with the greatest product for every user.

    Both sides have ``id`` and ``features``.  A user gets fewer rows only if there are fewer items.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    ordered = write_in_order(items.select((-length).alias("shortness"), "id", "features"), ["shortness", "id"], f"{folder}/items")
    total = ordered.count()
    none = F.array()
    waiting = users.select(F.col("id").alias("user_id"), "features", none.cast("array<int>").alias("items"),
                           none.cast("array<float>").alias("scores"), F.lit(False).alias("done"))
    rounds = []
    for number in range(ceil(total / block)):
        rows = ordered.where(F.col("place").between(number * block, (number + 1) * block - 1)).orderBy("place").toArrow()
        ids, lengths = rows["id"].to_numpy(), -rows["shortness"].to_numpy()
        factors = np.array(rows["features"].to_pylist(), np.float32)

        def improve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                known = np.full((batch.num_rows, n), -np.inf, np.float32)
                known_ids = np.full((batch.num_rows, n), np.iinfo(np.int32).max, np.int32)
                for i, (held, scores) in enumerate(zip(batch["items"].to_pylist(), batch["scores"].to_pylist())):
                    known_ids[i, : len(held)], known[i, : len(scores)] = held, scores
                done, _ = best_of(np.array(batch["features"].to_pylist(), np.float32), factors, lengths, ids, known, known_ids)
                real = np.isfinite(known)
                yield pa.RecordBatch.from_arrays(
                    [batch["user_id"], batch["features"],
                     pa.array([i[r].tolist() for i, r in zip(known_ids, real)], pa.list_(pa.int32())),
                     pa.array([s[r].tolist() for s, r in zip(known, real)], pa.list_(pa.float32())), pa.array(done)],
                    names=["user_id", "features", "items", "scores", "done"])

        path = f"{folder}/round{number}"
        waiting.mapInArrow(improve, SCORED).write.parquet(path)
        scored, last = users.sparkSession.read.parquet(path), number == ceil(total / block) - 1
        rounds.append(scored if last else scored.where("done"))
        waiting = scored.where(~F.col("done"))
    found = rounds[0] if rounds else waiting
    for more in rounds[1:]:
        found = found.unionByName(more)
    ranked = found.select("user_id", F.posexplode(F.arrays_zip("items", "scores")).alias("at", "best"))
    return ranked.select("user_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("best.items").alias("item_id"),
                         F.col("best.scores").alias("score"))
