"""Repair the turns of conversations: a system turn if any, then user and assistant by turns.

Turns that are blank or repeat an earlier one go.  Others are kept, given to
the other speaker or deleted, and empty turns are put in, at the least cost.
The roles wanted form an alternating text, so each conversation is aligned
with the beginnings of that text by Wagner and Fischer's table.  Cells dearer
than the best alignment known are not filled, which leaves a band along the
diagonal; it starts narrow and is doubled until an alignment fits in it
(Ukkonen).  Of equally cheap repairs the one whose audit, the initials of its edits,
comes first is taken.

A long conversation is cut into stretches.  Each is aligned for every role
that may be due at its start, and the cheapest chain of alignments is the one
for the whole, so no task aligns more than ``STRETCH`` turns at a time.

Turns are ordered by number (nulls first), then role and a digest of their
text.  A null role or text counts as one space, so that null texts are blank.
A conversation of which no turn is left has an empty audit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lodestar.operators.ordered import write_in_order
from lodestar.workspace import run_dir

STRETCH = 128
WORD = r"[^\x20\x09-\x0D]"
# Costs beyond what every repair pays: 4 for a turn that must go, 3 for a truncated one.
UNAVOIDABLE = {"blank": 4, "duplicate": 4, "truncated": 3}
DELETE = {"blank": 0, "duplicate": 0, "truncated": 1, None: 4}
REROLE = INSERT = 3
SPEAKERS = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}
# What is due next: anything (start), the first user turn after a system turn, a user turn or the end, an assistant turn.
START, OPENED, USER, ASSISTANT = "start", "opened", "user", "assistant"

Turn = tuple[str, str | None]  # initial of the role, fault
Repair = tuple[int, str]  # cost, audit


def due(length: int, first: str) -> str:
    """The initial wanted after ``length`` turns of the alternating text that starts with ``first``."""
    if first == "s":
        return "s" if length == 0 else "ua"[(length - 1) % 2]
    return "ua"[(length + (first == "a")) % 2]


def align(turns: list[Turn], first: str, limit: int) -> dict[int, Repair]:
    """The best repair for each length of the alternating text, leaving out those that cost more than ``limit``."""

    def with_inserted(row: dict[int, Repair]) -> dict[int, Repair]:
        length = min(row, default=0)
        while row and length <= max(row):
            if length in row:
                cost, audit = row[length]
                if cost + INSERT <= limit and due(length, first) != "s":
                    row[length + 1] = min((cost + INSERT, audit + "I"), row.get(length + 1, (limit + 1, "")))
            length += 1
        return row

    row = with_inserted({0: (0, "")})
    for initial, fault in turns:
        after: dict[int, Repair] = {}
        for length, (cost, audit) in row.items():
            ways = [(length, cost + DELETE[fault], "D")]
            if fault not in ("blank", "duplicate"):
                wanted = due(length, first)
                if initial == wanted:
                    ways.append((length + 1, cost, "K"))
                elif wanted != "s":
                    ways.append((length + 1, cost + REROLE, "R"))
            for at, total, edit in ways:
                if total <= limit:
                    after[at] = min((total, audit + edit), after.get(at, (limit + 1, "")))
        row = with_inserted(after)
    return row


def chains(turns: list[Turn], continued: bool = True) -> list[tuple[str, str, int, str]]:
    """``first``, ``next``, ``cost`` and ``audit`` of the best repairs of a stretch.

    ``first`` is the initial that is due at its start and ``next`` what is due after it, null if all turns are deleted.
    Unless the stretch is ``continued`` from an earlier one, it does not start with an assistant turn.
    """
    gone = sum(DELETE[fault] for _, fault in turns)
    found = []
    incumbent = 0
    for first in "ua" if continued else "u":
        limit, best = 6, {}
        while len(best) < 2:
            best = {}
            for length, repair in align(turns, first, limit).items():
                if length:
                    role = {"u": USER, "a": ASSISTANT}[due(length, first)]
                    best[role] = min(repair, best.get(role, repair))
            limit *= 2
        found += [(first, None, gone, "D" * len(turns)), *[(first, role, *repair) for role, repair in best.items()]]
        if first == "u":
            incumbent = max(cost for cost, _ in best.values())
    if any(initial == "s" for initial, _ in turns):
        for length, repair in align(turns, "s", incumbent).items():
            if length:
                found.append(("s", OPENED if length == 1 else {"u": USER, "a": ASSISTANT}[due(length, "s")], *repair))
    return found


def joined(states: dict[str, Repair], links: Iterable[tuple[str, str, int, str]]) -> dict[str, Repair]:
    """The best repairs by what is due next, after one more stretch."""
    after: dict[str, Repair] = {}
    for first, following, cost, audit in links:
        for state, (paid, edits) in states.items():
            if state == START if first == "s" else (state == ASSISTANT) == (first == "a"):
                role = following or state
                repair = (paid + cost, edits + audit)
                after[role] = min(repair, after.get(role, repair))
    return after


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batches(rows: Iterable[dict], schema: pa.Schema, size: int = 2_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


COUNTS = ("blank", "duplicate", "truncated", "illegal", "turns")
STRETCHES = pa.schema([
    ("conversation", pa.int64()), ("stretch", pa.int64()), *[(c, pa.int64()) for c in COUNTS],
    ("first_role", pa.string()), ("last_role", pa.string()), ("first_turn", pa.int64()), ("last_turn", pa.int64()),
    ("links", pa.list_(pa.struct([("first", pa.string()), ("next", pa.string()), ("cost", pa.int64()), ("audit", pa.string())])))])
AUDITS = pa.schema([("conversation", pa.int64()), *[(c, pa.int64()) for c in ("gaps", *COUNTS[:-1], "cost")], ("audit", pa.string())])
TURNS = pa.schema([("conversation", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])
DIGESTS = pa.schema([("conversation", pa.int64()), ("digest", pa.string())])


def stretches(turns: Iterator[dict]) -> Iterator[dict]:
    """Per stretch of each conversation its counts, its first and last turn and the repairs that may be part of the best one."""
    for stretch, rows in groupby(turns, key=lambda r: r["stretch"]):
        for number, (conversation, group) in enumerate(groupby(rows, key=lambda r: r["conversation"])):
            group = list(group)
            roles, faults = [r["initial"] for r in group], [r["fault"] for r in group]
            numbers = [r["turn"] for r in group if r["turn"] is not None] or [None]
            links = chains(list(zip(roles, faults)), continued=number == 0)
            yield {
                "conversation": conversation, "stretch": stretch, **{fault: faults.count(fault) for fault in UNAVOIDABLE},
                "illegal": sum(a + b not in LEGAL for a, b in zip(roles, roles[1:])), "turns": len(set(numbers) - {None}),
                "first_role": roles[0], "last_role": roles[-1], "first_turn": numbers[0], "last_turn": numbers[-1],
                "links": [dict(zip(("first", "next", "cost", "audit"), link)) for link in links]}


def audits(parts: Iterator[dict]) -> Iterator[dict]:
    """Per conversation its counts and its best repair, from its stretches in order."""
    for conversation, rows in groupby(parts, key=lambda r: r["conversation"]):
        total, states = dict.fromkeys(COUNTS, 0), {START: (0, "")}
        role = low = high = None
        for r in rows:
            for count in COUNTS:
                total[count] += r[count]
            total["illegal"] += role is not None and role + r["first_role"] not in LEGAL
            total["turns"] -= high is not None and high == r["first_turn"]
            role, high = r["last_role"], r["last_turn"] if r["last_turn"] is not None else high
            low = r["first_turn"] if low is None else low
            states = joined(states, [tuple(link.values()) for link in r["links"]])
        cost, audit = min(states[s] for s in (START, USER) if s in states)
        gaps = 0 if low is None else high - low + 1 - total["turns"]
        yield {"conversation": conversation, "gaps": gaps, **total, "audit": audit,
               "cost": cost + sum(paid * total[fault] for fault, paid in UNAVOIDABLE.items())}


def repaired(rows: Iterator[dict]) -> Iterator[dict]:
    """The turns left after repair, from rows that start with the audit of their conversation."""
    for conversation, group in groupby(rows, key=lambda r: r["conversation"]):
        length = opened = 0
        for edit in next(group)["text"]:
            role, text = SPEAKERS[due(length - opened, "u")], ""
            if edit != "I":
                turn = next(group)
                text = turn["text"]
                if edit == "D":
                    continue
                if edit == "K":
                    role = turn["role"]
                    opened = opened or int(length == 0 and role.startswith("s"))
            yield {"conversation": conversation, "position": length, "role": role, "text": text}
            length += 1


def digests(turns: Iterator[dict]) -> Iterator[dict]:
    """SHA-256 of the lines ``role:text`` of each conversation."""
    for conversation, group in groupby(turns, key=lambda r: r["conversation"]):
        total = sha256()
        for r in group:
            total.update(f"{chr(10) if r['position'] else ''}{r['role']}:{r['text']}".encode("utf-8", "replace"))
        yield {"conversation": conversation, "digest": total.hexdigest()}


def _mapped(table: DataFrame, steps: list, schema: pa.Schema) -> DataFrame:
    """Stream the rows of each partition through some generators."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for step in steps:
            rows = step(rows)
        while held := list(islice(rows, 1_000)):
            yield pa.RecordBatch.from_pylist(held, schema)

    return table.mapInArrow(run, from_arrow_schema(schema))


def checked(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with nulls replaced and a ``key`` for their text."""
    blank = lambda c: F.coalesce(F.col(c), F.lit(" "))
    return turns.select(F.col("conv_id").cast("long").alias("conversation"), F.col("turn").cast("long").alias("turn"),
                        blank("role").alias("role"), blank("text").alias("text")).withColumn("key", F.md5("text"))


def audit(turns: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Per conversation: ``gaps`` in its turn numbers, turns by fault, ``illegal`` successions, and ``cost`` and ``audit`` of its repair."""
    folder = run_dir(turns.sparkSession, "conversations")
    last = F.regexp_extract("text", rf"({WORD})[\x20\x09-\x0D]*$", 1)
    marks = checked(turns).select(
        "conversation", "turn", "role", "key", F.when(last == "", "blank").when(~last.isin(*".!?"), "truncated").alias("fault"))
    order = ["conversation", "turn", "role", "key"]
    placed = write_in_order(marks, order, f"{folder}/turns")
    same = F.struct("conversation", "role", "key")
    repeated = placed.groupBy(same.alias("same")).agg(F.min("place").alias("earliest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    fault = F.when((F.col("place") > F.col("earliest")) & ~F.col("fault").eqNullSafe("blank"), "duplicate").otherwise(F.col("fault"))
    marked = placed.join(repeated, same == F.col("same"), "left").select(
        "conversation", "turn", "place", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"),
        F.floor(F.col("place") / stretch).alias("stretch"))
    parts = _mapped(marked.repartition("stretch").sortWithinPartitions("stretch", "place"), [stretches], STRETCHES)
    return _mapped(parts.repartition("conversation").sortWithinPartitions("conversation", "stretch"), [audits], AUDITS)


def _with_audits(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The turns of each conversation side by side and in order, after a row with its audit."""
    rows = checked(turns).withColumn("is_turn", F.lit(True)).unionByName(
        found.select("conversation", F.col("audit").alias("text"), F.lit(False).alias("is_turn")), allowMissingColumns=True)
    order = ["conversation", "is_turn", "turn", "role", "key"]
    return rows.repartition("conversation").sortWithinPartitions(*order).select("conversation", "role", "text")


def repaired_turns(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The turns left after repair by the audits ``found``: ``conversation``, ``position`` (from 0), ``role``, ``text``."""
    return _mapped(_with_audits(turns, found), [repaired], TURNS)


def repaired_digests(turns: DataFrame, found: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, as lines ``role:text``; none for conversations without turns."""
    return _mapped(_with_audits(turns, found), [repaired, digests], DIGESTS)
