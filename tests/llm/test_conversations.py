"""Repairs of made-up conversations against a search through all edits, at several stretch lengths."""

from __future__ import annotations

import random
import re
from functools import cache
from hashlib import md5, sha256

import pytest

from lodestar.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        words = re.sub(r"[\x20\x09-\x0D]", "", text)
        found.append("blank" if not words else "duplicate" if (role, text) in seen else None if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def plain_repair(rows, found):
    """The least (cost, audit) by trying every edit at every turn; more than two insertions in a row never pay."""

    @cache
    def best(i, last, inserted=0):
        ways = [(0, "")] if i == len(rows) and last in ("", "a") else []
        legal = {"": "su", "s": "u", "u": "a", "a": "u"}[last]

        def add(price, edit, rest):
            ways.append((price + rest[0], edit + rest[1]))

        if i < len(rows):
            add(4, "D", best(i + 1, last))
            extra = 3 * (found[i] == "truncated")
            for role in legal if found[i] not in ("blank", "duplicate") else "":
                if rows[i][1][:1] == role:
                    add(extra, "K", best(i + 1, role))
                elif role != "s":
                    add(extra + 3, "R", best(i + 1, role))
        for role in legal.replace("s", "") if inserted < 2 else "":
            add(3, "I", best(i, role, inserted + 1))
        return min(ways, default=(10**6, ""))

    return best(0, "")


def plain_repaired(rows, audit):
    turns, kept = iter(rows), []
    for edit in audit:
        last = kept[-1][0][:1] if kept else ""
        role = "assistant" if last == "u" else "user"
        if edit == "I":
            kept.append((role, ""))
            continue
        _, own, text = next(turns)
        if edit != "D":
            kept.append((own if edit == "K" else role, text))
    return kept


def made_rows(draw, n):
    rows, turn = [], 0
    for _ in range(n):
        turn += draw.choice([0, 1, 1, 1, 3])
        role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
        text = draw.choice(["Hello there.", "Why?", "cut off", "", " \t", None, f"Text {draw.random()}.", f"open {draw.random()}"])
        rows.append((None if draw.random() < 0.05 else turn, role, text))
    return rows


@pytest.mark.parametrize("stretch", [1, 3, 128])
def test_repairs_equal_a_full_search(spark, stretch):
    draw = random.Random(stretch)
    talks = {i: made_rows(draw, draw.choice([1, 2, 3, 5, 8, 13])) for i in range(150)}
    turns = spark.createDataFrame([(i, *r, "x") for i, rows in talks.items() for r in rows], SCHEMA)
    found = C.audit(turns, stretch)
    rows = {r.conversation: r for r in found.collect()}
    digests = {r.conversation: r.digest for r in C.repaired_digests(turns, found).collect()}
    repaired = {}
    for r in C.repaired_turns(turns, found).collect():
        repaired.setdefault(r.conversation, []).append((r.position, r.role, r.text))
    assert set(rows) == set(talks)
    for i, talk in talks.items():
        talk = [(t, " " if role is None else role, " " if text is None else text) for t, role, text in talk]
        talk.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), md5(r[2].encode()).hexdigest()))
        kinds, r = faults(talk), rows[i]
        assert (r.blank, r.duplicate, r.truncated) == tuple(kinds.count(k) for k in ("blank", "duplicate", "truncated"))
        assert r.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(talk, talk[1:]))
        numbers = [t for t, _, _ in talk if t is not None]
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert (r.cost, r.audit) == plain_repair(talk, kinds), talk
        kept = plain_repaired(talk, r.audit)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in kept))
        assert [x[1:] for x in sorted(repaired.get(i, []))] == kept
        if kept:
            assert digests[i] == sha256("\n".join(f"{role}:{text}" for role, text in kept).encode()).hexdigest()


def test_long_conversation(spark):
    rows = [(1, t, "user" if t % 2 else "assistant", f"Turn {t}.", None) for t in range(3000)]
    r = C.audit(spark.createDataFrame(rows, SCHEMA)).first()
    assert (r.cost, r.audit) == (6, "I" + "K" * 3000 + "I")


def test_empty_table(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert C.audit(turns).collect() == [] and C.repaired_digests(turns, C.audit(turns)).collect() == []
