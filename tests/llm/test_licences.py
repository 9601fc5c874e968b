"""Licence phrases against a plain word-by-word search, and notices with changes."""

from __future__ import annotations

import random
import re

from lodestar.llm import licences as L

WORDS = "river stone light MIT License apache general public GNU the Under über 中文 license, 2.0 (c)".split()


def plain_scan(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    found = [(i, label) for phrase, label in L.PHRASES.items() for i in range(len(words))
             if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in found}))


def scanned(spark, texts):
    rows = [(i, t, 5) for i, t in enumerate(texts)]
    return {r.doc_id: r for r in L.scan(spark.createDataFrame(rows, "doc_id long, text string, words long")).collect()}


def test_phrases_equal_a_plain_search(spark):
    draw = random.Random(4)
    texts = [draw.choice([" ", "\n", "-"]).join(draw.choices(WORDS, k=draw.randint(0, 60))) for _ in range(300)]
    texts += [None, "", " \n", "mit license " * 20_000, "MIT License", "mit-license mit license", "submit license"]
    found = scanned(spark, texts)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_scan(text), text
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1


def test_notices(spark):
    prose = ["the river moves under a hill of stone and light"] * 200
    notices = {
        "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "Foo\nReleased under the MIT License.": "mit",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that": "bsd",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this tool (Foo 1.0) and files": "mit",
        "This work is licensed under the GNU General Public License, version 3.": "gpl",
        "The general public has a license to sit on binary stones": "",
    }
    found = scanned(spark, prose + list(notices))
    assert [found[200 + i].labels for i in range(len(notices))] == list(notices.values())
    assert all(found[i].labels == "" and found[i].score == 0 for i in range(200))


def test_empty_table(spark):
    assert scanned(spark, []) == {}
