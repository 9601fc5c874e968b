"""Measures of odd and random texts against plain loops, and the line rules on typical lines."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lodestar.llm import line_rules as L


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    inside = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed)


def test_measures_equal_plain_loops(spark):
    draw = random.Random(9)
    tokens = ["a", "b", "c", "the", "🙂é", "#*", "|", " ", "\n", "\n", "\t", "\r\n", "\xa0", "x<y>", "$5"]
    texts = [None, "", " \n ", "one", "a b c d e", "a b c d e a b c d e", "x " * 40_000, "line here\n" * 7 + "line here \n"]
    texts += [" ".join(draw.choices(tokens[: draw.randint(3, 15)], k=draw.randint(1, 120))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("words", F.lit("extra"))
    rows = L.judged_lines(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_measures(
            texts[r.doc_id]), repr(texts[r.doc_id][:80])


@pytest.mark.parametrize("line, bad", [
    ("The river runs slowly past the old mill and the bridge.", False),
    ("A longer line that has no end mark but many words", False),
    ("Home | About us | Contact | Prices", True),
    ("Read more", True),
    ("Yes.", False),
    ("All rights reserved, Example Ltd.", True),
    ("BUY!! NOW!! CHEAP!! PILLS!!", True),
    ("some*** words$$$ with### signs%%%", True),
])
def test_line_rules(spark, line, bad):
    assert spark.createDataFrame([(line,)], "line string").select(L.bad_line(F.col("line"))).first()[0] is bad


def test_cleaning_rejects_what_loses_most(spark):
    prose = "The river runs slowly past the old mill and its bridge.\n"
    rows = [(1, prose + "Read more\n"), (2, prose + "Home | About us | Contact | Prices\n" + "BUY!! MORE!! NOW!! " * 30)]
    found = {r.doc_id: r for r in L.judged_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].kept and found[1].clean_text == prose.strip()
    assert not found[2].kept


def test_no_python_in_the_plan(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    plan = L.judged_lines(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and L.judged_lines(docs).collect() == []
