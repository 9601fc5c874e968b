"""Find licence notices in texts by an index of their rarest words.

Each notice is known by a few of its words that the fewest texts of the corpus
hold.  Where a text has such a word, the place of the word in the notice tells
where the notice would start.  There the other words are compared, weighted by
rarity; the notice is found if its key phrase stands there whole and at least half
of the weight agrees.  Names or years put in between do not hinder that, since
every rare word gives a start of its own.

Words are runs of digits, letters and all signs beyond ASCII, in lower case.  Only
built-in functions are used, so texts never leave the JVM, and every row gives
one row.  Null and empty texts have no words.
"""

from __future__ import annotations

from functools import reduce
from math import log
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.workspace import read_table

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Phrases that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Label, wording and key phrase of common notices.
NOTICES = [
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
     "permission is hereby granted free of charge"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("gpl", "this work is licensed under the gnu general public license version 3", "gnu general public license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license", "gnu general public license"),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    ("agpl", "licensed under the gnu affero general public license", "affero general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license", "attribution sharealike"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license", "attribution noncommercial"),
    ("reserved", "all rights reserved", "all rights reserved"),
]
# Words of a notice by which it is looked up.
RAREST = 3
LEAST_SHARE = 0.5


def plain_words(text: Column) -> Column:
    """The words of a text in lower case, with single spaces between them."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS, " "))


def word_weights(docs: DataFrame, words: list[str], text: str = "text") -> dict[str, float]:
    """Logarithm of all texts over those that hold a word, for each of ``words`` that occurs."""
    held = F.array_intersect(F.split(plain_words(F.col(text)), " "), F.array(*map(F.lit, words)))
    texts = dict(docs.select(F.explode(held).alias("word")).groupBy("word").agg(F.count(F.lit(1))).collect())
    total = docs.count()
    return {w: log((total + 1) / n) for w, n in texts.items()}


def rarest(notice: str, key: str, weights: dict[str, float]) -> list[str]:
    """The words by which a notice is looked up, out of those that occur; none if its key phrase cannot occur."""
    if not weights.keys() >= set(key.split()):
        return []
    return sorted(set(notice.split()) & weights.keys(), key=lambda w: (-weights[w], w))[:RAREST]


def notice_index(weights: dict[str, float], notices: list = NOTICES) -> Column:
    """The notices as one array: their words with place and weight, the places of the key phrase and the rarest words."""

    unseen = max(weights.values(), default=1.0)

    def entry(label: str, notice: str, key: str) -> Column:
        words = notice.split()
        start = f" {notice} ".index(f" {key} ")
        first = len(notice[:start].split())
        place = lambda i: F.struct(F.lit(words[i]).alias("word"), F.lit(i).alias("at"), F.lit(weights.get(words[i], unseen)).alias("weight"))
        posts = [place(i) for i, w in enumerate(words) if w in rarest(notice, key, weights)]
        return F.struct(
            F.lit(label).alias("label"), F.array(*map(place, range(len(words)))).alias("words"),
            F.array(*map(place, range(first, first + len(key.split())))).alias("key"),
            (F.array(*posts) if posts else F.filter(F.array(place(0)), lambda _: F.lit(False))).alias("posts"),
            F.lit(sum(weights.get(w, unseen) for w in words)).alias("total"))

    return F.array(*[entry(*notice) for notice in notices])


def _shares(words: Column, found: Column, index: Column) -> Column:
    """``label`` and ``share`` of every notice: the greatest weight that agrees where its key phrase stands, 0 if nowhere."""

    def best(notice: Column) -> Column:
        starts = F.array_distinct(F.flatten(F.transform(found, lambda f: F.transform(
            F.filter(notice["posts"], lambda p: p["word"] == f["word"]), lambda p: f["at"] - p["at"]))))
        agrees = lambda start, w: F.get(words, start + w["at"]).eqNullSafe(w["word"])
        weight = lambda start: F.aggregate(notice["words"], F.lit(0.0), lambda sum_, w: sum_ + F.when(agrees(start, w), w["weight"]).otherwise(0.0))
        whole = F.filter(starts, lambda start: F.forall(notice["key"], lambda w: agrees(start, w)))
        share = F.coalesce(F.array_max(F.transform(whole, weight)) / notice["total"], F.lit(0.0))
        return F.struct(notice["label"].alias("label"), F.least(F.lit(1.0), share).alias("share"))

    return F.transform(index, best)


def _phrase_places(words: Column, phrase: str) -> Column:
    """Where the words of a phrase stand one after the other."""
    parts = phrase.split()
    here = lambda i: reduce(and_, [F.get(words, i + k).eqNullSafe(F.lit(p)) for k, p in enumerate(parts)])
    return F.array_compact(F.transform(words, lambda _, i: F.when(here(i), i)))


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text, with ``n_words``, the places of plain phrases, all labels and the ``score`` of the best notice."""
    vocabulary = sorted({w for _, notice, _ in NOTICES for w in notice.split()})
    weights = word_weights(docs, vocabulary, text)
    looked_up = sorted({w for _, notice, key in NOTICES for w in rarest(notice, key, weights)})
    others = [c for c in docs.columns if c != text]
    plain = docs.select(F.struct(*others).alias("row"), plain_words(F.col(text)).alias("plain"))
    padded = F.concat(F.lit(" "), F.col("plain"), F.lit(" "))
    # Only texts that hold a rare word or a phrase are split into words.
    hopeful = reduce(or_, [F.contains("plain", F.lit(p)) for p in PHRASES], padded.rlike(f" ({'|'.join(looked_up)}) "))
    n_words = F.when(F.col("plain") == "", 0).otherwise(1 + F.octet_length("plain") - F.octet_length(F.replace("plain", F.lit(" "), F.lit(""))))
    split = plain.select("row", n_words.cast("long").alias("n_words"), F.when(hopeful, F.split("plain", " ")).alias("words"))
    places = F.array(*[F.struct(F.lit(label).alias("label"), _phrase_places(F.col("words"), p).alias("at")) for p, label in PHRASES.items()])
    found = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                     lambda f: f["word"].isin(looked_up))
    scanned = split.select(
        "row", "n_words", F.when(F.col("words").isNotNull(), places).alias("places"),
        F.when(F.col("words").isNotNull(), _shares(F.col("words"), found, notice_index(weights))).alias("shares"))
    none = F.array().cast("array<string>")
    base = F.coalesce(F.transform(F.filter("places", lambda p: F.size(p["at"]) > 0), lambda p: p["label"]), none)
    more = F.coalesce(F.transform(F.filter("shares", lambda s: s["share"] >= LEAST_SHARE), lambda s: s["label"]), none)
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    starts = F.coalesce(F.flatten(F.transform("places", lambda p: p["at"])), F.array().cast("array<int>"))
    return scanned.select(
        "row.*", "n_words", F.size(starts).cast("long").alias("n_base"), F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"), listed(base).alias("base_labels"), listed(F.concat(base, more)).alias("labels"),
        F.coalesce(F.array_max(F.transform("shares", lambda s: s["share"])), F.lit(0.0)).alias("score"))


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, the places of licence phrases, and the licences that its notices name."""
    return scan(read_table(spark, data_dir, "documents").select("doc_id", "text"))
