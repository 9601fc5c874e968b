"""Clean texts line by line, then reject those that lost too much.

A line goes if it breaks a punctuation rule (mostly signs or strings of marks),
reads like navigation (short pieces between separators, or a few words without
an end mark) or holds boilerplate (notices, cookie and script messages).  A
text that loses more than four fifths of its characters in words is rejected, as is
one with too few words or with too many repeated ones.

Only built-in functions are used, so texts never leave the JVM.  Words are runs
without blanks; null and empty texts have none and are rejected.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.workspace import read_table

BLANKS = r"[\x20\x09-\x0D]+"
SIGNS = r"[#*$%&|<>]+"
WINDOW = 5
FEWEST_WORDS = 10
MOST_REPEATED_PERCENT = 20
MOST_LOST = 0.8

# A line is mostly signs if, on average, every fourth word or more has a string of marks.
MARKS = r"[#*$%&|<>~=_^]+|[!?]{2,}"
MARKED_SHARE = 0.25
# A short line without an end mark is a menu entry, a button or a heading.
MENU = r"^[^.!?…。！？:;,\"”»)]{1,40}$"
MENU_WORDS = 4
SEPARATED = r"^[^|»›•·>]{1,30}([|»›•·>][^|»›•·>]{1,30}){2,}$"
BOILERPLATE = (
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "accept cookies", "uses cookies", "use cookies",
    "enable javascript", "click here", "sign up for", "subscribe to", "share this", "skip to content", "licensed under the", "\u00a9 ",
)


def words_of(text: Column) -> Column:
    """The words of a text column, in order."""
    return F.array_remove(F.split(text, BLANKS), "")


def without_blanks(text: Column) -> Column:
    """A text without the characters that part words."""
    for blank in "\x20\n\t\r\x0b\x0c":
        text = F.replace(text, F.lit(blank), F.lit(""))
    return text


def bad_line(line: Column) -> Column:
    """Whether a line with words breaks a rule; words are told by the blanks between them."""
    words = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    holds = F.exists(F.array(F.lower(line)), lambda low: reduce(or_, [low.contains(x) for x in BOILERPLATE]))
    return (
        (F.regexp_count(line, F.lit(MARKS)) >= MARKED_SHARE * words)
        | (line.rlike(MENU) & (words < MENU_WORDS))
        | line.rlike(SEPARATED)
        | holds
    )


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and ``clean_text``.

    ``n_repeat_words`` counts the words within any window of five that stands in the text twice or more.
    """
    whole = F.coalesce(text, F.lit(""))
    solid = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select("doc_id", whole.alias("text"), words_of(whole).alias("words"), solid.alias("lines"))
    places = F.sequence(F.lit(1), F.size("words") - WINDOW + 1)
    window = lambda i: F.xxhash64(*[F.element_at("words", i + k) for k in range(WINDOW)])
    measured = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(without_blanks(F.col("text"))).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SIGNS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.array_join(F.filter("lines", lambda line: ~bad_line(line)), "\n").alias("clean_text"),
        F.when(F.size("words") >= WINDOW, F.transform(places, window)).alias("windows"),
    )
    # Only texts with a repeated window are sorted; equal windows then stand side by side.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = measured.withColumn("ordered", F.when(repeats, F.array_sort(F.transform(
        "windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))))
    same = lambda x, i: F.coalesce(F.get("ordered", i)["w"] == x["w"], F.lit(False))
    twice = F.filter("ordered", lambda x, i: same(x, i - 1) | same(x, i + 1))
    starts = ordered.withColumn("starts", F.array_sort(F.transform(twice, lambda x: x["i"])))
    none = F.struct(F.lit(0).alias("covered"), F.lit(-WINDOW).alias("last"))
    covered = F.aggregate("starts", none, lambda seen, i: F.struct(
        (seen["covered"] + F.least(F.lit(WINDOW), i - seen["last"])).alias("covered"), i.alias("last")))["covered"]
    return starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("windows", "ordered", "starts")


def judged_lines(docs: DataFrame, text: str = "text", most_lost: float = MOST_LOST) -> DataFrame:
    """The measures of every text, the characters in words that are left, and whether the text is kept."""
    left = F.length(without_blanks(F.col("clean_text"))).cast("long")
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return text_measures(docs, text).withColumn("clean_chars", left).withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("clean_chars") >= (1 - most_lost) * F.col("word_chars")))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its measures, the fixed rule, and the verdict after line cleaning."""
    return judged_lines(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "clean_chars")
