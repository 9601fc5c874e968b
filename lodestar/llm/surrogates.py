"""Replace personal data by surrogates of the same kind and form.

Emails, phone numbers, card numbers, IPv4 addresses, names after a form of
address and further mentions of these names are found in texts.  Each is replaced by a value drawn from a keyed
hash of it: digits stay digits, addresses stay addresses, valid card numbers
stay valid, and names keep their script, their capitals and the gender that the
form of address shows.  The same value gets the same surrogate everywhere, also
where it is written differently (``+1 (555) 010-9999`` and ``+1 (555)010 9999``).

Different values must not get the same surrogate, nor one that stands for
somebody else in the corpus.  All distinct values are therefore checked against
each other; of those that collide, all but one draw again until none do.

Null texts stay null, and texts without personal data stay as they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.workspace import read_table, run_dir

EMAIL = re.compile(r"(?<![\w.+-])[\w+-][\w.+-]*@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}")
NUMBER = re.compile(
    r"(?P<ip>(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d))"
    r"|(?P<card>(?<!\d)[3-6]\d{3}([ -]?)\d{4}\3\d{4}\3\d{4}(?!\d))"
    r"|(?P<phone>\+1(?:\)?[ ./-]?\(?\d){10}(?!\d)|\+\d(?:\)?[ ./-]?\(?\d){7,14}(?!\d)|(?<!\d)\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d-])\d{3}-\d{3}-\d{4}(?![\d-]))")
COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")
# Forms of address, by the gender they show.
ADDRESSES = {
    "m": ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин", "Κύριος"),
    "f": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа", "Κυρία"),
    "x": ("Dr", "Prof"),
}
NAME = re.compile(r"\b(" + "|".join(x for names in ADDRESSES.values() for x in names) + r")(\.? )([^\W\d_]+)(?:( )([^\W\d_]+))?")
# Syllables of surrogate names and their endings, by script; the first letter of a name tells its script.
SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga go ka ke la le lo ma me mi na ne no pa pe ra re ro sa se ta te va ve",
    "cyrillic": "ба бе бо ва ве га го да де до ка ко ла ле ма ме ми на не но па пе ра ре ро са се та те",
    "greek": "βα βε γα γο δα δε κα κο λα λε μα με μι να νε νο πα πε ρα ρε ρο σα σε τα τε",
}
ENDINGS = {"latin": {"m": "no", "f": "na", "x": "ri", "": "n"}, "cyrillic": {"m": "лан", "f": "лина", "x": "ли", "": "нко"},
           "greek": {"m": "νος", "f": "νια", "x": "ρι", "": "δης"}}
_SCRIPTS = {"latin": range(0x41, 0x250), "greek": range(0x370, 0x400), "cyrillic": range(0x400, 0x530)}
_GENDER = {name: gender for gender, names in ADDRESSES.items() for name in names}
MOST_DRAWS = 100
SENTENCE_ENDS = ".!?:\"“«"


def _script(word: str) -> str | None:
    return next((name for name, codes in _SCRIPTS.items() if ord(word[0]) in codes), None)


def _places(text: str, word: str) -> Iterator[int]:
    """Where ``word`` stands as a whole word."""
    at = text.find(word)
    while at >= 0:
        end = at + len(word)
        if not (at and (text[at - 1].isalnum() or text[at - 1] == "_") or text[end : end + 1].isalnum() or text[end : end + 1] == "_"):
            yield at
        at = text.find(word, end)


def _names(text: str) -> list[tuple[int, int, str, str]]:
    """Names after a form of address, and all further mentions of them."""
    found = []
    for m in NAME.finditer(text):
        given, family = (3, 5) if m[5] and m[5][0].isupper() else (None, 3)
        for group, kind in ((given, f"given-{_GENDER[m[1]]}"), (family, "family")):
            if group and m[group][0].isupper() and _script(m[group]):
                found.append((*m.span(group), kind, m[group].lower()))
    # A title such as Dr shows no gender, but another one of the same person may.
    shown = {value: kind for _, _, kind, value in found if kind in ("given-m", "given-f")}
    found = [(start, end, shown.get(value, kind) if kind == "given-x" else kind, value) for start, end, kind, value in found]
    taken = {start for start, *_ in found}
    kinds: dict[str, str] = {}
    for _, _, kind, value in found:
        kinds.setdefault(value, kind)
    for value, kind in kinds.items():
        if len(value) < 2:
            continue
        common = next(_places(text, value), None) is not None
        for form in {value.capitalize(), value.upper(), *(text[a:b] for a, b, _, v in found if v == value)}:
            for at in _places(text, form):
                # Where the name is a common word too, a capital at the start of a sentence does not tell them apart.
                if at not in taken and not (common and text[max(0, at - 3) : at].rstrip()[-1:] in ("", *SENTENCE_ENDS)):
                    taken.add(at)
                    found.append((at, at + len(form), kind, value))
    return found


def entities(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, value) of all personal data, in order; the value has one form for all ways to write it."""
    found = [(*m.span(), "email", m[0].lower()) for m in EMAIL.finditer(text)] if "@" in text else []
    for m in NUMBER.finditer(text):
        kind = m.lastgroup
        found.append((*m.span(), kind, m[0] if kind == "ip" else "+" * (m[0][0] == "+") + re.sub(r"\D", "", m[0])))
    if any(name in text for name in _GENDER):
        found += _names(text)
    apart, until = [], 0
    for x in sorted(found, key=lambda x: (x[0], -x[1])):
        if x[0] >= until:
            apart.append(x)
            until = x[1]
    return apart


def _valid_card(digits: str) -> bool:
    doubled = [int(d) * (2 - k % 2) for k, d in enumerate(digits[-2::-1])]
    return (sum(d - 9 if d > 9 else d for d in doubled) + int(digits[-1])) % 10 == 0


class Source:
    """An endless stream of numbers from a keyed hash."""

    def __init__(self, key: bytes, *parts: object):
        self.key, self.name, self.state, self.turn = key, "\0".join(map(str, parts)).encode("utf-8", "replace"), 0, 0

    def below(self, n: int) -> int:
        if self.state < 1 << 32:
            self.turn += 1
            block = blake2b(self.name + b"\0%d" % self.turn, key=self.key, digest_size=32).digest()
            self.state = int.from_bytes(block, "big") | 1 << 256
        self.state, value = divmod(self.state, n)
        return value


@lru_cache(maxsize=200_000)
def surrogate(kind: str, value: str, draw: int, key: bytes) -> str:
    """The surrogate of a value; another ``draw`` gives another one."""
    source = Source(key, kind, value, draw)
    if kind == "ip":
        return ".".join(str(1 + source.below(254)) for _ in range(4))
    if kind in ("card", "phone"):
        kept = 1 if kind == "card" else COUNTRY.match(value).end() if value[0] == "+" else 0  # issuer; country
        digits = value[:kept] + "".join(str(source.below(10)) for _ in value[kept:])
        return next(d for d in (digits[:-1] + str(k) for k in range(10)) if _valid_card(d)) if kind == "card" and _valid_card(value) else digits
    if kind == "email":
        body, _, top = value.rpartition(".")
        change = lambda c: str(source.below(10)) if c.isdigit() else chr(97 + source.below(26)) if c.isalpha() else c
        return "".join(map(change, body)) + f".{top}"
    script = _script(value) or "latin"
    syllables = SYLLABLES[script].split()
    size = 2 + draw // 4
    return "".join(syllables[source.below(len(syllables))] for _ in range(size)) + ENDINGS[script][kind.partition("-")[2]]


def in_form_of(new: str, old: str, kind: str) -> str:
    """Write a surrogate the way the original is written: its separators or its capitals."""
    if kind in ("card", "phone"):
        digits = filter(str.isdigit, new)
        return "".join(next(digits) if c.isdigit() else c for c in old)
    if kind in ("ip", "email"):
        return new
    return new.upper() if len(old) > 1 and old.isupper() else new.capitalize()


def replaced(text: str, key: bytes, draws: dict[tuple[str, str], tuple[str, int]]) -> tuple[str, int]:
    """The text with all personal data replaced, and how many values that were; ``draws`` has the kind and draw of some values."""
    parts, at, found = [], 0, entities(text)
    for start, end, kind, value in found:
        known, draw = draws.get((kind, value), (kind, 0))
        parts += [text[at:start], in_form_of(surrogate(known, value, draw, key), text[start:end], kind)]
        at = end
    return "".join([*parts, text[at:]]), len(found)


def distinct_draws(values: DataFrame, key: bytes) -> DataFrame:
    """``kind``, ``value``, ``draw`` for all distinct ``values``, such that no surrogate is given twice or is a value itself."""

    @F.arrow_udf("string")
    def draw_surrogate(kinds: pa.Array, texts: pa.Array, draws: pa.Array) -> pa.Array:
        return pa.array([surrogate(*row, key) for row in zip(*(x.to_pylist() for x in (kinds, texts, draws)), strict=True)], pa.string())

    spark, folder = values.sparkSession, run_dir(values.sparkSession, "surrogates")
    now = values.select("kind", "value").distinct().withColumn("draw", F.lit(0))
    real = None
    for turn in range(MOST_DRAWS):
        now.withColumn("new", draw_surrogate("kind", "value", "draw")).write.parquet(f"{folder}/{turn}")
        now = spark.read.parquet(f"{folder}/{turn}")
        real = now.select("kind", F.col("value").alias("new")).withColumn("real", F.lit(True)) if real is None else real
        first = now.groupBy("kind", "new").agg(F.min(F.struct(-F.col("draw"), "value")).alias("first"))
        checked = now.join(first, ["kind", "new"]).join(real, ["kind", "new"], "left")
        again = F.coalesce("real", F.lit(False)) | (F.col("first.value") != F.col("value"))
        if checked.where(again).isEmpty():
            return now.select("kind", "value", "draw")
        now = checked.select("kind", "value", (F.col("draw") + again.cast("int")).alias("draw"))
    raise RuntimeError(f"surrogates still collide after {MOST_DRAWS} draws")


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """``doc_id``, ``text`` and ``n_replaced`` for every row of ``docs`` (doc_id, text)."""

    @F.arrow_udf("array<struct<kind:string,value:string>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shape = pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())]))
        for texts in batches:
            yield pa.array([[{"kind": k, "value": v} for _, _, k, v in entities(x.as_py() or "")] for x in texts], shape)

    @F.arrow_udf("text string, n int")
    def replace(texts: pa.Array, draws: pa.Array) -> pa.Array:
        out = [(None, 0) if text is None else replaced(text, key, {(d["kind"], d["value"]): (d["known"], d["draw"]) for d in again or ()})
               for text, again in zip(texts.to_pylist(), draws.to_pylist(), strict=True)]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in out], pa.string()), pa.array([x[1] for x in out], pa.int32())],
                                          names=["text", "n"])

    folder = run_dir(docs.sparkSession, "entities")
    docs.select("doc_id", F.explode(find("text")).alias("e")).select("doc_id", "e.*").distinct().write.parquet(folder)
    found = docs.sparkSession.read.parquet(folder)
    # A given name whose titles show no gender in its document has the one that it mostly has elsewhere.
    shown = found.where("kind in ('given-m', 'given-f')").groupBy("value", "kind").agg(F.count(F.lit(1)).alias("n")).groupBy(
        "value").agg(F.max(F.struct("n", "kind")).alias("most")).select(F.lit("given-x").alias("kind"), "value", F.col("most.kind").alias("known"))
    kinds = found.select("kind", "value").distinct().join(shown, ["kind", "value"], "left").withColumn("known", F.coalesce("known", "kind"))
    draws = distinct_draws(kinds.select(F.col("known").alias("kind"), "value"), key).withColumnRenamed("kind", "known")
    # Values that had to draw again or changed their kind are few; every document learns only of its own.
    changed = kinds.join(draws, ["known", "value"]).where("draw > 0 or known != kind")
    redrawn = found.join(changed, ["kind", "value"]).groupBy("doc_id").agg(
        F.collect_list(F.struct("kind", "value", "known", "draw")).alias("draws"))
    return docs.select("doc_id", "text").join(redrawn, "doc_id", "left").select(
        "doc_id", replace("text", "draws").alias("r")).select("doc_id", "r.text", F.col("r.n").alias("n_replaced"))


def private_documents(spark: SparkSession, data_dir: str, key: bytes = b"corpus") -> DataFrame:
    """All documents with their personal data replaced; give a secret ``key`` where originals must stay unknown."""
    return pseudonymize(read_table(spark, data_dir, "documents"), key)
