"""Surrogates keep kind, form, gender and script, and stay distinct and consistent over all documents."""

from __future__ import annotations

import re

from lodestar.llm import surrogates as S

KEY = b"test"
# All persons, numbers and addresses are made up for the test.
TEXTS = [
    None, "", "nothing private, 3.14 and 12345", "x" * 30_000 + " a.b@mail.example.com",
    "Mail Jo.Doe@mail.example.com or call +1 (555) 010-9999 from 10.20.30.40.",
    "Again jo.doe@mail.example.com, +1 (555)010 9999; card 4539 1488 0343 6467 or 4539148803436467.",
    "Mrs. Anna Schmidt met Mr Schmidt and Dr. LEE. Госпожа Иванова spoke.",
]


def run(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, draws string").repartition(3)
    rows = S.pseudonymize(docs, KEY).collect()
    assert len(rows) == len(texts)
    return {r.doc_id: (r.text, r.n_replaced) for r in rows}


def test_form_and_coreference(spark):
    out = run(spark, TEXTS)
    assert [out[i] for i in range(3)] == [(t, 0) for t in TEXTS[:3]]
    first, again, names = out[4][0], out[5][0], out[6][0]
    shape = r"Mail ([a-z]{2}\.[a-z]{3}@[a-z]{4}\.[a-z]{7}\.com) or call \+1 \((\d{3})\) (\d{3})-(\d{4}) from ([\d.]+)\."
    mail, *phone, ip = re.fullmatch(shape, first).groups()
    assert mail != "jo.doe@mail.example.com" and all(0 < int(x) < 255 for x in ip.split(".")) and ip != "10.20.30.40"
    assert again.startswith(f"Again {mail}, +1 ({phone[0]}){phone[1]} {phone[2]}; card 4")
    spaced, plain = re.search(r"card ([\d ]+) or (\d+)\.", again).groups()
    assert spaced.replace(" ", "") == plain != "4539148803436467" and S._valid_card(plain)
    given, one, two, lee, ivanova = re.fullmatch(
        r"Mrs\. (\w+na) (\w+) met Mr (\w+) and Dr\. ([A-Z]+)\. Госпожа ([А-Я][а-я]+) spoke\.", names).groups()
    assert one == two != "Schmidt" and lee != "LEE" and given != "Anna" and ivanova != "Иванова"


def test_further_mentions_of_a_person(spark):
    # Made up for the test.
    out = run(spark, ["Mr John Smith came. Later Smith left; John Smith and SMITH (smith@mail.example.com) are one.",
                      "Dr Maria Rossi spoke.", "Frau Maria Rossi spoke, then Dr Maria Rossi.", "Mr White is here. White walls are white, said White."])
    given, family, again, whole, loud = re.fullmatch(
        r"Mr (\w+) (\w+) came\. Later (\w+) left; (\w+ \w+) and (\w+) \([a-z]{5}@[a-z.]+\) are one\.", out[0][0]).groups()
    assert (again, whole, loud) == (family, f"{given} {family}", family.upper()) and {given, family}.isdisjoint({"John", "Smith"})
    maria = re.fullmatch(r"Dr (\w+na \w+) spoke\.", out[1][0])[1]
    assert out[2][0] == f"Frau {maria} spoke, then Dr {maria}."
    white = out[3][0].split()[1]
    assert white != "White" and out[3][0] == f"Mr {white} is here. White walls are white, said {white}."


def test_international_phone_numbers():
    # Made up for the test.
    for number, country in (("+44 20 7946 0958", "+44 "), ("+33 1 23 45 67 89", "+33 "), ("+49 30 12345678", "+49 "), ("+34 612 345 678", "+34 "),
                            ("+49 (0)30 123456", "+49 ("), ("+1 555 010 9999", "+1 "), ("+352 27 12 34", "+352 ")):
        new, n = S.replaced(f"Call {number}, please", KEY, {})
        assert n == 1 and new != f"Call {number}, please" and new.startswith(f"Call {country}")
        assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"Call {number}, please")


def test_many_values_stay_distinct(spark):
    # More names than two syllables can tell apart, so that many have to draw again.
    letters = "abcdefghij"
    names = [f"{a.upper()}{b}{c}{d}" for a in letters for b in letters for c in letters for d in letters[:3]]
    out = run(spark, [f"Mr {n}" for n in names] + [f"Frau {n}" for n in names[:50]])
    made = [out[i][0].split()[1] for i in range(len(names))]
    assert len(set(made)) == len(names) and not set(made) & set(names)
    assert [out[len(names) + i][0] for i in range(50)] == [f"Frau {m}" for m in made[:50]]


def test_empty_table(spark):
    assert run(spark, []) == {}
