"""Archives: the exact round trip of odd pages, revisits against a plain grouping, and damaged files."""

from __future__ import annotations

import random
import struct
from base64 import b32encode
from glob import glob
from hashlib import sha1

import pytest
import zstandard

from lodestar.llm import warc as W

COLUMNS = "page_id long, url string, html string, payload string"


def pages():
    draw = random.Random(3)
    body = lambda n: "<p>" + " ".join(draw.choices(["river", "stone", "ßé", "中文", "\r\n\r\n", "WARC/1.1"], k=n)) + "</p>"
    rows = [(i, f"http://example.com/{i}", body(draw.randint(1, 400)), "x") for i in range(120)]
    rows += [(200 + i, None, rows[3][2], None) for i in range(40)]
    rows += [(300, "u", None, "x"), (301, "line\r\nbreak", "", "x"), (-5, "http://a", "", "x"), (302, "u", "z" * 2_000_000, "x")]
    return rows


@pytest.mark.parametrize("shared_from", [0, 1])
def test_round_trip(spark, scratch_dir, shared_from, monkeypatch):
    monkeypatch.setattr(W, "ARCHIVE_BYTES", 500_000)
    rows = pages()
    W.write_archives(spark.createDataFrame(rows, COLUMNS), f"{scratch_dir}/w", shared_from)
    found = {r.page_id: r for r in W.read_archives(spark, f"{scratch_dir}/w").collect()}
    assert len(found) == len(rows)
    first = {}
    for i, _, html, _ in rows:
        first[html or ""] = max(i, first.get(html or "", i))
    for i, _, html, _ in rows:
        data, r = (html or "").encode(), found[i]
        response = first[html or ""] == i or len(data) < shared_from
        assert (r.payload_bytes, r.payload_digest) == (len(data), b32encode(sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if response else ("revisit", first[html or ""]))
        assert r.payload is None if not response else bytes(r.payload) == data


def test_damage_is_found(spark, scratch_dir):
    W.write_archives(spark.createDataFrame(pages()[:5], COLUMNS), f"{scratch_dir}/w")
    with open(glob(f"{scratch_dir}/w/part-*")[0], "rb") as file:
        archive = file.read()
    assert len(list(W.read_frames(archive))) == 5
    with pytest.raises(ValueError, match="dictionary"):
        list(W.read_frames(archive[8:]))
    with pytest.raises((ValueError, struct.error, zstandard.ZstdError)):
        list(W.read_frames(archive[: len(archive) - 60]))
    data = W.record(1, "u", b"abc", None, "d")
    with pytest.raises(ValueError, match="digest"):
        W.parse(data.replace(b"abc", b"abd"))
    with pytest.raises(ValueError, match="length"):
        W.parse(data + b"x")


def test_empty_table(spark, scratch_dir):
    W.write_archives(spark.createDataFrame([], COLUMNS), f"{scratch_dir}/w")
    assert W.read_archives(spark, f"{scratch_dir}/w").collect() == []
