"""Write web pages to Zstandard-compressed WARC archives and read them back.

An archive starts with a skippable frame that holds the compression
dictionary; every record follows as a frame of its own, so that one record can
be read without the others.  Pages with equal payloads are stored once: the
page with the largest id has the ``response``, the others are ``revisit``
records that refer to it and keep only the HTTP headers.

Spark itself writes and reads the files, so archives can lie in any file
system that Spark reaches.  Its text writer puts a separator after each row;
the separator used here is an empty skippable frame, which readers pass over.

Null payloads count as empty.  Records with wrong lengths, headers or digests
stop the reader.
"""

from __future__ import annotations

import struct
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from uuid import UUID

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.workspace import read_table, run_dir

DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_FRAME = "P*M\x18\x00\x00\x00\x00"
ARCHIVE_BYTES = 64 << 20
# The dictionary is trained on the starts of this many pages at most.
SAMPLE_PAGES, SAMPLE_CHARACTERS = 400, 8_000
DICTIONARY_BYTES = 32 << 10
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK = 1 << 15


def payload_digest(payload: bytes) -> str:
    """SHA-1 of a payload in base32, as WARC headers give it."""
    return b32encode(sha1(payload).digest()).decode()


def _lines(fields: dict[str, object]) -> bytes:
    clean = {k: "".join(c if c.isprintable() else f"%{ord(c):02X}" for c in str(v)) for k, v in fields.items() if v is not None}
    return "".join(f"{k}: {v}\r\n" for k, v in clean.items()).encode() + b"\r\n"


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One uncompressed WARC record: a revisit of page ``refers_to`` if that is given, else a response."""
    http = b"HTTP/1.1 200 OK\r\n" + _lines({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if refers_to is not None else http + payload
    return b"WARC/1.1\r\n" + _lines({
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_record_id(page_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": None if refers_to is None else SAME_PAYLOAD,
        "WARC-Refers-To": None if refers_to is None else f"<{_record_id(refers_to)}>",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }) + block + b"\r\n\r\n"


def _record_id(page_id: int) -> str:
    return UUID(int=page_id % (1 << 64)).urn


def _page_id(record_id: str) -> int:
    number = UUID(record_id.strip("<>")).int
    return number - (1 << 64) if number >> 63 else number


def _fields(head: bytes) -> dict[str, str]:
    return {k.lower(): v for k, _, v in (line.partition(": ") for line in head.decode().split("\r\n")[1:])}


def parse(data: bytes) -> dict[str, object]:
    """Check one uncompressed record and return its content; ``payload`` is null for a revisit."""
    head, _, rest = data.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/1.1\r\n"):
        raise ValueError(f"not a WARC record: {head[:40]!r}")
    fields = _fields(head)
    if len(rest) != int(fields["content-length"]) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError(f"{fields['warc-record-id']}: content length {fields['content-length']}, found {len(rest) - 4}")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    length, digest = int(_fields(http)["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
    refers_to = fields.get("warc-refers-to")
    if refers_to is None and (len(payload) != length or payload_digest(payload) != digest):
        raise ValueError(f"{fields['warc-record-id']}: the payload does not match its length or digest")
    return {"page_id": _page_id(fields["warc-record-id"]), "url": fields.get("warc-target-uri"), "payload_bytes": length,
            "payload_digest": digest, "record_type": fields["warc-type"], "refers_to": refers_to and _page_id(refers_to),
            "payload": payload if refers_to is None else None}


def read_frames(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, one frame at a time, with the dictionary of its first frame."""
    magic, size = struct.unpack_from("<II", archive)
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not start with a dictionary")
    content = archive[8 : 8 + size]
    reader = zstandard.ZstdDecompressor(**({"dict_data": zstandard.ZstdCompressionDict(content)} if content else {}))
    view, at = memoryview(archive), 8 + size
    while at < len(archive):
        magic, size = struct.unpack_from("<II", archive, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            at += 8 + size
            continue
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if at >= len(archive):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(view[at : at + _CHUNK]))
            at = min(at + _CHUNK, len(archive)) - len(frame.unused_data)
        yield b"".join(parts)


def train_dictionary(pages: DataFrame) -> bytes:
    """A compression dictionary from the starts of some pages; empty where they are too few to train one."""
    starts = pages.where("html is not null").select(F.xxhash64("page_id").alias("lot"), "page_id", F.substring("html", 1, SAMPLE_CHARACTERS).alias("start"))
    # A share of about four times the sample is picked by hash before the sort, so that no task sends its own full sample.
    share = max(1, pages.count() // (4 * SAMPLE_PAGES))
    chosen = starts.where(F.pmod("lot", F.lit(share)) == 0).orderBy("lot", "page_id").limit(SAMPLE_PAGES)
    samples = [r.start.encode("utf-8", "replace") for r in chosen.collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, folder: str, shared_from: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as archives under ``folder``.

    Payloads of ``shared_from`` bytes or more are stored once however many pages have them.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes"))
    shared = keyed.where(F.col("bytes") >= shared_from).groupBy("digest").agg(
        F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = keyed.select("page_id", "digest").join(shared, "digest").where("page_id != first").select(
        "page_id", F.col("first").alias("refers_to"))
    archives = 1 + (keyed.agg(F.sum("bytes")).first()[0] or 0) // ARCHIVE_BYTES
    dictionary = train_dictionary(pages)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = zstandard.ZstdCompressor(**({"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}))
        frames = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]
        for batch in batches:
            for row in zip(*(batch.column(k) for k in ("page_id", "url", "html", "refers_to")), strict=True):
                page_id, url, html, refers_to = (x.as_py() for x in row)
                frames.append(writer.compress(record(page_id, url, (html or "").encode("utf-8", "replace"), refers_to, date)))
                if len(frames) >= 500:
                    yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])
                    frames = []
        yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])

    # Both sides are dealt to the archives before the join, so the pages are shuffled once.
    dealt = lambda side: side.repartition(archives, "page_id")
    rows = dealt(pages.select("page_id", "url", "html")).join(dealt(revisits).hint("shuffle_hash"), "page_id", "left").coalesce(archives)
    frames = rows.mapInArrow(compress, "frame binary").select(F.col("frame").cast("string"))
    frames.write.option("lineSep", EMPTY_FRAME).option("compression", "none").text(folder)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the archives under ``folder``; without ``payloads`` the payload column is null."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for frame in read_frames(content.as_py()):
                    rows.append(parse(frame) | ({} if payloads else {"payload": None}))
                    if len(rows) >= 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(unpack, "page_id long, url string, payload_bytes long, payload_digest string, record_type string,"
                                    " refers_to long, payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the table ``pages``, and list the records as they are read back."""
    folder = f"{run_dir(spark, 'archives')}/warc"
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder, payloads=False).drop("url", "payload")
