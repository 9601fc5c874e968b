"""Byte-level BPE encoding and decoding through a generated sentencepiece model.

A rank file (one ``base64(bytes) rank`` pair per line) holds everything a
byte-level BPE tokenizer needs.  :func:`serialize_model` writes it as a
sentencepiece BPE model: every token becomes a piece in which each byte stands
as one printable character, its score is the negative rank, so that the lowest
rank merges first, and normalisation is the identity.  Texts are cut into
pre-tokens by the split pattern, each pre-token is encoded by the model, and
ids decode to bytes through the inverse mapping.

Null texts count as empty; an empty text has no ids and decodes to no bytes.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.workspace import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
# White space as the Unicode property of that name has it (Python's \s also holds the separators U+001C..U+001F).
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT_PATTERN = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
# Words with their leading blank, and white space: every border here is also a border of the split pattern.
WORD_PATTERN = rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
# Words whose ids a task remembers; beyond it the memory is emptied, not the work skipped.
REMEMBERED_WORDS = 300_000
# Words of a text, and texts of a batch, that are encoded together.
WORDS_AT_ONCE = 10_000
TEXTS_AT_ONCE = 500


def byte_characters() -> list[str]:
    """One printable character for each byte: itself where printable, else the next free one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, in the order of their ranks, which must be 0, 1, 2, ..."""
    with open(path, "rb") as lines:
        pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in (x.split() for x in lines if x.strip()))
    if [rank for rank, _ in pairs] != list(range(len(pairs))):
        raise ValueError(f"{path}: ranks are not consecutive from 0")
    return [token for _, token in pairs]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: a length-delimited value, a varint or a 32-bit float."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def serialize_model(tokens: list[bytes]) -> bytes:
    """The sentencepiece BPE model of a byte-level vocabulary; ids are the ranks, the unknown piece comes last."""
    letters = byte_characters()
    pieces = [_field(1, "".join(letters[b] for b in token).encode()) + _field(2, float(-rank)) + _field(3, 1)
              for rank, token in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(4, len(pieces)) + _field(40, len(tokens))
    identity = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, trainer) + _field(3, identity)


class ByteEncoder:
    """Encodes texts with a serialized model; remembers the ids of words it has met."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.words = re.compile(WORD_PATTERN).finditer
        self.letters = dict(enumerate(byte_characters()))
        self.known: dict[str, bytes] = {}  # ids as 32-bit integers

    def _learn(self, words: set[str]) -> None:
        """Encode words that are not known yet, many in one call."""
        cut = [self.split(word) for word in words]
        parts = (part.encode().decode("latin-1").translate(self.letters) for parts in cut for part in parts)
        blocks = iter(lambda: list(islice(parts, WORDS_AT_ONCE)), [])
        ids = chain.from_iterable(self.pieces.encode(block, num_threads=1) for block in blocks)
        for word, own in zip(words, cut, strict=True):
            self.known[word] = np.fromiter(chain.from_iterable(islice(ids, len(own))), np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, found block by block, so that a long text takes little more memory than a short one."""
        found, ids = (m[0] for m in self.words(text)), []
        while words := list(islice(found, WORDS_AT_ONCE)):
            new = set(words).difference(self.known)
            if len(self.known) + len(new) > REMEMBERED_WORDS:
                self.known.clear()
                new = set(words)
            if new:
                self._learn(new)
            ids.append(b"".join(map(self.known.__getitem__, words)))
        return np.frombuffer(b"".join(ids), np.int32)


def encode_column(text: Column, tokens: list[bytes]) -> Column:
    """Token ids of a text column, as an array of integers."""
    model = serialize_model(tokens)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = ByteEncoder(model)
        for texts in (batch[at : at + TEXTS_AT_ONCE] for batch in batches for at in range(0, len(batch), TEXTS_AT_ONCE)):
            ids = [encoder.encode(x.as_py() or "") for x in texts]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([*ids, np.zeros(0, np.int32)]))

    return encode(text)


def decode_column(ids: Column, tokens: list[bytes]) -> Column:
    """Bytes of a column of token ids, by the inverse mapping of the vocabulary."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = pa.array(tokens, pa.binary())
        for rows in batches:
            rows = rows.fill_null([]) if rows.null_count else rows
            ends = np.cumsum([0, *rows.value_lengths().to_numpy(zero_copy_only=False)])
            found = pieces.take(rows.flatten())
            at = np.frombuffer(found.buffers()[1], np.int32)[: len(found) + 1] if len(found) else np.zeros(1, np.int32)
            yield pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(at[ends]), found.buffers()[2]])

    return decode(ids)


def text_digests(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Per document: token count, SHA-256 of its ids joined by blanks, SHA-256 of the bytes they decode to.

    ``rank_file`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    tokens = read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    docs = read_table(spark, data_dir, "documents")
    coded = docs.select("doc_id", encode_column(F.col("text"), tokens).alias("ids"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode_column(F.col("ids"), tokens), 256).alias("decoded_sha256"),
    )
