"""Byte-level BPE encoding and decoding.

The vocabulary's split pattern cuts texts, and every match is encoded on its own.
So texts can be cut into words first.  Words repeat a lot: each task gives the
tokenizer only the pieces it has not met yet and gathers all ids from a table.  The vocabulary
writes bytes as printable characters; decoding maps them back to bytes, so
characters split over several tokens come out whole.

Null texts count as empty and null id lists stay null.  Strings that name
special tokens are ordinary text.  No text is shortened.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer, pre_tokenizers

_SPACE = r" \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # Unicode white space

# Cuts a text only where the vocabulary's split pattern always cuts it: around
# words with one leading space, and before the last character of white space.
PIECES = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

KNOWN_PIECES = 100_000  # a task starts a new table beyond this many pieces
SLICE_CHARS = 100_000


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file's JSON text; by default byte_bpe_50k.json in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def ragged(begin: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions begin[i], begin[i]+1, ... (counts[i] of them) for every i, in one array."""
    before = np.cumsum(counts) - counts
    return np.repeat(begin - before, counts) + np.arange(counts.sum())


class PieceTable:
    """Token ids and offsets in characters of every piece one task has met."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = self.starts = np.zeros(0, dtype=np.int32)
        self.begin = self.counts = self.chars = np.zeros(0, dtype=np.int64)

    def numbers(self, pieces: list[str]) -> np.ndarray:
        """The table's row of every piece; new pieces are encoded and added."""
        if len(self.known) > KNOWN_PIECES:
            self.clear()
        if new := list(set(pieces).difference(self.known)):
            encoding = self.tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
            counts = np.bincount(np.array(encoding.word_ids, dtype=np.int64), minlength=len(new))
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.begin = np.append(self.begin, len(self.ids) + np.cumsum(counts) - counts)
            self.counts = np.append(self.counts, counts)
            self.chars = np.append(self.chars, np.fromiter(map(len, new), np.int64, len(new)))
            self.ids = np.append(self.ids, np.array(encoding.ids, dtype=np.int32))
            self.starts = np.append(self.starts, np.array([a for a, _ in encoding.offsets], dtype=np.int32))
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))


def _slices(texts: pa.Array) -> Iterator[list[str]]:
    out, chars = [], 0
    for text in texts:
        out.append(text.as_py() or "")
        chars += len(out[-1])
        if chars > SLICE_CHARS:
            yield out
            out, chars = [], 0
    if out:
        yield out


def _lists(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))


def _encoded(table: PieceTable, batch: pa.Array) -> pa.Array:
    done = []
    for texts in _slices(batch):
        pieces: list[str] = []
        ends = [0]
        for text in texts:
            pieces += PIECES.findall(text)
            ends.append(len(pieces))
        rows = table.numbers(pieces)
        counts, chars = table.counts[rows], table.chars[rows]
        at = np.cumsum(chars) - chars
        at -= np.repeat(np.append(at, 0)[ends[:-1]], np.diff(ends))
        tokens = ragged(table.begin[rows], counts)
        offsets = np.append(0, np.cumsum(counts))[ends]
        starts = table.starts[tokens] + np.repeat(at, counts)
        done.append(pa.StructArray.from_arrays(
            [_lists(offsets, table.ids[tokens]), _lists(offsets, starts)], ["ids", "starts"]))
    empty = _lists(np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.int64))
    return pa.concat_arrays(done) if done else pa.StructArray.from_arrays([empty, empty], ["ids", "starts"])


def encoder(vocabulary: str) -> Callable[..., Column]:
    """A column function: text -> struct(ids, starts).

    ``starts`` gives the character of the text in which each token begins;
    tokens inside one character share its position.
    """
    @arrow_udf("struct<ids: array<int>, starts: array<int>>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = PieceTable(vocabulary)
        for batch in batches:
            yield _encoded(table, batch)

    return encode


def token_bytes(vocabulary: str) -> list[bytes]:
    """The bytes of every token id."""
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    parsed = json.loads(vocabulary)
    special = {t["id"] for t in parsed["added_tokens"] if t["special"]}
    pieces = {i: t.encode() if i in special else bytes(byte_of[c] for c in t)
              for t, i in parsed["model"]["vocab"].items()}
    pieces |= {t["id"]: t["content"].encode() for t in parsed["added_tokens"]}
    return [pieces.get(i, b"") for i in range(max(pieces) + 1)]


def _decoding(vocabulary: str) -> Callable[[pa.Array], pa.Array]:
    pieces = token_bytes(vocabulary)
    data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    sizes = np.array([len(p) for p in pieces], dtype=np.int64)
    begin = np.cumsum(sizes) - sizes

    def decode(ids: pa.Array) -> pa.Array:
        lists = ids.fill_null([])
        tokens = lists.flatten().to_numpy(zero_copy_only=False)
        if len(tokens) and (tokens.min() < 0 or tokens.max() >= len(sizes)):
            raise ValueError("token id outside the vocabulary")
        lengths = sizes[tokens]
        text = data[ragged(begin[tokens], lengths)]
        per_row = lists.value_lengths().to_numpy(zero_copy_only=False)
        ends = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(per_row))]
        valid = pa.array(np.asarray(ids.is_valid())).buffers()[1]
        return pa.Array.from_buffers(pa.binary(), len(ids), [valid, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(text)])

    return decode


def decoder(vocabulary: str) -> Callable[..., Column]:
    """A column function: token ids -> the exact bytes they stand for.

    A whole encoding gives back its text's UTF-8 bytes.  A cut one may begin or
    end within a character; its bytes are kept as they are.  An id outside the
    vocabulary is an error.
    """
    return arrow_udf(_decoding(vocabulary), "binary")


def round_trips(vocabulary: str) -> Callable[..., Column]:
    """A column function: text -> struct(ids, same), where ``same`` tells whether the ids decode to the text.

    Each task encodes and decodes in one Python worker.
    """
    decode = _decoding(vocabulary)

    @arrow_udf("struct<ids: array<int>, same: boolean>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = PieceTable(vocabulary)
        for batch in batches:
            ids = _encoded(table, batch).field("ids")
            same = pc.equal(decode(ids), pc.fill_null(batch, "").cast(pa.binary()))
            yield pa.StructArray.from_arrays([ids, same], ["ids", "same"])

    return encode
