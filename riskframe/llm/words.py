"""Vectorised word hashing over Arrow text columns.

Several operators look at every word of every text.  They work on 64-bit word
hashes held in numpy arrays, so that no Python object is made per word.  Words
are runs of characters other than space and the controls 9 to 13; A-Z count as
a-z.  Every function covers whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)
_WINDOW = 1 << 16
SLICE_BYTES = 1 << 18  # hashing takes many times these bytes, in every worker

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

# ASCII bytes other than letters and digits: splitting there drops punctuation too.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

# A fixed random 64-bit value per byte; upper and lower case share one.
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] = LOWER[97:123]
LONG = 256  # bytes; different spans of about a thousand can be made to share a polynomial sum


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


UP, _DOWN = _powers(_BASE, _WINDOW), _powers(_INVERSE, _WINDOW)
_WINDOW_UP, _WINDOW_DOWN = (np.uint64(pow(b, _WINDOW, 2**64)) for b in (_BASE, _INVERSE))


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise hashes so that every bit depends on all input bits (splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and each text's start (one more at the end).

    Null texts count as empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(raw: np.ndarray, starts: np.ndarray,
               separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the index of the text holding it."""
    if not len(raw):
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty, empty
    inside = ~separators[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = starts[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(raw))]
    first[cuts] = inside[cuts]  # a word ends with its text
    last[cuts - 1] = inside[cuts - 1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return begin, end, np.searchsorted(starts, begin, side="right") - 1


def span_hashes(raw: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span: differences of a running polynomial sum, moved to position 0.

    Long spans have a cryptographic hash of their own.
    """
    n = len(raw)
    sums = np.zeros(n + 1, dtype=np.uint64)
    scale, total = np.uint64(1), np.uint64(0)
    down_scale = np.ones(n // _WINDOW + 2, dtype=np.uint64)
    with np.errstate(over="ignore"):
        for k, at in enumerate(range(0, n, _WINDOW)):
            part = BYTE_VALUES[raw[at:at + _WINDOW]]
            part *= UP[:len(part)] * scale
            np.cumsum(part, out=part)
            part += total
            sums[at + 1:at + 1 + len(part)] = part
            total = part[-1]
            scale = scale * _WINDOW_UP
            down_scale[k + 1] = down_scale[k] * _WINDOW_DOWN
        value = sums[end] - sums[begin]
        value *= _DOWN[begin % _WINDOW] * down_scale[begin // _WINDOW]
        value = mix(value)
    for i in np.flatnonzero(end - begin >= LONG).tolist():
        value[i] = int.from_bytes(blake2b(LOWER[raw[begin[i]:end[i]]], digest_size=8).digest(), "little")
    return value


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and the index of the text holding it.

    Whole texts are hashed about ``SLICE_BYTES`` at a time, as hashing takes many times their size.
    """
    raw, starts = text_bytes(texts)
    edges = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(raw), SLICE_BYTES)), len(starts) - 1))
    hashes, owners = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    for first, last in zip(edges[:-1].tolist(), edges[1:].tolist()):
        part = raw[starts[first]:starts[last]]
        begin, end, owner = word_spans(part, starts[first:last + 1] - starts[first])
        hashes.append(span_hashes(part, begin, end))
        owners.append(owner + first)
    return np.concatenate(hashes), np.concatenate(owners)


def _merged(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.Table.from_batches(batches).combine_chunks().to_batches()[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows in slices of up to ``max_bytes`` of text (or one longer text) and 65,536 rows,
    however many rows Arrow's batches hold."""
    waiting: list[pa.RecordBatch] = []
    total = rows = 0
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
        begin = 0
        for i, size in enumerate(sizes):
            if rows and (total + size > max_bytes or rows == 65536):
                if i > begin:
                    waiting.append(batch.slice(begin, i - begin))
                yield _merged(waiting)
                waiting, total, rows, begin = [], 0, 0, i
            total += size
            rows += 1
        if len(sizes) > begin:
            waiting.append(batch.slice(begin))
    if waiting:
        yield _merged(waiting)
