"""Counting hashes over a whole corpus without a shuffled row for each of them.

A task sorts its hashes and cuts them into parts by their leading bits.  Each
part travels as one row of packed numbers, so a hash costs a few bytes, and all
copies of a hash meet in the same part.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PER_PART = 1_000_000


def part_bits(texts: DataFrame, text: str = "text") -> int:
    """Leading bits that keep a part to about ``PER_PART`` hashes, one hash for each word."""
    size = texts.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return int(np.clip(np.ceil(np.log2(max(1, size / 6 / PER_PART))), 5, 24))


def part_edges(ordered: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The parts present in sorted hashes, and where each begins (with the array's end)."""
    part = (ordered >> np.uint64(64 - bits)).astype(np.int64)
    begin = np.flatnonzero(np.append(True, part[1:] != part[:-1])[:len(part)])
    return part[begin], np.append(begin, len(part))


def squeeze(hashes: np.ndarray, bits: int, width: int) -> bytes:
    """The ``width`` bytes that follow each hash's leading ``bits``."""
    rest = (hashes << np.uint64(bits)) >> np.uint64(64 - 8 * width)
    return rest.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unsqueeze(data: bytes, width: int) -> np.ndarray:
    """The numbers that ``squeeze`` packed, without the leading bits."""
    packed = np.frombuffer(data, dtype=np.uint8).reshape(-1, width)
    out = np.zeros((len(packed), 8), dtype=np.uint8)
    out[:, :width] = packed
    return out.view("<u8").ravel()
