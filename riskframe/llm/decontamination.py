"""Benchmark decontamination by question templates.

Numbers, names and units become typed placeholders, so a question asked again
with other values keeps its template.  Windows of template words are joined by
hash.  Passages copied word for word count as they are.  In others the values
behind the placeholders are compared: over one passage, each benchmark value
must always stand for the same document value and the other way round.  Passages
that fail are coincidences.  A template made mostly of placeholders fits too much,
unless it is arithmetic: then the signs between the values must be the same too.

A document matches an item when windows in step cover ``MIN_WORDS`` words, or
the whole item if that is shorter.  Items under ``SHORTEST`` words must stand in
the document with the same text, punctuation between the words included; a single
word must be a sentence of its own.  In scripts written without spaces every
character is a word.  Null and empty texts match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.words import PUNCTUATION, SPACE, UP, mix, slices, span_hashes, text_bytes, word_spans

WINDOW = 8
SHORTEST = 5
MIN_WORDS = 13
MIN_SIGNS = 2  # arithmetic signs in a window of placeholders
FILTER_BITS = 22

SIGNS = np.zeros(256, dtype=np.uint64)  # arithmetic; "-" and "/" count after a space only, as dates and addresses hold them too
SIGNS[list(b"+*=^-/")] = [11, 12, 13, 14, 15, 16]

UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams pound pounds ounce ounces ton tons ml l liter "
         "liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
         "percent dollar dollars euro euros cent cents degree degrees mph kph hz watt watts volt volts joule joules").split()


def _hashes_of(words: list[str]) -> np.ndarray:
    ends = np.cumsum([len(w) for w in words])
    return np.sort(span_hashes(np.frombuffer("".join(words).encode(), dtype=np.uint8), ends - [len(w) for w in words], ends))


def _within(code: np.ndarray, *ranges: tuple[int, int]) -> np.ndarray:
    found = np.zeros(len(code), dtype=bool)
    for low, high in ranges:
        found |= (code >= low) & (code <= high)
    return found


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes with plain punctuation, and every word's start, end and text."""
    raw, starts = text_bytes(texts)
    at = np.flatnonzero(raw[:-2] >= 0xE0)
    lead = raw[at].astype(np.int32)
    code = (lead & 15) << 12 | (raw[at + 1].astype(np.int32) & 63) << 6 | raw[at + 2] & 63
    wide = lead >= 0xF0
    mark = ~wide & _within(code, (0x2000, 0x206F), (0x3000, 0x3004), (0x3008, 0x301F), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20))
    if mark.any():
        raw = raw.copy()
        stop = np.isin(code[mark], [0x3002, 0xFF01, 0xFF0E, 0xFF1A, 0xFF1F])
        for i in range(3):
            raw[at[mark] + i] = np.where(stop, ord("."), ord(" "))
    begin, end, owner = word_spans(raw, starts, PUNCTUATION)
    # Thai, Lao, Burmese, Khmer, kana and Chinese characters; those of four bytes start with F0 A0 to F0 B3.
    single = ~mark & np.where(wide, (lead == 0xF0) & _within(raw[at + 1], (0xA0, 0xB3)), _within(
        code, (0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF)))
    if single.any():
        cuts = np.unique(np.concatenate([at[single], at[single] + 3 + wide[single]]))
        word = np.searchsorted(begin, cuts, side="right") - 1
        cuts = cuts[(cuts > begin[word]) & (cuts < end[word])]
        parts = np.sort(np.concatenate([begin, cuts]))
        owner = owner[np.searchsorted(begin, parts, side="right") - 1]
        begin, end = parts, np.sort(np.concatenate([end, cuts]))
    return raw, begin, end, owner


def _templates(texts: pa.Array):
    """For every word: its text, its template word, its own hash, the sign before it, and whether it is a sentence of its own.

    Also a function for the hashes of the text from each word to the one ``n - 1`` words on.
    """
    raw, begin, end, owner = _words(texts)
    folded = raw.copy()
    accented = 1 + np.flatnonzero((raw[:-1] == 0xC3) & (raw[1:] < 0x9F))
    folded[accented] |= 0x20  # accented capitals of Western European languages
    folded[SPACE[folded]] = ord(" ")
    word = span_hashes(folded, begin, end)
    digits = np.append(0, np.cumsum((raw >= 48) & (raw <= 57)))
    stops = np.append(0, np.cumsum(np.isin(raw, np.frombuffer(b".!?:\n", dtype=np.uint8))))
    number = digits[end] > digits[begin]
    capital = np.zeros(len(begin), dtype=bool)
    inner = np.ones(len(begin), dtype=bool)  # not the first word of a sentence
    if len(begin):
        second = raw[np.minimum(begin + 1, len(raw) - 1)]
        # Words all in capitals are shouted, not names.
        capital = (raw[begin] >= 65) & (raw[begin] <= 90) & (end - begin > 1) & ((second >= 97) | (second > 127))
        inner[0] = False
        inner[1:] = (owner[1:] == owner[:-1]) & (stops[begin[1:]] == stops[end[:-1]])
    unit = np.isin(word, _hashes_of(UNITS))
    unit[1:] &= number[:-1] & (owner[1:] == owner[:-1])
    unit[:1] = False
    template = np.where(number, np.uint64(1), np.where(unit, np.uint64(2), np.where(capital & inner, np.uint64(3), word)))
    sign = np.zeros(len(begin), dtype=np.uint64)
    at = np.flatnonzero(SIGNS[raw])
    at = at[(SIGNS[raw[at]] < 15) | SPACE[raw[at - 1]]]
    after = np.searchsorted(begin, at)
    sign[after[after < len(begin)]] = SIGNS[raw[at[after < len(begin)]]]
    return owner, template, word, sign, ~inner & ~np.append(inner[1:], False), lambda n: span_hashes(folded, begin[:len(begin) - n + 1], end[n - 1:])


def _windows(key: str, lengths: list[int], wanted: np.ndarray | None = None):
    """Template windows of every text, with the values in their slots.

    ``wanted`` are filter positions; windows elsewhere cannot match and are left out early.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift = np.uint64(64 - FILTER_BITS)
        maybe = np.zeros(1 << FILTER_BITS, dtype=bool)
        if wanted is not None:
            maybe[wanted] = True
        for batch in slices(batches):
            owner, template, word, sign, alone, text_from = _templates(batch.column("text"))
            first = np.searchsorted(owner, owner)
            size = np.bincount(owner, minlength=batch.num_rows)
            # An item's first word may be a name within the document's sentence.
            opening = (first == np.arange(len(owner))) & (template > 3)
            named = np.where(opening, np.uint64(3), template)
            signs = np.append(0, np.cumsum(sign > 0))
            forms = [(True, word, template < 4, True, False)]
            for words, starts in ((template, True), (named, opening))[:1 + (wanted is None)]:
                forms += [(False, words, words < 4, starts, False), (False, words, words < 4, starts, True)]
            for length in lengths:
                n = len(owner) - length + 1
                if n <= 0:
                    continue
                keep = owner[:n] == owner[length - 1:]
                if wanted is None:
                    keep &= (size[owner[:n]] == length) | (length == WINDOW)
                # Copies are found by their actual words, others by their template, with its signs if it is mostly placeholders.
                for copied, words, slot, starts, signed in forms if length >= SHORTEST else forms[:1]:
                    able = keep & (starts if starts is True else starts[:n])
                    if not copied:
                        slots = np.append(0, np.cumsum(slot))
                        filled = slots[length:] - slots[:n]
                        able &= (filled > 0) & ((2 * filled > length) == signed)
                    if signed:
                        able &= signs[length:] - signs[1:n + 1] >= MIN_SIGNS
                        if not able.any():
                            continue
                    if length < SHORTEST:
                        total = text_from(length)
                        able = able & alone if length == 1 else able
                    else:
                        total = np.full(n, length, dtype=np.uint64)
                        for i in range(length):
                            total += (words[i:n + i] + sign[i:n + i] * UP[WINDOW] if signed and i else words[i:n + i]) * UP[i + 1]
                        total = mix(total)
                    at = np.flatnonzero(able & maybe[total >> shift] if wanted is not None else able)
                    values = [word[i:i + length][slot[i:i + length]].view(np.int64) for i in at]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(key).take(pa.array(owner[at])), pa.array(at - first[at]), pa.array(total[at].view(np.int64)),
                         pa.array(np.full(len(at), length, dtype=np.int32)), pa.array(size[owner[at]]),
                         pa.array(np.full(len(at), copied)), pa.array(values, pa.list_(pa.int64()))],
                        [key, "at", "window", "length", "words", "copied", "slots"])

    return windows


def _words_under(windows: Column) -> Column:
    """How many words an array of windows, each (at, length), covers."""
    return F.aggregate(
        F.array_sort(windows), F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("end")),
        lambda s, w: F.struct((s["total"] + w["at"] + w["length"] - F.greatest(w["at"], s["end"])).alias("total"),
                              (w["at"] + w["length"]).alias("end")),
        lambda s: s["total"])


def contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 item_id: str = "item_id") -> DataFrame:
    """(doc_id, item_id, matched_words, changed_slots) for every document that holds a benchmark item."""
    schema = "{} long, at long, window long, length int, words long, copied boolean, slots array<bigint>"
    items = benchmark.select(F.col(item_id).cast("long").alias("item_id"), F.col(text).alias("text")).where("item_id is not null")
    lengths = list(range(1, WINDOW + 1))
    asked = items.mapInArrow(_windows("item_id", lengths), schema.format("item_id")).dropDuplicates(["item_id", "at", "length", "window"])
    # At most 2**FILTER_BITS positions, however large the benchmark is.
    wanted = asked.select(F.shiftrightunsigned("window", 64 - FILTER_BITS).alias("position"), "length").distinct().toPandas()
    used = sorted(set(wanted["length"].tolist()))
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    held = texts.mapInArrow(_windows("doc_id", used, wanted["position"].to_numpy(dtype=np.int64)), schema.format("doc_id"))
    pairs = held.select("doc_id", "at", "window", "length", F.col("slots").alias("doc_slots")).join(
        asked.select("item_id", F.col("at").alias("item_at"), "window", "length", "words", "copied", "slots"), ["window", "length"])
    passage = ["doc_id", "item_id", "step"]
    pairs = pairs.withColumn("step", F.col("at") - F.col("item_at"))
    window = F.struct(F.col("item_at").alias("at"), "length")
    covered = pairs.groupBy(*passage).agg(
        _words_under(F.collect_set(window)).alias("matched"),
        _words_under(F.collect_set(F.when(F.col("copied"), window))).alias("copied"),
        F.least(F.lit(MIN_WORDS), F.max("words")).alias("needed"))
    held_slots = F.when(F.col("copied"), F.col("slots")).otherwise(F.col("doc_slots"))
    values = (pairs.select(*passage, F.explode(F.arrays_zip("slots", held_slots.alias("doc_slots"))).alias("v"))
              .select(*passage, F.col("v.slots").alias("asked"), F.col("v.doc_slots").alias("held")).distinct())
    consistent = values.groupBy(*passage).agg(
        F.count("*").alias("n"), F.countDistinct("asked").alias("n_asked"), F.countDistinct("held").alias("n_held"),
        F.count_if(F.col("asked") != F.col("held")).alias("changed"))
    return (covered.where("matched >= needed")
            .join(consistent, passage, "left")
            .where("copied >= needed or n is null or (n = n_asked and n = n_held)")
            .groupBy("doc_id", "item_id")
            .agg(F.max("matched").alias("matched_words"), F.min(F.coalesce("changed", F.lit(0))).alias("changed_slots")))
