"""Language identification by unigram pieces, summed over all segmentations.

A fixed public byte-level vocabulary supplies the pieces.  Each language has its
own piece probabilities, learned by expectation-maximisation.  A word's
probability is the sum over every way to cut it into pieces, from a forward
pass; a text's is the product over its words.  Every byte is a piece, so no
word is left out.  Text without spaces is one long word and is summed whole; only
learning takes words over ``PART`` bytes in parts.

Null texts and texts without a letter get ``und`` with score 0.  Rows without a
language are never learned from; with nothing to learn from, all get ``und``.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from riskframe.llm.storage import stored
from riskframe.llm.words import BYTE_VALUES, PUNCTUATION, UP, mix, slices, span_hashes, text_bytes, word_spans

PART = 24  # bytes; products of probabilities of shorter words stay within double range
LONGEST = 36  # bytes of the longest piece used; no piece of the default vocabulary is longer
ROUNDS = 3

_SEPARATORS = PUNCTUATION.copy()
_SEPARATORS[48:58] = True  # digits say nothing of the language


class Model(NamedTuple):
    languages: list[str]
    keys: np.ndarray  # sorted hashes of the pieces
    chances: np.ndarray  # a row for each piece and a last one of zeros; a column for each language


def read_pieces(path: str | None = None) -> np.ndarray:
    """Sorted hashes of the vocabulary's pieces; by default byte_bpe_multi_50k.tiktoken in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        pieces = {base64.b64decode(line.split()[0]).strip() for line in file if line.strip()}
    pieces = [p for p in pieces | {bytes([b]) for b in range(256)} if 0 < len(p) <= LONGEST]
    ends = np.cumsum([len(p) for p in pieces])
    raw = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    return np.unique(span_hashes(raw, ends - [len(p) for p in pieces], ends))


def _word_parts(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words without ASCII punctuation and digits, long ones cut into parts: begin, end, text."""
    begin, end, owner = word_spans(raw, starts, _SEPARATORS)
    pieces = -(-(end - begin) // PART)
    if len(pieces) and pieces.max() > 1:
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin, end, owner = np.repeat(begin, pieces) + nth * PART, np.repeat(end, pieces), np.repeat(owner, pieces)
        end = np.minimum(end, begin + PART)
    return begin, end, owner


def forward(letters: np.ndarray, model: Model) -> tuple[list[np.ndarray], dict[tuple[int, int], np.ndarray]]:
    """For words of one length (a row of bytes each): the summed probability of every beginning of
    the word, and the piece at every (from, to), ``len(model.keys)`` where there is none."""
    n, length = letters.shape
    values, none = BYTE_VALUES[letters], len(model.keys)
    sums = [np.ones((n, len(model.languages)))] + [np.zeros((n, len(model.languages))) for _ in range(length)]
    pieces = {}
    for start in range(length):
        partial = np.zeros(n, dtype=np.uint64)
        for to in range(start + 1, min(length, start + LONGEST) + 1):
            partial = partial + values[:, to - 1] * UP[to - 1 - start]
            found = mix(partial)
            at = np.minimum(np.searchsorted(model.keys, found), none - 1)
            at = np.where(model.keys[at] == found, at, none)
            pieces[start, to] = at
            sums[to] += sums[start] * model.chances[at]
    return sums, pieces


def long_words(raw: np.ndarray, begin: np.ndarray, end: np.ndarray, model: Model) -> np.ndarray:
    """Log probability of each word in each language, for words of any length.

    All words go forward together, longest first, and sums are scaled up when they get small.
    """
    order = np.argsort(begin - end, kind="stable")
    begin, length = begin[order], (end - begin)[order]
    shape = len(order), len(model.languages)
    ahead = [np.ones(shape)] + [np.zeros(shape) for _ in range(LONGEST)]  # sums of the beginnings that end from here on
    scale, logs, none = np.zeros(shape), np.empty(shape), len(model.keys)
    for at in range(length[0] + 1):
        sums = ahead.pop(0)
        going = np.searchsorted(-length, -at)  # the words longer than this
        logs[going:len(sums)] = np.log(sums[going:]) + scale[going:len(sums)]
        sums, ahead = sums[:going], [later[:going] for later in ahead]
        if going and sums.min() < 1e-200:
            scale[:going] += np.log(sums)
            ahead = [later / sums for later in ahead]
            sums = np.ones_like(sums)
        ahead.append(np.zeros_like(sums))
        partial = np.zeros(going, dtype=np.uint64)
        for i in range(LONGEST):
            inside = np.searchsorted(-length, -(at + i))
            if not inside:
                break
            partial = partial[:inside] + BYTE_VALUES[raw[begin[:inside] + at + i]] * UP[i]
            found = mix(partial)
            piece = np.minimum(np.searchsorted(model.keys, found), none - 1)
            known = np.flatnonzero(model.keys[piece] == found)
            ahead[i][known] += sums[known] * model.chances[piece[known]]
    out = np.empty(shape)
    out[order] = logs
    return out


def _distinct_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """First the text and number of every word, then for each word length: numbers and letters."""
    raw, starts = text_bytes(texts)
    begin, end, owner = _word_parts(raw, starts)
    _, first, number = np.unique(span_hashes(raw, begin, end), return_index=True, return_inverse=True)
    yield owner, number, first
    lengths = (end - begin)[first]
    for length in np.unique(lengths):
        same = np.flatnonzero(lengths == length)
        yield same, raw[begin[first[same]][:, None] + np.arange(length)], same


def _expected_counts(model: Model):
    """Expected uses of each piece in each language's texts under ``model`` (the E step)."""

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(model.languages), len(model.keys) + 1))
        for batch in slices(batches):
            spoken = pc.index_in(batch.column("lang"), pa.array(model.languages)).to_numpy(zero_copy_only=False)
            words = _distinct_words(batch.column("text"))
            owner, number, first = next(words)
            uses = np.stack([np.bincount(number[spoken[owner] == i], minlength=len(first)) for i in range(len(totals))], axis=1)
            for same, letters, _ in words:
                sums, pieces = forward(letters, model)
                length = letters.shape[1]
                weight = uses[same] / np.maximum(sums[length], 1e-300)
                rest = [np.zeros_like(weight) for _ in range(length)] + [np.ones_like(weight)]
                for start, to in sorted(pieces, reverse=True):
                    at = pieces[start, to]
                    onward = model.chances[at] * rest[to]
                    rest[start] += onward
                    for i, total in enumerate(totals):
                        total += np.bincount(at, (weight * sums[start] * onward)[:, i], len(total))
        language, piece = np.nonzero(totals[:, :-1])
        yield pa.RecordBatch.from_pydict({"language": pa.array(language, pa.int32()), "piece": pa.array(piece, pa.int32()),
                                          "uses": totals[language, piece]})

    return expect


def train(docs: DataFrame, pieces: np.ndarray, max_docs: int = 1500, doc_id: str = "doc_id",
          text: str = "text", lang: str = "lang") -> Model:
    """Learn piece probabilities from about ``max_docs`` texts of each language, chosen by hash of the id."""
    known = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null")
    sizes = {r["lang"]: r["count"] for r in known.where("text is not null").groupBy("lang").count().collect()}
    languages = sorted(sizes)
    model = Model(languages, pieces, np.zeros((len(pieces) + 1, len(languages))))
    model.chances[:-1] = 1 / len(pieces)
    if not languages:
        return model
    share = F.element_at(F.create_map(*[F.lit(x) for l in languages for x in (l, max_docs / sizes[l])]), F.col("lang"))
    sample = stored(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).select("text", "lang"), "language-sample")
    for _ in range(ROUNDS):
        found = (sample.mapInArrow(_expected_counts(model), "language int, piece int, uses double")
                 .groupBy("language", "piece").agg(F.sum("uses").alias("uses")).toPandas())
        uses = np.full((len(pieces), len(languages)), 0.01)  # no piece becomes impossible
        uses[found["piece"], found["language"]] += found["uses"]
        model = model._replace(chances=np.vstack([uses / uses.sum(axis=0), np.zeros(len(languages))]))
    return model


def identifier(model: Model):
    """A column function: text -> struct(lang, score), the score being the language's share of the probability."""

    @F.arrow_udf(StructType([StructField("lang", StringType()), StructField("score", DoubleType())]))
    def identify(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for part in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])])):
            raw, starts = text_bytes(part.column("text"))
            begin, end, owner = word_spans(raw, starts, _SEPARATORS)
            _, first, number = np.unique(span_hashes(raw, begin, end), return_index=True, return_inverse=True)
            begin, end = begin[first], end[first]
            logs = np.zeros((len(first), len(model.languages)))
            for length in np.unique(np.minimum(end - begin, PART + 1)):
                if length > PART:
                    same = np.flatnonzero(end - begin > PART)
                    logs[same] = long_words(raw, begin[same], end[same], model)
                else:
                    same = np.flatnonzero(end - begin == length)
                    logs[same] = np.log(forward(raw[begin[same][:, None] + np.arange(length)], model)[0][-1])
            total = np.stack([np.bincount(owner, column[number], part.num_rows) for column in logs.T], axis=1)
            share = np.exp(total - total.max(axis=1, keepdims=True))
            langs.append(total.argmax(axis=1))
            scores.append(share.max(axis=1) / share.sum(axis=1))
        if not langs:
            return pa.StructArray.from_arrays([pa.array([], pa.string()), pa.array([], pa.float64())], ["lang", "score"])
        names = pa.array(model.languages, pa.string()).take(pa.array(np.concatenate(langs)))
        return pa.StructArray.from_arrays([names, pa.array(np.concatenate(scores))], ["lang", "score"])

    return identify


def predict(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``."""
    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    found: Column = identifier(model)(F.col(text)) if model.languages else unknown
    found = F.when(F.col(text).rlike(r"\p{L}"), found).otherwise(unknown)
    return docs.withColumn("_found", found).withColumns(
        {"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")}).drop("_found")
