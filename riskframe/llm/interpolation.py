"""Language-model scores by deleted interpolation.

A word's probability mixes three estimates: how often it follows the word
before it, how often it occurs, and one uniform over the vocabulary.  The
mixture depends on how often the word before was seen.  Its weights are learned
by expectation-maximisation on a tenth of the training texts, with each slice's
own counts deleted.

Counts cover every training text.  Texts travel in compressed slices.  A slice
asks for the total of each word and word pair it holds; totals equal to the
slice's own count are not sent back, which spares most pairs.

A text is its words (A-Z lower-cased) and one end token, which is also what the
first word follows.  Null and empty texts are an end token only.  Rows without
an id take no part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.packed import part_bits, part_edges, squeeze, unsqueeze
from riskframe.llm.storage import stored
from riskframe.llm.words import mix, slices, word_hashes

BUCKETS = 48
STEPS = 4  # of a doubling, in the table that the weights are learned from
_NEVER = -10_000
_PAIR = np.uint64(1 << 63)  # set for word pairs, so that words and pairs never share a part
_END = np.uint64(0x3C6EF372FE94F82B)


class Model(NamedTuple):
    tokens: int
    vocabulary: int
    weights: np.ndarray  # a row for each bucket: following, occurring, uniform


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each slice of texts; texts to tune on get slices of their own, with odd names."""
    for batch in slices(batches, max_bytes=8 << 20):
        for tuning in (False, True):
            part = batch.filter(pc.equal(batch.column("tuning"), tuning))
            if part.num_rows:
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                    writer.write_batch(part)
                name = hashlib.blake2b(part.column("doc_id").to_numpy(zero_copy_only=False).tobytes(), digest_size=8).digest()
                yield pa.RecordBatch.from_pydict({"slice": [int.from_bytes(name, "little", signed=True) & ~1 | tuning],
                                                  "texts": [sink.getvalue().to_pybytes()]})


class _Slice:
    """The tokens of one slice and its own training counts."""

    def __init__(self, data: bytes):
        self.docs = pa.ipc.open_stream(data).read_all().combine_chunks()
        words, owner = word_hashes(self.docs["text"])
        n = len(self.docs)
        order = np.argsort(np.append(owner, np.arange(n)), kind="stable")
        self.owner = np.append(owner, np.arange(n))[order]
        word = np.append(words, np.full(n, _END))[order] & ~_PAIR
        before = np.append(_END & ~_PAIR, word[:-1])
        pair = mix(before * np.uint64(3) + word) | _PAIR
        self.grams, number = np.unique(np.append(word, pair), return_inverse=True)
        self.word, self.pair = number[:len(word)], number[len(word):]
        counted = ~self.docs["held_out"].to_numpy()[self.owner]
        self.own = np.bincount(number, np.append(counted, counted), len(self.grams)).astype(np.int64)
        self.end = int(np.searchsorted(self.grams, _END & ~_PAIR))


def _width(part: int, bits: int) -> int:
    """Bytes kept of a hash: more for words, whose counts must be exact."""
    return 5 if part >> (bits - 1) else 6


def _pack_counts(counts: np.ndarray) -> tuple[bytes, bytes]:
    """One byte for each count; those from 255 on follow in full."""
    return np.minimum(counts, 255).astype(np.uint8).tobytes(), counts[counts >= 255].astype(np.int64).tobytes()


def _unpack_counts(small: bytes, large: bytes) -> np.ndarray:
    counts = np.frombuffer(small, dtype=np.uint8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(large, dtype=np.int64)
    return counts


_COUNTS = "part int, slice long, grams binary, small binary, large binary"


def _ask(bits: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch.column("slice").to_pylist(), batch.column("texts")):
                texts = _Slice(data.as_py())
                for part, a, b in _cut(texts.grams, bits):
                    small, large = _pack_counts(texts.own[a:b])
                    yield pa.RecordBatch.from_pydict({
                        "part": pa.array([part], pa.int32()), "slice": [name],
                        "grams": [squeeze(texts.grams[a:b], bits, _width(part, bits))], "small": [small], "large": [large]})

    return ask


def _cut(grams: np.ndarray, bits: int) -> list[tuple[int, int, int]]:
    part, edge = part_edges(grams, bits)
    return list(zip(part.tolist(), edge[:-1].tolist(), edge[1:].tolist()))


def _answer(bits: int):
    def answer(table: pa.Table) -> pa.Table:
        """Totals of one part, for each slice where they differ from its own counts, and a summary row."""
        part = table["part"][0].as_py()
        width = _width(part, bits)
        grams = [unsqueeze(x.as_py(), width) for x in table["grams"]]
        own = [_unpack_counts(s.as_py(), x.as_py()) for s, x in zip(table["small"], table["large"])]
        _, number = np.unique(np.concatenate(grams), return_inverse=True)
        total = np.bincount(number, np.concatenate(own)).astype(np.int64)
        rows = [(None, None, None, None, int((total > 0).sum()), int(total.sum()))]
        at = 0
        for name, gram, count in zip(table["slice"].to_pylist(), grams, own):
            here = total[number[at:at + len(gram)]]
            at += len(gram)
            other = here != count
            if other.any():
                rows.append((name, squeeze(gram[other], 64 - 8 * width, width), *_pack_counts(here[other]), None, None))
        columns = list(zip(*rows))
        kinds = [pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
        return pa.table([pa.array([part] * len(rows), pa.int32()), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                        names=["part", "slice", "grams", "small", "large", "n_grams", "n_counted"])

    return answer


def _totals(texts: _Slice, answers: pa.Table, bits: int) -> np.ndarray:
    """The corpus's count of each of the slice's words and pairs."""
    total = texts.own.copy()
    known = {part: i for i, part in enumerate(answers["part"].to_pylist())}
    for part, a, b in _cut(texts.grams, bits):
        if part in known:
            width, row = _width(part, bits), known[part]
            mine = unsqueeze(squeeze(texts.grams[a:b], bits, width), width)
            sent = unsqueeze(answers["grams"][row].as_py(), width)
            total[a + np.searchsorted(mine, sent)] = _unpack_counts(answers["small"][row].as_py(), answers["large"][row].as_py())
    return total


def _bucket(seen: np.ndarray) -> np.ndarray:
    """0 for words never seen before, then one bucket for each doubling."""
    return np.minimum(np.ceil(np.log2(seen + 1)), BUCKETS - 1).astype(np.int64)


def _estimates(texts: _Slice, count: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every token: the bucket of the word before, and both estimates."""
    word = count[texts.word]
    before = np.append(count[texts.end], word[:-1])
    follows = np.where(before > 0, count[texts.pair] / np.maximum(before, 1), 0.0)
    return _bucket(before), np.minimum(follows, 1.0), word / max(tokens, 1)


def _tuning_table(bits: int, tokens: int, vocabulary: int):
    def tabulate(texts: pa.Table, answers: pa.Table) -> pa.Table:
        cells = []
        for data in texts["texts"]:
            part = _Slice(data.as_py())
            rest = _totals(part, answers, bits) - part.own
            bucket, follows, occurs = _estimates(part, rest, tokens)
            levels = [np.where(p > 0, np.round(STEPS * np.log2(np.maximum(p * (vocabulary + 1), 1e-300))), _NEVER) for p in (follows, occurs)]
            cells.append(np.column_stack([bucket, *levels]).astype(np.int64))
        cell, n = np.unique(np.concatenate(cells) if cells else np.zeros((0, 3), dtype=np.int64), axis=0, return_counts=True)
        return pa.table({"bucket": cell[:, 0], "follows": cell[:, 1], "occurs": cell[:, 2], "n": n})

    return tabulate


def learn_weights(bucket: np.ndarray, follows: np.ndarray, occurs: np.ndarray, n: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Mixture weights of every bucket by expectation-maximisation; empty buckets get the overall ones."""
    estimates = np.column_stack([*(np.where(x == _NEVER, 0.0, 2.0 ** (x / STEPS)) for x in (follows, occurs)), np.ones(len(n))])
    everywhere = np.full(len(n), BUCKETS)
    bucket, estimates, n = np.append(bucket, everywhere), np.vstack([estimates, estimates]), np.append(n, n)
    weights = np.full((BUCKETS + 1, 3), 1 / 3)
    for _ in range(rounds):
        share = weights[bucket] * estimates
        share *= (n / share.sum(axis=1))[:, None]
        found = np.column_stack([np.bincount(bucket, column, BUCKETS + 1) for column in share.T]) + 1e-6
        weights = found / found.sum(axis=1, keepdims=True)
    weights[np.bincount(bucket, n, BUCKETS + 1) == 0] = weights[BUCKETS]
    return weights[:BUCKETS]


_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def _score(bits: int, model: Model):
    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        done = []
        for data in texts["texts"]:
            part = _Slice(data.as_py())
            count = _totals(part, answers, bits)
            bucket, follows, occurs = _estimates(part, count, model.tokens)
            weights = model.weights[bucket]
            chance = weights[:, 0] * follows + weights[:, 1] * occurs + weights[:, 2] / (model.vocabulary + 1)
            word = count[part.word]
            base = np.log10((word + 1) / (model.tokens + model.vocabulary + 1))
            n = len(part.docs)
            done.append(pa.table({
                "doc_id": part.docs["doc_id"], "held_out": part.docs["held_out"], "n_tokens": np.bincount(part.owner, minlength=n),
                "n_known": np.bincount(part.owner, word > 0, n).astype(np.int64), "base_score": np.bincount(part.owner, base, n),
                "score": np.bincount(part.owner, np.log10(chance), n)}))
        if not done:
            return pa.table({"doc_id": pa.array([], pa.int64()), "held_out": pa.array([], pa.bool_()), "n_tokens": pa.array([], pa.int64()),
                             "n_known": pa.array([], pa.int64()), "base_score": pa.array([], pa.float64()), "score": pa.array([], pa.float64())})
        return pa.concat_tables(done)

    return score


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text with a model of those that are not ``held_out``.

    Gives doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (words alone, one added to each count) and score,
    both log10 probabilities of the whole text.
    """
    tuning = ~F.col("held_out") & (F.pmod(F.xxhash64("doc_id", F.lit("tuning")), F.lit(10)) == 0)
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                        F.coalesce(held_out, F.lit(False)).alias("held_out")).where("doc_id is not null").withColumn("tuning", tuning)
    bits = part_bits(texts) + 1
    packed = stored(texts.mapInArrow(_pack, "slice long, texts binary"), "text-slices")
    answers = stored(packed.mapInArrow(_ask(bits), _COUNTS).groupBy("part").applyInArrow(
        _answer(bits), f"{_COUNTS}, n_grams long, n_counted long"), "gram-counts")
    summary = answers.where(F.col("slice").isNull() & (F.col("part") < 1 << (bits - 1))).agg(F.sum("n_grams"), F.sum("n_counted")).first()
    vocabulary, tokens = (int(x or 0) for x in summary)
    sent = answers.where("slice is not null").select("part", "slice", "grams", "small", "large")
    tuned = F.col("slice").bitwiseAND(F.lit(1)) == 1
    cells = (packed.where(tuned).groupBy("slice").cogroup(sent.where(tuned).groupBy("slice"))
             .applyInArrow(_tuning_table(bits, tokens, vocabulary), "bucket long, follows long, occurs long, n long")
             .groupBy("bucket", "follows", "occurs").agg(F.sum("n").alias("n")).toPandas())
    weights = learn_weights(*(cells[c].to_numpy() for c in ("bucket", "follows", "occurs", "n")))
    scores = packed.groupBy("slice").cogroup(sent.groupBy("slice")).applyInArrow(_score(bits, Model(tokens, vocabulary, weights)), _SCORES)
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
