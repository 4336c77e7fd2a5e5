"""Toxicity by a chain of linear classifiers.

Categories are predicted one after the other.  Each later model also sees the
probabilities of the earlier categories.  For training, those come from models
that did not see the row (out-of-fold), so that later models do not trust them
more than they deserve.

Features are the distinct words of a text and their beginnings, which carry the
stem of inflected words.  Models are fitted on about ``max_docs`` labelled
texts, chosen by hash of the id; every text is scored whole.

Null and empty texts get the probability of a text without known features.
Rows with a null label do not train that label.  Without any label rows the
probability is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from riskframe.llm.storage import stored
from riskframe.llm.words import PUNCTUATION, slices, span_hashes, text_bytes, word_spans

STEMS = (4, 5, 6, 7)  # bytes
FEATURES = 150  # for each category
FOLDS = 3
_FILTER_BITS = 20


class Link(NamedTuple):
    """One category's model: weights of the words, then of the earlier categories' probabilities."""

    category: str
    weights: np.ndarray
    intercept: float


class Chain(NamedTuple):
    features: np.ndarray  # sorted hashes
    links: list[Link]


def _features(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs; with ``known``, only those, as positions in it."""
    raw, starts = text_bytes(texts)
    begin, end, owner = word_spans(raw, starts, PUNCTUATION)
    longer = [np.flatnonzero(end - begin > size) for size in STEMS]
    hashes = span_hashes(raw, np.concatenate([begin, *(begin[i] for i in longer)]),
                         np.concatenate([end, *(begin[i] + size for i, size in zip(longer, STEMS))]))
    owner = np.concatenate([owner, *(owner[i] for i in longer)])
    if known is not None:
        shift = np.uint64(64 - _FILTER_BITS)
        maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        maybe[known >> shift] = True
        keep = maybe[hashes >> shift]
        hashes, owner = hashes[keep], owner[keep]
        at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
        keep = known[at] == hashes if len(known) else np.zeros(0, dtype=bool)
        hashes, owner = at[keep], owner[keep]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], hashes[new]


def _add_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        owner, hashes = _features(batch.column("text"))
        offsets = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes.view(np.int64)))
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], [*batch.schema.names[:-1], "features"])


def _choose_features(sample: DataFrame, categories: list[str]) -> list[np.ndarray]:
    """For each category the features that tell most of it, by the chi-squared statistic."""
    known = [F.col(c).isNotNull() for c in categories]
    totals = sample.agg(*[F.count(c).alias(f"n{i}") for i, c in enumerate(categories)],
                        *[F.sum(c).cast("double").alias(f"p{i}") for i, c in enumerate(categories)]).first()
    counts = (sample.select(F.explode("features").alias("feature"), *categories).groupBy("feature")
              .agg(*[F.count_if(k).alias(f"n{i}") for i, k in enumerate(known)],
                   *[F.coalesce(F.sum(c), F.lit(0)).alias(f"p{i}") for i, c in enumerate(categories)]))
    chosen = [np.zeros(0, dtype=np.uint64) for _ in categories]
    for i in range(len(categories)):
        n, positive = totals[f"n{i}"], totals[f"p{i}"] or 0.0
        if not 0 < positive < n:
            continue
        expected = F.col(f"n{i}") * positive / n
        chi = (F.col(f"p{i}") - expected) ** 2 / (expected * (1 - positive / n) * (1 - F.col(f"n{i}") / (n + 1)))
        best = counts.where(F.col(f"n{i}") >= 3).select("feature", chi.alias("chi")).orderBy(F.desc("chi"), "feature").limit(FEATURES)
        chosen[i] = np.array([r["feature"] for r in best.collect()], dtype=np.int64).view(np.uint64)
    return chosen


def fit_logistic(row: np.ndarray, column: np.ndarray, earlier: np.ndarray, target: np.ndarray,
                 size: int, steps: int = 2000, rate: float = 0.1, shrink: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression, by Adam steps over all rows.

    The rows' binary inputs are (row, column) pairs; ``earlier`` holds dense ones.
    """
    n, positive = len(target), target.sum()
    if not 0 < positive < n:
        return np.zeros(size + earlier.shape[1]), 20.0 if n and positive == n else -20.0
    weights = np.zeros(size + earlier.shape[1] + 1)
    weights[-1] = np.log(positive / (n - positive))
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        total = np.bincount(row, weights[column], n) + earlier @ weights[size:-1] + weights[-1]
        error = (1 / (1 + np.exp(-total)) - target) / n
        slope = np.concatenate([np.bincount(column, error[row], size), error @ earlier, [error.sum()]])
        slope[:-1] += shrink * weights[:-1]
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def _probability(link: Link, row: np.ndarray, column: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    size = len(link.weights) - earlier.shape[1]
    total = link.intercept + np.bincount(row, link.weights[column], len(earlier)) + earlier @ link.weights[size:]
    return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def train(docs: DataFrame, labels: DataFrame, categories: list[str], max_docs: int = 15000,
          doc_id: str = "doc_id", text: str = "text") -> Chain:
    """Fit the chain; ``labels`` has the id and a 0/1 column for each category, in chain order."""
    labels = labels.select(F.col(doc_id).alias("doc_id"), *[F.col(c).cast("int").alias(c) for c in categories]).where("doc_id is not null")
    share = min(1.0, max_docs / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    # max_docs bounds the broadcast.
    sample = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", *categories, "text")
    schema = f"doc_id {dict(sample.dtypes)['doc_id']}, {', '.join(f'`{c}` int' for c in categories)}, features array<bigint>"
    sample = stored(sample.repartition(8, "doc_id").mapInArrow(_add_features, schema), "toxicity-sample")
    own = dict(zip(categories, _choose_features(sample, categories)))
    features = np.unique(np.concatenate(list(own.values())))

    @F.arrow_udf(ArrayType(IntegerType()))
    def positions(lists: pa.Array) -> pa.Array:
        hashes = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        at = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
        keep = features[at] == hashes
        ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))
        offsets = np.append(0, np.cumsum(keep))[ends]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(at[keep], pa.int32()))

    if not len(features):
        return Chain(features, [Link(c, np.zeros(i), -20.0) for i, c in enumerate(categories)])
    # A row of the bounded sample holds little more than its chosen features.
    rows = sample.select("doc_id", *categories, positions("features").alias("at")).orderBy("doc_id").toPandas()
    row = np.repeat(np.arange(len(rows)), rows["at"].str.len().astype(int))
    column = np.concatenate(rows["at"].to_list()).astype(np.int64)
    fold = np.arange(len(rows)) % FOLDS
    earlier = np.zeros((len(rows), 0))

    def fit(category: str, chosen: np.ndarray) -> Link:
        target = rows[category].to_numpy(dtype=float, na_value=np.nan)
        chosen = chosen & ~np.isnan(target)
        pairs = chosen[row] & np.isin(features, own[category])[column]
        renumbered = np.cumsum(chosen) - 1
        return Link(category, *fit_logistic(renumbered[row[pairs]], column[pairs], earlier[chosen], target[chosen], len(features)))

    links = []
    for category in categories:
        links.append(fit(category, np.ones(len(rows), dtype=bool)))
        if category != categories[-1]:
            guess = np.zeros(len(rows))
            for held in range(FOLDS):
                guess[fold == held] = _probability(fit(category, fold != held), row, column, earlier)[fold == held]
            earlier = np.column_stack([earlier, guess])
    return Chain(features, links)


def scorer(chain: Chain):
    """A column function: text -> struct with every category's probability."""
    names = [link.category for link in chain.links]

    @F.arrow_udf(StructType([StructField(name, DoubleType()) for name in names]))
    def score(texts: pa.Array) -> pa.Array:
        done: list[list[np.ndarray]] = [[] for _ in names]
        for part in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])])):
            owner, at = _features(part.column("text"), chain.features)
            earlier = np.zeros((part.num_rows, 0))
            for i, link in enumerate(chain.links):
                done[i].append(_probability(link, owner, at, earlier))
                earlier = np.column_stack([earlier, done[i][-1]])
        return pa.StructArray.from_arrays([pa.array(np.concatenate(d) if d else np.zeros(0)) for d in done], names)

    return score
