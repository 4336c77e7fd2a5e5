"""Line deduplication with levelled sorted runs of line hashes.

Each batch of documents is reduced to one row per line key.  The batch is
anti-joined with the runs already stored, so keys whose fate is settled are not
stored again, and the rest becomes a new sorted run.  When a level holds
``FAN_IN`` runs they are merged into one run of the next level.

A line's key is the line without white space at its ends, with A-Z lower-cased.
Keys of at least ``min_chars`` characters found in at least ``min_docs``
documents keep their lines only in the largest document id that holds them.

Null texts count as empty, texts may have any length, and columns other than
the id and the text are passed on.  Documents without an id take no part and
stay as they are.  Rows repeating an id are copies of one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskframe.llm.storage import stored
from riskframe.llm.words import SPACE, slices, span_hashes, text_bytes

FAN_IN = 4
DROPPED = "_dropped_lines"


def line_keys(docs: DataFrame, min_chars: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, line, key, first) for every line long enough to be compared.

    ``line`` counts from 0 and ``first`` marks a key's first line in its document.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            raw, starts = text_bytes(batch.column("text"))
            breaks = np.flatnonzero(raw == 10)
            begin = np.sort(np.concatenate([starts[:-1], breaks + 1]), kind="stable")
            end = np.sort(np.concatenate([breaks, starts[1:]]), kind="stable")
            owner = np.repeat(np.arange(batch.num_rows), np.bincount(
                np.searchsorted(starts, breaks, side="right") - 1, minlength=batch.num_rows) + 1)
            number = np.arange(len(begin)) - np.searchsorted(owner, owner)
            solid = np.append(np.flatnonzero(~SPACE[raw]), len(raw))
            low, high = np.searchsorted(solid, begin), np.searchsorted(solid, end)
            chars = np.append(0, np.cumsum((raw & 0xC0) != 0x80))
            begin, end = solid[low], np.where(high > low, solid[high - 1] + 1, solid[low])
            keep = chars[end] - chars[begin] >= min_chars
            owner, number = owner[keep], number[keep]
            key = span_hashes(raw, begin[keep], end[keep]).view(np.int64)
            first = np.zeros(len(key), dtype=bool)
            order = np.lexsort((number, key, owner))
            first[order] = np.append(True, (np.diff(key[order]) != 0) | (np.diff(owner[order]) != 0))[:len(key)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner)), pa.array(number, pa.int32()), pa.array(key), pa.array(first)],
                ["doc_id", "line", "key", "first"])

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    return source.mapInArrow(keys, "doc_id long, line int, key long, first boolean")


class LineRuns:
    """Sorted runs of (key, docs, last): in how many documents a key was found, and the largest id."""

    def __init__(self, min_docs: int = 3):
        self.min_docs = min_docs
        self.levels: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> None:
        """Store a batch of ``line_keys``; its documents must not have been added before."""
        batch = lines.groupBy("key").agg(F.sum(F.col("first").cast("long")).alias("docs"), F.max("doc_id").alias("last"))
        if self.levels:
            settled = self._all().where(F.col("docs") >= self.min_docs).select("key", F.col("last").alias("settled_last"))
            batch = batch.join(settled, (batch["key"] == settled["key"]) & (batch["last"] <= settled["settled_last"]), "left_anti")
        self._store(batch, 0)

    def merged(self) -> DataFrame:
        """One run with every key once."""
        runs = [run for level in self.levels for run in level]
        if len(runs) > 1:
            runs = [self._sorted(self._merge(self._all()))]
            self.levels = [runs]
        return runs[0]

    def _all(self) -> DataFrame:
        runs = [run for level in self.levels for run in level]
        out = runs[0]
        for run in runs[1:]:
            out = out.unionAll(run)
        return out

    @staticmethod
    def _merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("key").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))

    @staticmethod
    def _sorted(rows: DataFrame) -> DataFrame:
        return stored(rows.sortWithinPartitions("key"), "line-run")

    def _store(self, rows: DataFrame, level: int) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(self._sorted(rows))
        if len(self.levels[level]) == FAN_IN:
            full, self.levels[level] = self.levels[level], []
            merged = full[0].unionAll(full[1]).unionAll(full[2]).unionAll(full[3])
            self._store(self._merge(merged), level + 1)


@F.arrow_udf(StringType())
def _without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """The texts without the given line numbers; texts with nothing to drop are passed on."""
    rows = np.flatnonzero(pc.is_valid(dropped).to_numpy(zero_copy_only=False))
    if not len(rows):
        return texts
    new = []
    for row in rows.tolist():
        lines = (texts[row].as_py() or "").split("\n")
        drop = set(dropped[row].as_py())
        new.append("\n".join(line for i, line in enumerate(lines) if i not in drop))
    mask = np.zeros(len(texts), dtype=bool)
    mask[rows] = True
    return pc.replace_with_mask(texts, pa.array(mask), pa.array(new, texts.type))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4,
                        doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without repeated lines, plus ``n_lines`` (before) and ``n_dropped``.

    Batches are ranges of ids, largest first: the document that keeps a line is
    then seen first, and later batches store nothing for lines settled by then.
    """
    lines = stored(line_keys(docs, min_chars, doc_id, text), "line-keys")
    cuts = lines.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    edges = [None, *sorted(set(cuts)), None]
    runs = LineRuns(min_docs)
    for low, high in reversed(list(zip(edges, edges[1:]))):
        inside = F.lit(True) if low is None else F.col("doc_id") > low
        runs.add(lines.where(inside if high is None else inside & (F.col("doc_id") <= high)))
    repeated = runs.merged().where(F.col("docs") >= min_docs).select("key", "last")
    # Both sides are plain scans, so adaptive execution can split a line shared by a third of all documents.
    drops = (lines.join(repeated, "key").where("doc_id < last")
             .groupBy(F.col("doc_id").alias("_drop_id")).agg(F.collect_set("line").alias(DROPPED)))
    out = docs.join(drops, F.col(doc_id).cast("long") == F.col("_drop_id"), "left")
    return (out.withColumn("n_lines", F.size(F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)).cast("long"))
            .withColumn("n_dropped", F.coalesce(F.size(DROPPED), F.lit(0)).cast("long"))
            .withColumn(text, _without_lines(text, DROPPED))
            .drop("_drop_id", DROPPED))
