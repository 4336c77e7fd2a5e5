"""Exact top-k inner-product search with the threshold algorithm.

Vectors are packed into blocks.  In a block every dimension has a list of rows
sorted by value.  A query reads all lists in step, from the end its sign
favours, and scores the rows it meets in full.  The values at the lists'
current depth bound every row not met yet; the search stops when that bound is
below the k-th best score.

Components become whole numbers, floor(scale * x).  Vectors that are null, or
hold nulls or non-finite values, take no part.  Vectors only meet vectors of
their own length.  Scores must fit in 64 bits.  Ties go to smaller ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
QUERIES_AT_ONCE = 256
_BLOCK = "size int, ids binary, vectors binary"


def _pack(scale: float):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}

        def block(size: int) -> pa.RecordBatch:
            ids, rows = zip(*waiting.pop(size))
            return pa.RecordBatch.from_pydict(
                {"size": pa.array([size], pa.int32()), "ids": [np.array(ids, dtype=np.int64).tobytes()],
                 "vectors": [np.array(rows, dtype=np.int64).tobytes()]})

        for batch in batches:
            vectors = batch.column(1)
            for i, vec_id in enumerate(batch.column(0).to_pylist()):
                if vec_id is None or not vectors[i].is_valid or vectors[i].values.null_count or not len(vectors[i].values):
                    continue
                row = vectors[i].values.to_numpy(zero_copy_only=False)
                if not np.isfinite(row).all():
                    continue
                group = waiting.setdefault(len(row), [])
                group.append((vec_id, np.floor(row * scale).astype(np.int64)))
                if len(group) == BLOCK_ROWS:
                    yield block(len(row))
        for size in list(waiting):
            yield block(size)

    return pack


def threshold_search(queries: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                     lists: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, id, score) of each query's k best rows of one block.

    ``lists`` has each dimension's rows in order of their value.  The queries read
    them together, and each leaves once its own bound is reached.
    """
    n, nth = len(rows), np.arange(len(queries))
    lowest = -np.inf if rows.dtype == float else np.iinfo(rows.dtype).min
    unmet, depth = np.ones(n, dtype=bool), max(k, 8)
    # The best rows of the queries still reading, and of all that have left.
    best, place, done = np.zeros((len(nth), 0), dtype=rows.dtype), np.zeros((len(nth), 0), dtype=int), []
    while len(nth):
        depth = min(depth * 4, n)
        asked = queries[nth]
        near = np.zeros(n, dtype=bool)
        near[lists[(asked > 0).any(axis=0), n - depth:]] = True
        near[lists[(asked < 0).any(axis=0), :depth]] = True
        # With nothing left in the lists, all rows are met; so are they for a query of zeros.
        new = np.flatnonzero(unmet & near if depth < n else unmet)
        unmet[new] = False
        scores = asked @ rows[new].T
        own = np.flatnonzero(np.isin(ids[new], query_ids[nth]))
        scores[:, own] = np.where(ids[new][own] == query_ids[nth][:, None], lowest, scores[:, own])
        scores = np.hstack([best, scores])
        width = min(k, scores.shape[1])
        limit = np.partition(scores, -width, axis=1)[:, -width]
        query, column = np.nonzero(scores >= limit[:, None])
        known = best.shape[1]
        row = np.where(column < known, place[query, np.minimum(column, known - 1)] if known else 0,
                       np.append(new, 0)[np.maximum(column - known, 0)])
        order = np.lexsort((ids[row], -scores[query, column], query))
        order = order[np.arange(len(order)) - np.searchsorted(query, query) < width]
        best, place = scores[query[order], column[order]].reshape(-1, width), row[order].reshape(-1, width)
        if depth == n or not unmet.any():
            left = np.ones(len(nth), dtype=bool)
        else:
            every = np.arange(rows.shape[1])
            bound = np.maximum(asked, 0) @ rows[lists[:, n - depth], every] + np.minimum(asked, 0) @ rows[lists[:, depth - 1], every]
            left = (limit > bound) & (width == k)
        done.append((np.repeat(query_ids[nth[left]], width), ids[place[left].ravel()], best[left].ravel()))
        nth, best, place = nth[~left], best[~left], place[~left]
    query_id, vec_id, score = (np.concatenate(part) for part in zip(*done))
    found = score > lowest
    return query_id[found], vec_id[found], score[found].astype(np.int64)


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = lists = None
        for batch in batches:
            for pair in batch.to_pylist():
                size = pair["size"]
                ids = np.frombuffer(pair["ids"], dtype=np.int64)
                rows = np.frombuffer(pair["vectors"], dtype=np.int64).reshape(-1, size)
                if pair["vectors"] != last:
                    last, lists = pair["vectors"], np.ascontiguousarray(np.argsort(rows, axis=0).T)
                queries = np.frombuffer(pair["query_vectors"], dtype=np.int64).reshape(-1, size)
                if float(np.abs(rows).max()) * float(np.abs(queries).max()) * size < 2 ** 53:
                    rows, queries = rows.astype(float), queries.astype(float)  # exact up to there, and much faster
                query_ids = np.frombuffer(pair["query_ids"], dtype=np.int64)
                for i in range(0, len(queries), QUERIES_AT_ONCE):
                    here = slice(i, i + QUERIES_AT_ONCE)
                    found = threshold_search(queries[here], query_ids[here], ids, rows, lists, k)
                    yield pa.RecordBatch.from_arrays([pa.array(part) for part in found], ["query_id", "vec_id", "score"])

    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0,
          vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k best rows of ``vectors`` for every row of ``queries``.

    A row never finds its own id.  Blocks of rows are dealt over slots and every
    block of queries is sent to each slot, so one task holds two blocks at a time.
    """
    spark = vectors.sparkSession
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chosen = [F.col(vec_id).cast("long"), F.col(vector).cast("array<double>")]
    blocks = vectors.select(*chosen).mapInArrow(_pack(scale), _BLOCK)
    asked = (queries.select(*chosen).repartition(max(1, -(-queries.count() // BLOCK_ROWS)), F.col(vec_id))
             .mapInArrow(_pack(scale), _BLOCK))
    placed = blocks.withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(slots)).cast("int"))
    sent = asked.select("size", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"),
                        F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"))
    best = placed.join(sent, ["size", "slot"]).drop("slot").mapInArrow(_search(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
