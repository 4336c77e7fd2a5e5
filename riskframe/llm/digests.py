"""SHA-256 digests of groups whose parts lie in many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def joined_sha256(rows: DataFrame, key: str, order: list[str], part: Column, separator: str) -> DataFrame:
    """(``key``, sha256): the digest of each group's texts ``part``, in order, joined by ``separator``.

    A digest takes its bytes one after the other, so one task reads each group;
    it holds one batch of rows at a time, however large the group is.
    """
    between = separator.encode()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            keys, sums = [], []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if state is None or name != current:
                    if state is not None:
                        keys.append(current)
                        sums.append(state.hexdigest())
                    current, state = name, hashlib.sha256()
                else:
                    state.update(between)
                state.update(text.as_buffer())
            yield pa.record_batch([pa.array(keys, batch.schema.field(0).type), pa.array(sums, pa.string())], [key, "sha256"])
        if state is not None:
            yield pa.record_batch([pa.array([current], batch.schema.field(0).type), pa.array([state.hexdigest()])], [key, "sha256"])

    ordered = (rows.select(F.col(key), *order, part.cast("binary").alias("part")).repartition(key)
               .sortWithinPartitions(key, *order).select(key, "part"))
    return ordered.mapInArrow(digest, f"{key} {rows.schema[key].dataType.simpleString()}, sha256 string")
