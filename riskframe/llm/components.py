"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.storage import stored


def connected(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of ``edges`` (a, b): the smallest node it can reach.

    Each round takes the neighbours' smallest label and then the label of that
    label, so long chains halve.  Labels stay in tables; only a count of changes
    reaches the driver.
    """
    links = stored(edges.select("a", "b").unionAll(edges.select("b", "a")).where("a <> b").distinct(), "links")
    labels = stored(links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        near = (links.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("label").alias("near")))
        better = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        parent = labels.select(F.col("node").alias("label"), F.col("label").alias("above"))
        moved = stored(better.join(parent, "label", "left")
                       .select("node", "old", F.least("label", F.coalesce("above", "label")).alias("label")), "labels")
        labels = moved.select("node", "label")
        if moved.where("label <> old").isEmpty():
            return labels
