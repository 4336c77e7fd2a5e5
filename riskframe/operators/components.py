"""Connected components of a graph whose edges lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node among it and them.

    Only neighbours larger than the node move if ``larger``, else only smaller
    ones and the node itself.  Both leave the components as they are.
    """
    if larger:
        seen = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        seen = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = seen.groupBy("a").agg(F.min("b").alias("near")).withColumn("near", F.least("a", "near"))
    linked = seen.join(least, "a")
    if larger:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("near").alias("b"))
    else:
        moved = linked.select(F.col("b").alias("a"), F.col("near").alias("b")).unionByName(least.select("a", F.col("near").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of ``edges`` (a, b): the smallest node that links lead to.

    Alternating large-star and small-star rounds turn every component into a
    star around its smallest node.  The number of rounds grows with the
    logarithm of the component's size, also for long chains.  Each round is
    checkpointed; only a count and a checksum of the edges reach the driver.
    Edges with a null end are left out, and a node linked only to itself stays
    a component of its own.
    """
    whole = edges.where("a is not null and b is not null").select("a", "b")
    alone = whole.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    links, before = whole.where("a <> b").distinct().checkpoint(), None
    while True:
        links = _stars(_stars(links, larger=True), larger=False).checkpoint()
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return members.unionByName(centres).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))
