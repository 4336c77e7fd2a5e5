"""Per-key statistics and attaching them back to every row.

A statistic is computed with one hash aggregate over the key (Spark combines
map-side first, and splits a distinct count into a (key, value) stage, so a hot
key is pre-aggregated before any shuffle) and then joined back with a left
outer equi-join, so the row count never changes and a null key gets a null
statistic.  A statistic table is broadcast only when its key count has a
proven bound.  Otherwise the join shuffles, but for the keys that very many rows
hold (a gateway address or a shared device): their few statistics are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_KEYS = 1_000_000
HEAVY_ROWS = 1_000_000  # a table of n rows has at most n / HEAVY_ROWS heavy keys
SPREAD = 1 << 20
SIZE = "_rows"

STATISTICS = ("rows", "distinct_users", "value_sum")


def statistic(name: str) -> Column:
    """A named per-key statistic: row count, distinct users or value sum."""
    if name == "rows":
        return F.count(F.lit(1))
    if name == "distinct_users":
        return F.count_distinct("user_id")
    if name == "value_sum":
        return F.coalesce(F.sum("purchase_value"), F.lit(0).cast("long"))
    raise ValueError(f"unknown statistic {name!r}; expected one of {STATISTICS}")


def key_stats(df: DataFrame, keys: str | list[str], sized: bool = False, **stats: Column) -> DataFrame:
    """One row per non-null key with the named aggregate columns, and its number of rows if ``sized``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    present = df
    for k in keys:
        present = present.filter(F.col(k).isNotNull())
    size = [F.count("*").alias(SIZE)] if sized else []
    return present.groupBy(*keys).agg(*[expr.alias(name) for name, expr in stats.items()], *size)


def attach(df: DataFrame, stats: DataFrame, keys: str | list[str],
           key_bound: int | None = None, heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """Left-join ``stats`` onto ``df`` by ``keys``; null keys get null statistics.

    ``key_bound`` is a proven upper bound on the number of keys; when it is at
    most ``BROADCAST_MAX_KEYS`` the statistic table is broadcast.  Otherwise, if
    the statistics are sized, those of keys with ``heavy_rows`` rows or more are
    broadcast, and the rows of such keys and of null keys are spread evenly.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if key_bound is not None and key_bound <= BROADCAST_MAX_KEYS:
        return df.join(F.broadcast(stats.drop(SIZE)), keys, "left")
    if SIZE not in stats.columns:
        return df.join(stats, keys, "left")
    names = [c for c in stats.columns if c not in (*keys, SIZE)]
    heavy = stats.where(F.col(SIZE) >= heavy_rows).select(*keys, F.struct(*names).alias("_heavy"))
    light = stats.where(F.col(SIZE) < heavy_rows).select(*keys, F.struct(*names).alias("_light"), F.lit(0).alias("_spread"))
    settled = F.col("_heavy").isNotNull()
    for k in keys:
        settled |= F.col(k).isNull()
    marked = df.join(F.broadcast(heavy), keys, "left").withColumn(
        "_spread", F.when(settled, 1 + F.pmod(F.xxhash64(*df.columns), F.lit(SPREAD))).otherwise(0).cast("int"))
    both = marked.join(light, [*keys, "_spread"], "left")
    return both.select(*keys, *[c for c in df.columns if c not in keys],
                       *[F.coalesce(f"_heavy.{name}", f"_light.{name}").alias(name) for name in names])


def attach_group_stat(df: DataFrame, key: str = "ip_address", stat: str = "distinct_users",
                      name: str = "stat", key_bound: int | None = None) -> DataFrame:
    """Attach one named statistic of ``key``'s group to every row of ``df``."""
    return attach(df, key_stats(df, key, sized=True, **{name: statistic(stat)}), key, key_bound)
