"""Exact quantiles of many columns without sorting them.

A quantile sketch gives two values with the quantile between them.  Only the
few values in between are then counted and ranked, and the rows below them are
counted in the same way for all columns at once.
"""

from __future__ import annotations

from math import ceil, floor, inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.ordered import running_totals

ACCURACY = 10_000  # a sketched quantile is at most one row in so many from its rank


class Sought(NamedTuple):
    """The value of ``rank`` (from 0) in a column's order, thought to lie from ``low`` to ``high``."""

    column: str
    rank: int
    low: float
    high: float


def number(column: str) -> Column:
    """The column as a double, null where it is not a number."""
    value = F.col(column).cast("double")
    return F.when(~F.isnan(value), value)


def sketched_bounds(column: str, probs: list[float]) -> Column:
    """For an aggregation: a value below and one above each quantile, one after the other."""
    around = [min(1.0, max(0.0, p + step / ACCURACY)) for p in probs for step in (-2, 2)]
    return F.percentile_approx(number(column), around, ACCURACY)


def values_at(df: DataFrame, sought: list[Sought]) -> dict[tuple[str, int], float]:
    """Each sought value by column and rank; nulls have no rank.  Bounds that miss their value cost a second search."""
    if not sought:
        return {}
    spans = sorted({(s.column, s.low, s.high) for s in sought})
    below = df.agg(*[F.count_if(number(c) < low).alias(str(i)) for i, (c, low, _) in enumerate(spans)]).first()
    inside = F.array_compact(F.array(*[
        F.when(number(c).between(low, high), F.struct(F.lit(i).alias("span"), number(c).alias("value")))
        for i, (c, low, high) in enumerate(spans)]))
    counts = df.select(F.inline(inside)).groupBy("span", "value").agg(F.count("*").alias("rows"))
    ranked = running_totals(counts, ["span"], "value", ["rows"])

    places = [(i, s.column, s.rank, s.rank - below[i]) for s in sought for i in [spans.index((s.column, s.low, s.high))]]
    wanted = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(c).alias("column"), F.lit(rank).alias("rank"), F.lit(at).alias("at"))
                       for i, c, rank, at in places])
    here = F.filter(wanted, lambda w: (w["i"] == F.col("span")) & (w["at"] >= F.col("rows_before"))
                    & (w["at"] < F.col("rows_before") + F.col("rows")))
    found = {(r["column"], r["rank"]): r["value"] for r in ranked.select("value", F.inline(here)).collect()}
    missed = [s._replace(low=-inf, high=inf) for s in sought if (s.column, s.rank) not in found and s.low > -inf]
    return found | values_at(df, missed)


def exact_quantiles(df: DataFrame, sizes: dict[str, int], bounds: dict[str, list[float]],
                    probs: list[float]) -> dict[str, list[float | None]]:
    """Quantiles of each column, interpolated as pandas and numpy do: p of n values is at place p(n - 1).

    ``sizes`` has the number of values of each column, ``bounds`` its ``sketched_bounds``.
    """
    filled = {c: n for c, n in sizes.items() if n}
    values = values_at(df, [Sought(c, rank, *bounds[c][2 * i:2 * i + 2]) for c, n in filled.items()
                            for i, p in enumerate(probs) for rank in {floor(p * (n - 1)), ceil(p * (n - 1))}])

    def between(column: str, place: float) -> float:
        low, high = values[column, floor(place)], values[column, ceil(place)]
        return low if low == high else low + (place - floor(place)) * (high - low)

    return {c: [between(c, p * (n - 1)) if n else None for p in probs] for c, n in sizes.items()}
