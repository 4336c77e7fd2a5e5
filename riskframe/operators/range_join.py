"""Placing numeric addresses in inclusive ranges (a range, or theta, join).

Spark has no range-join strategy: a join on two inequalities alone becomes a
nested-loop join.  We add an equality key.  Each range is exploded into the
fixed-width address buckets it touches, each address falls in exactly one
bucket, and the exact inclusive predicate is kept on top of the bucket match.
No de-duplication is needed and fractional addresses stay exact.

The exploded range table has at most ``ranges + covered_span / width`` rows,
so with the default width of 2^16 over a 2^32 address space it holds at most
about ``ranges + 65,536`` rows when ranges do not overlap.  Its row count is
measured (one small aggregate over the dimension table) before it is
broadcast; above ``broadcast_max_rows`` the join shuffles on (bucket, salt)
instead.  Crowded buckets (a carrier gateway can carry a tenth of all
purchases) are spread over ``salt_buckets`` salts so that they do not land in
one task; only their ranges are copied for each salt.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = float(1 << 16)
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000
DEFAULT_SALT_BUCKETS = 32
CROWDED_ROWS = 1_000_000  # addresses in a bucket that is spread; n addresses have at most n / CROWDED_ROWS of these


@dataclass(frozen=True)
class RangePlan:
    """How a range table will be joined: its size and the chosen strategy."""
    ranges: int
    exploded_rows: int
    broadcast: bool


def _bucket(col, width: float):
    return F.floor(col / F.lit(width)).cast("long")


def explode_ranges(ranges: DataFrame, lower: str, upper: str,
                   width: float = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """One row per (range, bucket it touches); null and inverted ranges match nothing."""
    valid = ranges.filter(F.col(lower).isNotNull() & F.col(upper).isNotNull()
                          & (F.col(lower) <= F.col(upper)))
    return valid.withColumn(
        "_bucket", F.explode(F.sequence(_bucket(F.col(lower), width), _bucket(F.col(upper), width))))


def plan_range_join(ranges: DataFrame, lower: str, upper: str,
                    width: float = DEFAULT_BUCKET_WIDTH,
                    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> RangePlan:
    """Measure the range table (one aggregate, no explode) and pick the strategy."""
    span = F.when(F.col(lower) <= F.col(upper),
                  _bucket(F.col(upper), width) - _bucket(F.col(lower), width) + 1).otherwise(0)
    row = ranges.agg(F.count(F.lit(1)).alias("n"),
                     F.coalesce(F.sum(span), F.lit(0)).alias("exploded")).first()
    exploded = int(row["exploded"])
    return RangePlan(int(row["n"]), exploded, exploded <= broadcast_max_rows)


def with_salts(points: DataFrame, exploded: DataFrame, salt_buckets: int, crowded_rows: int) -> tuple[DataFrame, DataFrame]:
    """Both sides with ``_salt``: the addresses of crowded buckets are spread over salts, and their ranges copied for each."""
    salts = F.lit(salt_buckets)
    # Null addresses match nothing, so they are always spread.
    address_salts, range_salts, columns = salts, salts, points.columns
    if not points.isStreaming:
        crowded = F.broadcast(points.groupBy("_bucket").agg(F.count("*").alias("_n")).where(F.col("_n") >= crowded_rows)
                              .select("_bucket", salts.alias("_salts")))
        points, exploded = points.join(crowded, "_bucket", "left"), exploded.join(crowded, "_bucket", "left")
        range_salts = F.coalesce("_salts", F.lit(1))
        address_salts = F.when(F.col("_bucket").isNull(), salts).otherwise(range_salts)
    return (points.withColumn("_salt", F.pmod(F.xxhash64(*columns), address_salts)),
            exploded.withColumn("_salt", F.explode(F.sequence(F.lit(0), range_salts - 1))))


def range_join(points: DataFrame, ranges: DataFrame, point: str, lower: str, upper: str,
               width: float = DEFAULT_BUCKET_WIDTH,
               broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
               salt_buckets: int = DEFAULT_SALT_BUCKETS, crowded_rows: int = CROWDED_ROWS,
               plan: RangePlan | None = None) -> DataFrame:
    """Left outer join of ``points`` to every range with ``lower <= point <= upper``.

    A point matching no range (null, in a hole, or only under inverted ranges)
    stays once with null range columns; a point matching k ranges appears k
    times.  Output columns: all point columns, then all range columns.  A stream
    cannot be counted beforehand, so all its buckets are spread.
    """
    if plan is None:
        plan = plan_range_join(ranges, lower, upper, width, broadcast_max_rows)
    range_cols = ranges.columns
    exploded = explode_ranges(ranges, lower, upper, width)
    p = points.withColumn("_bucket", _bucket(F.col(point), width))

    if plan.broadcast:
        r = F.broadcast(exploded.alias("r"))
        cond = (F.col("p._bucket") == F.col("r._bucket"))
    else:
        p, r = with_salts(p, exploded, salt_buckets, crowded_rows)
        r = r.alias("r")
        cond = (F.col("p._bucket") == F.col("r._bucket")) & (F.col("p._salt") == F.col("r._salt"))
    cond = cond & (F.col(f"p.{point}") >= F.col(f"r.{lower}")) & (F.col(f"p.{point}") <= F.col(f"r.{upper}"))
    joined = p.alias("p").join(r, cond, "left")
    return joined.select(*[F.col(f"p.{c}") for c in points.columns],
                         *[F.col(f"r.{c}") for c in range_cols])
