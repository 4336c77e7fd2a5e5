"""Running totals and neighbours in a global order without a single-task window.

A window ordered over a whole group runs in one task per group.  Here rows
are range-partitioned on (group, order) with sampled boundaries, running
sums are taken inside each partition, and each partition adds the totals of
the same group in the partitions before it (broadcast: at most a row for each
pair of partitions that share a group).  The staged table is checkpointed to the
shared checkpoint folder so both uses see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import checkpoint_root


def _in_ranges(df: DataFrame, group_cols: list[str], order: Column, partitions: int | None) -> tuple[DataFrame, DataFrame]:
    """``df`` in ranges of (group, order) with the range's number ``_part``, and the groups begun before some range.

    Only a range's first group can have begun in an earlier one, so these groups are few.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = (df.repartitionByRange(partitions, *[F.col(c) for c in group_cols], order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    begun = staged.groupBy("_part").agg(F.min(F.struct(*group_cols)).alias("_g")).select("_g.*").distinct()
    return staged, staged.join(F.broadcast(begun), group_cols, "left_semi")


def with_previous(df: DataFrame, group_cols: list[str], order_col: str, partitions: int | None = None) -> DataFrame:
    """Adds ``<order_col>_previous``: the next smaller value of the group, null for its smallest.

    Groups must not be null, and ``order_col`` must be unique within a group.
    """
    staged, begun = _in_ranges(df, group_cols, F.col(order_col), partitions)
    own = F.lag(order_col).over(Window.partitionBy("_part", *group_cols).orderBy(order_col))
    ends = begun.groupBy("_part", *group_cols).agg(F.max(order_col).alias("_end"))
    before = ends.select("_part", *group_cols, F.lag("_end").over(Window.partitionBy(*group_cols).orderBy("_part")).alias("_before"))
    return staged.withColumn("_own", own).join(F.broadcast(before), ["_part", *group_cols], "left").select(
        *df.columns, F.coalesce("_own", "_before").alias(f"{order_col}_previous"))


def running_totals(df: DataFrame, group_cols: list[str], order_col: str, sum_cols: list[str],
                   descending: bool = False, partitions: int | None = None) -> DataFrame:
    """Adds ``<c>_before``: the sum of ``c`` over rows of the same group strictly before.

    Groups must not be null, and ``order_col`` must be unique within a group
    (aggregate first); rows are
    ordered ascending, or descending when ``descending`` is set.
    """
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    staged, begun = _in_ranges(df, group_cols, order, partitions)
    local_w = (Window.partitionBy("_part", *group_cols).orderBy(order)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = staged.withColumns({f"_{c}_local": F.coalesce(F.sum(c).over(local_w), F.lit(0))
                                for c in sum_cols})
    part_w = (Window.partitionBy(*group_cols).orderBy("_part")
              .rowsBetween(Window.unboundedPreceding, -1))
    totals = begun.groupBy("_part", *group_cols).agg(*[F.sum(c).alias(f"_{c}_part") for c in sum_cols])
    offsets = totals.select("_part", *group_cols, *[
        F.coalesce(F.sum(f"_{c}_part").over(part_w), F.lit(0)).alias(f"_{c}_offset") for c in sum_cols])
    out = local.join(F.broadcast(offsets), ["_part", *group_cols], "left")
    return out.select(*df.columns, *[
        (F.coalesce(F.col(f"_{c}_offset"), F.lit(0)) + F.col(f"_{c}_local")).alias(f"{c}_before") for c in sum_cols])
